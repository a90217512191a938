"""Tests that a scratch scope deletes only its own scratch copies on exit."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest

from cohortscan.operators.graphs import connected_components
from cohortscan.operators.row_masks import row_mask_join
from cohortscan.sources.outputs import write_table
from cohortscan.sources.scratch import (
    ScratchScope,
    materialize,
    resolve_output_folder,
    get_shared_folder,
)


@pytest.fixture
def n_new_folders(spark):
    """Return a function that counts folders added to the shared folder since the test started."""
    shared_folder = Path(urlparse(get_shared_folder(spark)).path)
    initial_folders = set(shared_folder.iterdir())
    return lambda: len(set(shared_folder.iterdir()) - initial_folders)


def test_keep_retains_dataframe_until_outer_scope_exits(spark, n_new_folders):
    with ScratchScope():
        with ScratchScope() as inner:
            unmatched_df = inner.keep(
                row_mask_join(spark.range(9), spark.range(4), "id", "left_anti")
            )
            assert n_new_folders() == 3
        assert (n_new_folders(), unmatched_df.count()) == (1, 5)
    assert n_new_folders() == 0


def test_failed_scope_preserves_existing_copies_outputs_and_other_threads_data(
    spark, n_new_folders
):
    existing_df = materialize(spark.range(3))
    with pytest.raises(KeyError), ScratchScope(), ThreadPoolExecutor(1) as pool:
        output_df = write_table(
            materialize(existing_df),
            f"{resolve_output_folder(spark, None, 'job')}/rows",
        )
        thread_df = pool.submit(materialize, existing_df).result()
        raise KeyError
    assert [
        n_new_folders(),
        existing_df.count(),
        output_df.count(),
        thread_df.count(),
    ] == [3] * 4


def test_connected_components_retains_two_copies_regardless_of_iterations(
    spark, n_new_folders
):
    edges_df = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    components_df = connected_components(edges_df, edges_per_task=20)
    assert n_new_folders() == 2
    assert tuple(
        components_df.selectExpr("count(*)", "count(DISTINCT root)").first()
    ) == (301, 1)
