"""Incremental jobs must track source files, read only changed ones, and match a full recompute."""

import os
import random
from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortscan.plans import warehouse
from cohortscan.plans.defaults import MYOPIA
from cohortscan.sources.files import Files
from cohortscan.sources.manifest import Changes, FileTotals, SourceChanged
from cohortscan.sources.tables import SCHEMAS
from tests.support import arrow_table, rows_of, utc

CASES, CONTROLS = {1, 2, 3}, {3, 4, 5}


class MutableSource:
    """A biobank with a directory of genotype call files that tests can modify."""

    def __init__(self, spark, biobank, folder: Path):
        memberships = [
            (name, n) for name, arm in zip(MYOPIA, (CASES, CONTROLS)) for n in arm
        ]
        self.spark = spark
        self.data_dir = biobank(cohort_members=memberships)
        self.folder = folder / "raw calls"
        self.out_dir = folder / "out"
        self.folder.mkdir()
        self.held: dict[str, list[tuple]] = {}

    def write(self, name: str, calls: list[tuple]) -> None:
        table = arrow_table(SCHEMAS["genotype_calls"], calls)
        pq.write_table(table, self.folder / name, compression="none")
        self.held[name] = calls

    def delete(self, name: str) -> None:
        (self.folder / name).unlink()
        del self.held[name]

    def alter_unseen(self, name: str, transform) -> None:
        """Apply a size-preserving transform to a file's bytes and restore its modification time."""
        path = self.folder / name
        original_stat = path.stat()
        path.write_bytes(transform(path.read_bytes()))
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    def ruin(self, name: str) -> None:
        """Corrupt a file so that any attempt to reread it fails."""
        self.alter_unseen(name, lambda content: b"x" * len(content))

    def run(self, job=warehouse.refresh_allele_counts, **options) -> list[tuple]:
        paths = {"genotypes": str(self.folder), "out_dir": str(self.out_dir)}
        return rows_of(job(self.spark, self.data_dir, **paths, **options))

    def fresh_counts(self) -> dict[str, tuple[int, int]]:
        alleles = Counter()
        for sample, variant, call_type, *_ in sum(self.held.values(), []):
            for arm, members in enumerate((CASES, CONTROLS)):
                alleles[variant, arm] += (sample in members) * (
                    1 + (call_type == "hom")
                )
        return {v: (alleles[v, 0], alleles[v, 1]) for v, _ in +alleles if v is not None}


@pytest.fixture
def source(spark, biobank, tmp_path) -> MutableSource:
    return MutableSource(spark, biobank, tmp_path)


def make_call(sample: int, variant: str, call_type: str, month: int = 1) -> tuple:
    return (sample, variant, call_type, 9, 30, sample, utc(2024, month, 1))


def test_refresh_reports_each_change_type(source):
    source.write("stays.parquet", [(1, "same", "hom"), (4, "edited", "het")])
    source.write("goes 100%.parquet", [(3, "gone", "het")])
    source.write("é [1].parquet", [(1, "edited", "het")])
    assert {row[-1] for row in source.run()} == {"inserted"}

    source.ruin("stays.parquet")
    source.delete("goes 100%.parquet")
    source.write("é [1].parquet", [(1, "edited", "hom")])
    source.write(
        "new.parquet", [(5, "new", None), (5, "new", None), (9, "outsider"), (1, None)]
    )
    assert source.run() == [
        ("edited", 1, 1, 2, 1, "updated"),
        ("gone", 1, 1, 0, 0, "deleted"),
        ("new", 0, 0, 0, 2, "inserted"),
        ("same", 2, 0, 2, 0, "unchanged"),
    ]

    for name in source.held:
        source.ruin(name)
    paths_before = set(source.out_dir.rglob("*"))
    assert [row[-1] for row in source.run()] == ["unchanged"] * 3
    assert set(source.out_dir.rglob("*")) == paths_before


def test_incremental_refreshes_match_full_recompute(source):
    rng, counts = random.Random(3), {}
    for written, deleted in (
        ("", ""),
        ("abc", ""),
        ("a", "b"),
        ("ab", ""),
        ("d", "c"),
        ("", "abd"),
    ):
        for name in written:
            choices = (range(7), [None, *"tuvwxyz"], ["het", "hom"])
            source.write(name, [tuple(map(rng.choice, choices)) for _ in range(6)])
        for name in deleted:
            source.delete(name)
        report = source.run()
        assert {row[0]: row[1:3] for row in report if any(row[1:3])} == counts
        counts = source.fresh_counts()
        assert {row[0]: row[3:5] for row in report if any(row[3:5])} == counts


def test_recount_detects_edit_with_unchanged_size_and_mtime(source):
    source.write("calls", [(1, "v", "het")])
    source.run()
    source.alter_unseen("calls", lambda content: content.replace(b"het", b"hom"))
    assert source.run(recount=True) == [("v", 1, 0, 2, 0, "updated")]


def test_refresh_interrupted_before_commit_leaves_state_unchanged(
    spark, source, monkeypatch
):
    def refresh() -> Changes:
        scan = partial(spark.read.parquet, str(source.folder))
        return store.refresh(
            str(source.folder), scan, lambda df: df.groupBy("file_id").count()
        )

    def interrupt(*_) -> None:
        raise InterruptedError

    store = FileTotals(spark, str(source.out_dir), [])
    source.write("first", [(1,)])
    assert refresh() == Changes(added=1)
    source.write("first", [(1,)] * 2)
    source.write("second", [(1,)] * 4)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Files, "publish", interrupt)
        refresh()
    assert rows_of(store.totals()) == [(1,)]
    assert refresh() == Changes(added=1, edited=1)
    assert rows_of(store.totals()) == [(6,)] and store.manifest().count() == 2


def test_upsert_detects_changed_run_of_equal_size_and_supports_reconcile(source):
    def run_upsert(**options) -> list[tuple]:
        return [
            row[:3]
            for row in source.run(warehouse.latest_calls_upsert, buckets=2, **options)
        ]

    source.write("other", [make_call(sample, "v", "het") for sample in (2, 3, 4)])
    unchanged_rows = [(2, "v", 1), (3, "v", 1), (4, "v", 1)]
    source.write("own", [make_call(1, "v", "het", 2), make_call(1, "w", "het", 2)])
    run_upsert()
    source.ruin("other")
    source.write("own", [make_call(1, "v", "hom", 3), make_call(1, "w", "het", 2)])
    assert run_upsert() == [(1, "v", 2), (1, "w", 1), *unchanged_rows]
    source.write("own", [make_call(1, "v", "het", 1)])
    assert run_upsert() == [(1, "v", 2), (1, "w", 1), *unchanged_rows]
    assert run_upsert(reconcile=True) == [(1, "v", 1), *unchanged_rows]


def test_incremental_counts_detect_corrected_call_automatically(source):
    source.write("calls", [make_call(1, "v", "het")])
    source.run(warehouse.incremental_allele_counts)
    source.write("calls", [make_call(1, "v", "hom")])
    assert source.run(warehouse.incremental_allele_counts) == [
        ("2024Q1", "v", 2, 0, 2, 0)
    ]


def test_incremental_counts_read_only_files_of_changed_release(source):
    source.write("a", [make_call(1, "v", "het")])
    source.write("b", [make_call(4, "v", "het", 5)])
    source.run(warehouse.incremental_allele_counts)
    source.ruin("a")
    source.write("c", [make_call(2, "v", "hom", 6)])
    release_counts = source.run(warehouse.incremental_allele_counts)
    assert release_counts == [("2024Q1", "v", 1, 0, 1, 0), ("2024Q2", "v", 2, 1, 3, 1)]


def test_rejects_source_missing_required_column(source):
    pq.write_table(
        arrow_table("sample_id bigint, a_id string", [(1, "v")]), source.folder / "raw"
    )
    with pytest.raises(ValueError, match="no column type"):
        source.run()


def test_refresh_detects_catalog_table_reload(spark, biobank, out_dir):
    for call_type in ("het", "hom"):
        input_dir = biobank(
            genotype_calls=[(1, "1_5_A_G", call_type)],
            cohort_members=[(MYOPIA.cases, 1)],
        )
        warehouse.genotype_ingest(spark, input_dir, table="watched")
        result_df = warehouse.refresh_allele_counts(
            spark, input_dir, genotypes="watched", out_dir=out_dir
        )
    assert rows_of(result_df) == [("1_5_A_G", 1, 0, 2, 0, "updated")]


class RowCounter(FileTotals):
    """An incremental row counter with a hook that runs after the source files are listed."""

    def __init__(self, source: MutableSource):
        super().__init__(source.spark, str(source.out_dir), [])
        self.reader = source.spark.read.schema("sample_id bigint")
        self.path = str(source.folder)

    def follow(
        self, after_listing=lambda: None, planned: bool = False, **options
    ) -> Changes:
        def scan():
            planned_df = self.reader.parquet(self.path)
            after_listing()
            return planned_df if planned else self.reader.parquet(self.path)

        return self.refresh(
            self.path, scan, lambda df: df.groupBy("file_id").count(), **options
        )


def test_touched_file_is_read_once_and_all_versions_remain_readable(source):
    store = RowCounter(source)
    assert store.history().count() == 0
    source.write("a", [(1,)])
    source.write("b", [(1,)] * 2)
    store.follow()
    assert store.follow(recount=True) == Changes() and store.version() == 1
    os.utime(source.folder / "a", (1e9, 1e9))
    assert store.follow() == Changes() and store.version() == 1
    assert store.follow(note_touched=True) == Changes()
    source.ruin("a")
    source.delete("b")
    assert store.follow() == Changes(deleted=1)
    assert [store.totals(version).first()[0] for version in (1, 2, 3)] == [3, 3, 1]
    log = [
        (version, path[-1], change)
        for version, path, change, *_ in rows_of(store.history())
    ]
    assert log == [
        (1, "a", "added"),
        (1, "b", "added"),
        (2, "a", "edited"),
        (3, "b", "deleted"),
    ]
    with pytest.raises(ValueError, match="no version 4"):
        store.totals(4)


@pytest.mark.parametrize("planned", [False, True])
def test_file_missing_during_scan_is_counted_once_restored(source, tmp_path, planned):
    store = RowCounter(source)
    path = source.folder / "b"
    backup = tmp_path / "away"
    source.write("a", [(1,)])
    source.write("b", [(1,)] * 2)
    assert store.follow(
        lambda: path.exists() and path.rename(backup), planned
    ) == Changes(added=1)
    backup.rename(path)
    assert store.follow(lambda: source.write("late", [(1,)] * 4)) == Changes(added=1)
    assert rows_of(store.totals()) == [(3,)]


def test_continuously_changing_file_fails_without_storing_state(source):
    store = RowCounter(source)
    source.write("a", [(1,)])
    with pytest.raises(SourceChanged):
        store.follow(lambda: source.write("a", source.held["a"] * 2))
    assert not store.exist() and not list(source.out_dir.iterdir())


def test_concurrent_refresh_does_not_double_count_files(source):
    store = RowCounter(source)
    source.write("a", [(1,)])
    with pytest.raises(FileExistsError):
        store.follow(RowCounter(source).follow)
    assert rows_of(store.totals()) == [(1,)]


def test_delivery_audit_detects_changed_runs_regardless_of_file_layout(source):
    audit = partial(source.run, warehouse.delivery_audit)
    unchanged = [(1, "v", "het"), (1, "v", "het"), (1, None, None)]
    source.write(
        "a", [*unchanged[:2], (2, "v", "het", 9, None, 2), make_call(3, "v", "hom")]
    )
    source.write("b", unchanged[2:])
    audit()
    source.delete("a")
    source.write(
        "b", [(2, "v", "het", None, 9, 2), *unchanged[::-1], make_call(4, "w", "het")]
    )
    expected = [
        (1, None, 3, 3, "unchanged"),
        (2, 2, 1, 1, "edited"),
        (3, 3, 1, 0, "deleted"),
        (4, 4, 0, 1, "added"),
    ]
    assert audit() == expected
    source.ruin("b")
    assert [row[-1] for row in audit()] == ["unchanged"] * 3 and audit(
        since=1
    ) == expected
