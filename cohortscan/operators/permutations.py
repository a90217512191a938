"""P-values from permuting case labels, which account for correlation between markers.

Samples are hashed into blocks. A uniform permutation of all labels is equivalent to drawing each
block's case count from a hypergeometric distribution and then permuting within blocks. Blocks can
therefore be processed independently, with one matrix product for all permutations of a block.
Markers are also split into tiles. Every tile of a block generates the same labels, so task memory
is independent of both the sample count and the marker count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.operators.panel import GenotypeMatrix, to_lists, to_matrix
from cohortscan.operators.ranking import DEFAULT_SEED, seeded_hash
from cohortscan.sources.scratch import materialize

_BLOCK_SAMPLES = 4096
_TILE_MARKERS = 1024
# Statistics within this factor of each other are treated as ties.
_TIED = 1 - 1e-12

Batches = Iterator[pa.RecordBatch]


def _cases_in_block(
    block: int, block_sizes: np.ndarray, n_cases: int, draws: int, seed: int
) -> np.ndarray:
    """Return the number of cases assigned to ``block`` in each permutation.

    Cases are allocated by repeatedly bisecting the range of blocks. Each split has its own seed,
    so all blocks compute the same split without coordination.
    """
    low = 0
    high = len(block_sizes)
    cases = np.full(draws, n_cases)
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        left = rng.hypergeometric(
            block_sizes[low:mid].sum(), block_sizes[mid:high].sum(), cases
        )
        low, high, cases = (
            (low, mid, left) if block < mid else (mid, high, cases - left)
        )
    return cases


def _tile_dosages(matrix: GenotypeMatrix, rows: DataFrame) -> DataFrame:
    """Return one row of ``dosages`` per sample and marker ``tile``."""
    iter_slices = matrix.slicer()
    width = _TILE_MARKERS

    def split_into_tiles(batches: Batches) -> Batches:
        for samples, dosages in iter_slices(batches):
            for start in range(0, dosages.shape[1], width):
                tile = samples.drop_columns("alleles").append_column(
                    "tile", [start] * len(samples)
                )
                tile_dosages = dosages[:, start : start + width].astype(np.int8)
                yield tile.append_column("dosages", to_lists(tile_dosages))

    sample_ddl = rows.drop("alleles").schema.toDDL()
    return rows.mapInArrow(
        split_into_tiles, f"{sample_ddl}, tile bigint, dosages array<tinyint>"
    )


def _block_sums(
    matrix: GenotypeMatrix, n: int, n_cases: int, draws: int, seed: int
) -> DataFrame:
    """Compute ``sums`` for each block and ``tile``, flattened in marker order.

    Each marker has its dosage sum and sum of squares, followed by its case allele count under each
    labelling. The observed labelling comes first.
    """
    block_sizes = np.zeros(max(1, math.ceil(n / _BLOCK_SAMPLES)), np.int64)
    rows = matrix.rows.withColumn(
        "block", seeded_hash(seed, "sample_id") % len(block_sizes)
    )
    block_counts = rows.groupBy("block").count().toArrow()
    block_sizes[block_counts["block"].to_numpy()] = block_counts["count"].to_numpy()

    def permute_and_sum(samples: pa.Table) -> pa.Table:
        samples = samples.sort_by("sample_id")
        block = samples["block"][0].as_py()
        case_counts = _cases_in_block(block, block_sizes, n_cases, draws, seed)
        labels = np.arange(len(samples)) < case_counts[:, None]
        labels = np.random.default_rng([seed, block, block + 1]).permuted(
            labels, axis=1
        )
        labels = np.vstack([samples["is_case"].to_numpy(), labels]).T.astype(np.float32)
        dosages = to_matrix(samples["dosages"].combine_chunks()).T.astype(np.float32)
        sums = np.column_stack(
            [dosages.sum(1), np.square(dosages).sum(1), dosages @ labels]
        )
        return pa.table(
            {"tile": samples["tile"][:1], "sums": to_lists(sums.reshape(1, -1))}
        )

    blocks = _tile_dosages(matrix, rows).groupBy("block", "tile")
    return blocks.applyInArrow(permute_and_sum, "tile bigint, sums array<float>")


def permutation_test(
    matrix: GenotypeMatrix, draws: int = 999, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute each varying marker's trend ``chi2`` and two p-values from ``draws`` permutations.

    The rows must have ``is_case``. ``p_marker`` is the fraction of labellings in which the marker's
    statistic is at least its observed value, and ``p_study`` is the fraction in which any marker's
    statistic reaches that value. The observed labelling is included, so neither is ever 0.
    """
    n, n_cases = matrix.rows.selectExpr("count(*)", "count_if(is_case)").first()

    def compute_tile_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Yield a tile's per-marker results and its maximum statistic (``best``) per labelling."""
        sums = 0
        for batch in batches:
            start = batch["tile"][0].as_py()
            sums = sums + to_matrix(batch["sums"]).sum(0, float)
        total, sum_squares, case_alleles = np.split(
            sums.reshape(-1, draws + 3), [1, 2], axis=1
        )
        denominator = (n * sum_squares - total**2) * n_cases * (n - n_cases)
        varying = np.flatnonzero(denominator)
        chi2 = (
            n
            * np.square(n * case_alleles - n_cases * total)[varying]
            / denominator[varying]
        )
        p_marker = (chi2 >= _TIED * chi2[:, :1]).mean(1)
        columns = (start + varying, chi2[:, 0], p_marker, chi2.max(0, initial=0))
        yield pa.record_batch(
            [to_lists(values[None]) for values in columns], column_names
        )

    column_names = ["marker", "chi2", "p_marker", "best"]
    schema = "marker array<bigint>, chi2 array<double>, p_marker array<double>, best array<double>"
    sums = _block_sums(matrix, n, n_cases, draws, seed)
    tiles = materialize(sums.groupBy("tile").applyInArrow(compute_tile_stats, schema))
    max_chi2 = np.sort(
        tiles.selectExpr("posexplode(best)").groupBy("pos").max("col").toArrow()[1]
    )

    @F.arrow_udf("double")
    def p_study(chi2: pa.Array) -> pa.Array:
        return pa.array(
            (len(max_chi2) - max_chi2.searchsorted(_TIED * chi2.to_numpy()))
            / len(max_chi2)
        )

    variant_ids = pa.array(matrix.markers["variant_id"], pa.string())
    marker_lookup = pa.table(
        {"marker": np.arange(len(variant_ids)), "variant_id": variant_ids}
    )
    marker_stats = tiles.selectExpr("inline(arrays_zip(marker, chi2, p_marker))")
    results = marker_stats.join(
        tiles.sparkSession.createDataFrame(marker_lookup), "marker"
    )
    return results.select(
        "variant_id", "chi2", "p_marker", p_study("chi2").alias("p_study")
    )
