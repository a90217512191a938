"""Deduplicate calls to one genotype per sample and variant, without shuffling one row per call.

Duplicate calls can appear anywhere in the table, so deduplication needs a shuffle. To keep it
small, each sample is assigned an index (``seat``), and samples are packed 64 to a word, with one
bitmap for "has a call" and one for "has a call of dosage 2". Bitwise OR is idempotent, which
removes the duplicates. Samples with colocated calls get adjacent indices, so map-side aggregation
reduces the calls of a common variant to a few words before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.calls import dosage
from cohortscan.operators.joins import lookup_join
from cohortscan.sources.scratch import materialize

# Samples are ordered by the range of 2 ** _RANGE_BITS partition rows that holds their first call.
_RANGE_BITS = 16


def _attribute_columns(samples: DataFrame) -> list[str]:
    return [name for name in samples.columns if name not in ("sample_id", "seat")]


def called_samples(calls: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each called sample with the row range of its first call and any ``extra_aggs``.

    This lets a job compute per-sample aggregates in the scan that indexing already requires.
    """
    range_id = F.shiftright(F.monotonically_increasing_id(), _RANGE_BITS)
    with_range_id = calls.withColumn("_part", range_id)
    return with_range_id.groupBy("sample_id").agg(
        F.expr("min(_part) AS _part"), *extra_aggs
    )


def index_called_samples(
    called: DataFrame, samples: DataFrame | None = None
) -> DataFrame:
    """Assign an index (``seat``) to ``called_samples`` output, restricted to ``samples`` if given.

    Samples with the same attribute values get adjacent indices.
    """
    called = called.select("sample_id", "_part")
    if samples is not None:
        called = samples.join(called, "sample_id")
    sorted_samples = called.orderBy(*_attribute_columns(called), "sample_id").drop(
        "_part"
    )
    return materialize(
        sorted_samples.withColumn("seat", F.monotonically_increasing_id())
    )


def assign_sample_indices(
    calls: DataFrame, samples: DataFrame | None = None
) -> DataFrame:
    """Assign an index to each of ``samples`` that has a call. Reads only the calls' sample IDs."""
    return index_called_samples(called_samples(calls), samples)


def pack_genotypes(
    calls: DataFrame, sample_indices: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Build ``carriers`` and ``homs`` bitmaps per ``variant_id``, ``word`` and sample attributes.

    ``extra_aggs`` are additional aggregates over each word's calls and may reference ``dosage``.
    """
    bit_mask = "shiftleft(1L, int(seat & 63))"
    dosages = calls.filter("a_id IS NOT NULL").withColumn("dosage", dosage())
    return (
        lookup_join(dosages, sample_indices, "sample_id")
        .groupBy(
            F.expr("a_id AS variant_id"),
            F.expr("seat >> 6 AS word"),
            *_attribute_columns(sample_indices),
        )
        .agg(
            F.expr(f"bit_or({bit_mask}) AS carriers"),
            F.expr(f"bit_or(IF(dosage = 2, {bit_mask}, 0)) AS homs"),
            *extra_aggs,
        )
    )


def unpack_genotypes(words: DataFrame) -> DataFrame:
    """Unpack each word into one row per carrier, with its index (``seat``) and ``dosage``."""
    # Fast path: most words belong to rare variants and have one carrier, so skip the 64-bit scan.
    single_bit_index = "IF(carriers < 0, 63, bit_count(carriers - 1))"
    bit_indices = (
        f"IF(bit_count(carriers) = 1, array({single_bit_index}), sequence(0, 63))"
    )
    exploded = words.selectExpr("*", f"explode({bit_indices}) AS _bit")
    return exploded.filter("getbit(carriers, _bit) = 1").selectExpr(
        "* EXCEPT (word, carriers, homs, _bit)",
        "64 * word + _bit AS seat",
        "1 + getbit(homs, _bit) AS dosage",
    )


def count_packed_genotypes(words: DataFrame) -> DataFrame:
    """Compute each word's ``n_het`` and ``n_hom`` sample counts and total ``dosage``."""
    return words.selectExpr(
        "* EXCEPT (word, carriers, homs)",
        "bit_count(carriers) - bit_count(homs) AS n_het",
        "bit_count(homs) AS n_hom",
        "bit_count(carriers) + bit_count(homs) AS dosage",
    )


def partial_genotype_counts(
    calls: DataFrame, samples: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute partial genotype counts per variant among ``samples``, for the caller to sum.

    Each row covers a subset of samples with the same values in all attribute columns of
    ``samples``, and includes those columns. No sample is counted twice.
    """
    return count_packed_genotypes(
        pack_genotypes(calls, assign_sample_indices(calls, samples), extra_aggs)
    )
