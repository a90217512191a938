"""Sample-by-marker dosage matrix for a marker panel, partitioned by sample.

Used by models with one weight per marker. Only a few vectors of that length are collected to the
driver, regardless of the sample count; a marker-by-marker matrix is never built.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from cohortscan.functions.calls import dosage
from cohortscan.functions.sorted_batches import Batches, groups
from cohortscan.operators.joins import lookup_join, repartition_across_cluster
from cohortscan.sources.scratch import materialize

_CELLS_PER_SLICE = 4_000_000
_VALUES_PER_CHUNK = 8192
_VARIANTS_AT_ONCE = 512

Slices = Iterator[tuple[pa.RecordBatch, np.ndarray]]


def to_matrix(list_array: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a 2D array."""
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2D array to an Arrow column with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        start = batch["start"][:1]
        total = total + to_matrix(batch["values"]).sum(0, keepdims=True)
    yield pa.record_batch({"start": start, "values": to_lists(total)})


def _carrier_sums(
    codes: pa.ListArray, values: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each variant number in ``codes`` with its dosage-weighted sum of ``values``."""
    row_idx = np.repeat(np.arange(len(codes)), codes.value_lengths())
    flat_codes = np.array(codes.flatten())
    variants = pa.array(flat_codes >> 1).dictionary_encode()
    variant_idx = np.array(variants.indices)
    variant_numbers = variants.dictionary.to_pylist()
    chunk_size = max(1, _CELLS_PER_SLICE // len(codes))
    for start in range(0, len(variant_numbers), chunk_size):
        chunk = variant_numbers[start : start + chunk_size]
        dosages = np.zeros((len(chunk), len(codes)))
        for copies in (1, 2):
            mask = (variant_idx // chunk_size == start // chunk_size) & (
                flat_codes & 1 == copies - 1
            )
            dosages[variant_idx[mask] - start, row_idx[mask]] = copies
        yield from zip(chunk, dosages @ values)


def _sums_to_batches(sums: Iterable[tuple[int, np.ndarray]], width: int) -> Batches:
    for chunk in batched(sums, min(_VARIANTS_AT_ONCE, 1 + _CELLS_PER_SLICE // width)):
        numbers, values = zip(*chunk)
        yield pa.record_batch(
            {"number": pa.array(numbers), "values": to_lists(np.array(values))}
        )


@dataclass(frozen=True)
class GenotypeMatrix:
    """Sparse dosage matrix with one row per sample and one column per selected marker.

    Attributes:
        rows: The sample columns plus ``alleles``, which contains a marker's index once for each
            ALT copy the sample carries.
        markers: ``variant_id``, ``chrom`` and ``bp`` by marker index, in genome order.
    """

    rows: DataFrame
    markers: pd.DataFrame

    @classmethod
    def build(
        cls, calls: DataFrame, panel: DataFrame, samples: DataFrame
    ) -> "GenotypeMatrix":
        """Build the matrix for ``samples``, even those without calls. Shuffles one row per run."""
        markers = panel.selectExpr("a_id AS variant_id", "chrom", "bp").toArrow()
        markers = markers.sort_by(
            [(name, "ascending") for name in ("chrom", "bp", "variant_id")]
        )
        marker_indices = pa.table(
            {
                "a_id": markers["variant_id"],
                "marker": np.arange(markers.num_rows, dtype=np.int32),
            }
        )
        size_bytes = marker_indices.nbytes + 48 * marker_indices.num_rows
        lookup = calls.sparkSession.createDataFrame(marker_indices)
        indexed_calls = lookup_join(calls, lookup, "a_id", size=size_bytes)
        # Code 2m is the first ALT copy of marker m; 2m + 1 is the second, which implies the first.
        code = F.expr("2 * marker - 1") + dosage()
        sample_codes = indexed_calls.groupBy("sample_id").agg(
            F.collect_set(code).alias("codes")
        )
        copies_sql = "array_union(codes, transform(codes, code -> code & -2))"
        rows = samples.join(sample_codes, "sample_id", "left").selectExpr(
            "* EXCEPT (codes)",
            f"coalesce(transform({copies_sql}, code -> code >> 1), array()) AS alleles",
        )
        return cls(rows, markers.to_pandas())

    def materialized(self) -> "GenotypeMatrix":
        """Return a materialized copy so that later passes don't rescan the calls."""
        return replace(
            self, rows=materialize(repartition_across_cluster(self.rows, "sample_id"))
        )

    def with_rows(self, rows: DataFrame) -> "GenotypeMatrix":
        """Return a copy with the same markers and new ``rows`` derived from ``self.rows``."""
        return replace(self, rows=rows)

    def with_markers(self, mask: np.ndarray | pd.Series) -> "GenotypeMatrix":
        """Return a copy with only the markers where ``mask`` is true."""
        return replace(self, markers=self.markers[np.asarray(mask, bool)])

    def slicer(self) -> Callable[[Iterable[pa.RecordBatch]], Slices]:
        """Return an executor-side function that splits batches into slices with dense dosages."""
        width = len(self.markers)
        # Unselected markers map to one extra column, which is discarded.
        marker_to_column = np.full(
            max(self.markers.index, default=0) + 2, width, np.int32
        )
        marker_to_column[self.markers.index] = np.arange(width)
        rows_per_slice = max(1, _CELLS_PER_SLICE // (width + 1))

        def iter_slices(batches: Iterable[pa.RecordBatch]) -> Slices:
            for batch in batches:
                for start in range(0, batch.num_rows, rows_per_slice):
                    rows = batch.slice(start, rows_per_slice)
                    alleles = rows["alleles"]
                    row_offsets = np.arange(rows.num_rows) * (width + 1)
                    flat_indices = np.repeat(row_offsets, alleles.value_lengths())
                    flat_indices += marker_to_column.take(
                        alleles.flatten(), mode="clip"
                    )
                    dosages = np.zeros((rows.num_rows, width + 1))
                    np.add.at(dosages.ravel(), flat_indices, 1.0)
                    yield rows, dosages[:, :width]

        return iter_slices

    def sum(
        self, map_fn: Callable[[pa.RecordBatch, np.ndarray], np.ndarray], shape: tuple
    ) -> np.ndarray:
        """Sum ``map_fn(rows, dosages)`` over all slices, first per partition and then by chunk."""
        iter_slices = self.slicer()

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            values = sum(
                (map_fn(*row_slice) for row_slice in iter_slices(batches)),
                np.zeros(shape),
            ).ravel()
            for start in range(0, len(values), _VALUES_PER_CHUNK):
                chunk = values[None, start : start + _VALUES_PER_CHUNK]
                yield pa.record_batch({"start": [start], "values": to_lists(chunk)})

        schema = "start bigint, values array<double>"
        partial_sums = self.rows.mapInArrow(sum_partition, schema)
        chunks = (
            partial_sums.groupBy("start").applyInArrow(_sum_chunks, schema).toArrow()
        )
        if not chunks.num_rows:
            return np.zeros(shape)
        values = chunks.sort_by("start")["values"].combine_chunks()
        return values.flatten().to_numpy().reshape(shape)

    def allele_totals_by(
        self, group: str, n_groups: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row count per group and a marker-by-group array of dosage sums.

        ``group`` is a SQL expression for the zero-based group index.
        """
        # Append sentinel marker -1 to every row to get the row counts.
        alleles = self.rows.selectExpr("explode(array_append(alleles, -1))", group)
        counts = (
            alleles.toDF("marker", "group").groupBy("marker", "group").count().toArrow()
        )
        totals = counts.to_pandas().pivot(
            index="marker", columns="group", values="count"
        )
        dense = totals.reindex(
            [-1, *self.markers.index], columns=range(n_groups)
        ).fillna(0)
        values = dense.to_numpy(np.int64)
        return values[0], values[1:]

    def allele_totals(self) -> tuple[int, np.ndarray]:
        """Return the row count and the dosage sum for each marker."""
        sizes, totals = self.allele_totals_by("0", 1)
        return int(sizes[0]), totals[:, 0]

    def with_common_markers(self, min_maf: float) -> "GenotypeMatrix":
        """Keep the markers whose minor allele frequency in these rows is at least ``min_maf``."""
        n, alt_counts = self.allele_totals()
        return self.with_markers(
            np.minimum(alt_counts, 2 * n - alt_counts) / max(2 * n, 1) >= min_maf
        )

    def gram_times(self, vectors: np.ndarray) -> np.ndarray:
        """Compute ``X'X @ vectors`` in one pass, where ``X`` is the dosage matrix."""
        dosages_only = self.with_rows(self.rows.select("alleles"))
        return dosages_only.sum(
            lambda _, dosages: dosages.T @ (dosages @ vectors), vectors.shape
        )

    def products_with(self, extra_sql: str, n_extra: int) -> np.ndarray:
        """Compute ``A'E``, where ``E`` is the array ``extra_sql`` and ``A = [dosages, E]``."""

        def compute_products(rows: pa.RecordBatch, dosages: np.ndarray) -> np.ndarray:
            values = to_matrix(rows["extra"])
            return np.vstack([dosages.T @ values, values.T @ values])

        projected = self.rows.selectExpr(
            "alleles", f"CAST({extra_sql} AS array<double>) AS extra"
        )
        return self.with_rows(projected).sum(
            compute_products, (len(self.markers) + n_extra, n_extra)
        )

    def products_with_variants(
        self, calls: DataFrame, variants: DataFrame, extra_sql: str
    ) -> DataFrame:
        """Compute ``A'g`` as ``values`` for each variant's dosage vector ``g``, in one pass.

        ``A`` is defined in ``products_with``. ``variants`` may be any size and has ``a_id`` and a
        bigint ``number``. The result is keyed by ``number`` and omits variants that no row carries.
        """
        iter_slices = self.slicer()
        width = len(self.markers) + 1

        def sum_partition(batches: Batches) -> Batches:
            sums = {}
            for rows, dosages in iter_slices(batches):
                values = np.hstack([dosages, to_matrix(rows["extra"])])
                for number, product in _carrier_sums(rows["codes"], values):
                    sums[number] = sums.get(number, 0) + product
                    if len(sums) * max(width, 100) > _CELLS_PER_SLICE:
                        yield from _sums_to_batches(sums.items(), width)
                        sums = {}
            yield from _sums_to_batches(sums.items(), width)

        def merge_partial_sums(batches: Batches) -> Batches:
            sums = (
                (
                    number,
                    sum(to_matrix(rows["values"]).sum(0) for rows in variant_batches),
                )
                for (number,), variant_batches in groups(batches, "number")
            )
            return _sums_to_batches(sums, width)

        indexed_calls = lookup_join(calls, variants.select("a_id", "number"), "a_id")
        codes = F.collect_set(F.expr("2 * number - 1") + dosage()).alias("codes")
        projected = self.rows.selectExpr(
            "sample_id", "alleles", f"CAST({extra_sql} AS array<double>) AS extra"
        )
        carriers = projected.join(
            indexed_calls.groupBy("sample_id").agg(codes), "sample_id"
        )
        schema = "number bigint, values array<double>"
        partial_sums = repartition_across_cluster(
            carriers.mapInArrow(sum_partition, schema), "number"
        )
        return partial_sums.sortWithinPartitions("number").mapInArrow(
            merge_partial_sums, schema
        )

    def times(self, weights: np.ndarray, extra_sql: str = "array(1)") -> DataFrame:
        """Return the sample columns plus ``scores = [dosages, extra_sql] @ weights``."""
        iter_slices = self.slicer()
        sample_fields = [field for field in self.rows.schema if field.name != "alleles"]
        schema = StructType(sample_fields).add("scores", ArrayType(DoubleType()))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, dosages in iter_slices(batches):
                marker_weights, extra_weights = np.split(weights, [dosages.shape[1]])
                scores = (
                    dosages @ marker_weights + to_matrix(rows["extra"]) @ extra_weights
                )
                samples = rows.drop_columns(["alleles", "extra"])
                yield samples.append_column("scores", to_lists(scores))

        extended = self.rows.selectExpr(
            "*", f"CAST({extra_sql} AS array<double>) AS extra"
        )
        return extended.mapInArrow(multiply, schema)
