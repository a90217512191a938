"""Test writing and reading PLINK filesets: file format, tiling, input splits and region filters.

All samples and genotypes are synthetic.
"""

import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from cohortscan.plans import exchange, exchange_sql, studies
from cohortscan.sources import plink_reader, plink_writer
from cohortscan.sources.plink_reader import read_plink
from cohortscan.sources.plink_writer import PlinkLayout, write_plink
from cohortscan.sources.tables import SCHEMAS
from tests.support import assert_same_rows, create_df, query_duckdb, rows_of

SAMPLES_SCHEMA = "sample_id bigint, sex string, is_case boolean"


def write_random_fileset(prefix: Path, n_samples: int) -> list[tuple]:
    """Write a random fileset, encoding one genotype at a time, and return its calls."""
    rng = np.random.default_rng(n_samples)
    calls = []
    bim = ""
    bed = b"\x6c\x1b\x01"
    for bp in range(1, 61):
        chrom_code, chrom = [("1", "1"), ("23", "X")][rng.integers(2)]
        bim += (
            f"{chrom_code} rs{bp}\t0.5  {bp} T {'C' * bp}"
            + ["\n", "\r\n", "\n\n"][bp % 3]
        )
        bits = 0
        for sample, genotype in enumerate(rng.integers(4, size=n_samples).tolist()):
            bits |= genotype << 2 * sample
            if zygosity := {0b00: "hom", 0b10: "het"}.get(genotype):
                calls.append(
                    (f"{prefix.name}{sample}", f"{chrom}_{bp}_{'C' * bp}_T", zygosity)
                )
        bed += bits.to_bytes((n_samples + 3) // 4, "little")
    fam = "".join(f"family {prefix.name}{n} 0 0 0 -9\n" for n in range(n_samples))
    for suffix, content in (
        (".bed", bed),
        (".bim", bim.strip().encode()),
        (".fam", fam.encode()),
    ):
        prefix.with_suffix(suffix).write_bytes(content)
    return calls


def read_call_rows(spark, path: Path, region: str = "", **options) -> list[tuple]:
    calls = read_plink(spark, str(path), region, "string", **options)
    return rows_of(calls.select("sample_id", "a_id", "type"))


def test_write_plink_produces_expected_bytes_and_rejects_overwrite(spark, out_dir):
    calls = [(1, "2_9_A_G", "het"), (1, "2_9_A_G", "hom"), (2, "2_9_A_G", None)]
    calls += [
        (50, "10_3_AT_A", "HOM"),
        (3, "2_8_A_G", "hom"),
        (99, "2_9_A_G", "hom"),
        (4, None),
    ]
    variants = [
        ("10_3_AT_A",),
        ("2_9_A_G",),
        ("2_9_A_G",),
        ("X_1_C_T",),
        ("junk",),
        (None,),
    ]
    samples = [
        (50, "F", True),
        (1, "M", False),
        (2, "U"),
        (3, "F"),
        (3, "M"),
        (4,),
        (None, "F"),
    ]
    tables = create_df(spark, SCHEMAS["genotype_calls"], calls), create_df(
        spark, "a_id string", variants
    )
    assert write_plink(*tables, create_df(spark, SAMPLES_SCHEMA, samples), out_dir) == 1
    bed, bim, fam = (path.read_bytes() for path in sorted(Path(out_dir).glob("batch*")))
    assert bed.hex(" ") == "6c 1b 01 f8 03 ff 02 ff 03"
    assert bim.replace(b"\t", b" ").splitlines() == [
        b"2 2_9_A_G 0 9 G A",
        b"10 10_3_AT_A 0 3 A AT",
        b"X X_1_C_T 0 1 T C",
    ]
    assert fam.replace(b"\t", b" ").splitlines() == [
        b"1 1 0 0 1 1",
        *(b"%d %d 0 0 0 -9" % (n, n) for n in (2, 3, 4)),
        b"50 50 0 0 2 2",
    ]
    with pytest.raises(FileExistsError):
        write_plink(*tables, create_df(spark, SAMPLES_SCHEMA, samples), out_dir)


@pytest.mark.parametrize("split_bytes", [1, 50, 10**6])
def test_external_filesets_yield_each_call_once_for_any_split_size(
    spark, tmp_path, split_bytes
):
    sample_counts = {"a": 1, "b": 8, "c": 67, "d": 0}
    expected = [
        call
        for name, n in sample_counts.items()
        for call in write_random_fileset(tmp_path / name, n)
    ]
    assert read_call_rows(spark, tmp_path, split_bytes=split_bytes) == sorted(expected)


def test_reads_region_from_single_unsorted_fileset(spark, tmp_path):
    calls = write_random_fileset(tmp_path / "a", 13)
    _ = write_random_fileset(tmp_path / "b", 5)
    region_prefixes = tuple(f"X_{bp}_" for bp in range(10, 41))
    expected = sorted(call for call in calls if call[1].startswith(region_prefixes))
    assert (
        read_call_rows(spark, tmp_path / "a.bed", "X:10-40", split_bytes=40)
        == expected
        != []
    )
    assert read_call_rows(spark, tmp_path / "a.bed", "9") == []


# Each case deliberately corrupts one file.
@pytest.mark.parametrize(
    ("name", "damage", "message"),
    [
        ("a.bed", lambda content: content[:-1], "doesn't have the size"),
        ("a.bed", lambda content: b"\x6c\x1b\x00" + content[3:], "a row per variant"),
        ("a.bim", lambda content: content + b"\n1 rs0 7", "a line of 3 fields"),
    ],
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, name, damage, message):
    write_random_fileset(tmp_path / "a", 5)
    (tmp_path / name).write_bytes(damage((tmp_path / name).read_bytes()))
    with pytest.raises(PySparkException, match=f"{name} .*{message}"):
        read_call_rows(spark, tmp_path)


def test_small_tiles_round_trip_to_valid_study_input(
    spark, awkward, out_dir, scattered
):
    layout = PlinkLayout(samples_per_fileset=64, bed_bytes=80)
    actual = exchange.plink_round_trip(spark, awkward, layout=layout, out_dir=out_dir)
    assert_same_rows(actual, query_duckdb(awkward, exchange_sql.PLINK_ROUND_TRIP))
    file_sizes = {
        path.name: path.stat().st_size for path in Path(out_dir).glob("plink/*.bed")
    }
    assert (
        "batch-00001-part-00001.bed" in file_sizes
        and max(file_sizes.values()) == 3 + 80
    )
    assert (
        studies.allele_frequencies(
            spark, awkward, genotypes=f"{out_dir}/genotypes"
        ).count()
        > 5
    )


def test_large_fileset_is_written_and_decoded_in_small_batches(tmp_path):
    n_variants, n_samples = 200, 640_000 - 3
    column_offsets = np.arange(0, n_samples, 64)
    word = {"row": 150, "carriers": -1, "homs": 1}
    word_batch = pa.record_batch(
        {"column": column_offsets}
        | {k: [v] * len(column_offsets) for k, v in word.items()}
    )
    tracemalloc.start()
    with pa.output_stream(tmp_path / "a.bed") as output:
        plink_writer._write_bed(
            n_variants, n_samples, iter([word_batch[:77], word_batch[77:]]), output
        )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < (tmp_path / "a.bed").stat().st_size / 4

    split = {"fileset": str(tmp_path / "a"), "n_variants": n_variants, "first": 0}
    loci = {n: ("1", n, "A", "C") for n in range(n_variants)}
    sample_ids = pa.array(np.arange(n_samples))
    batches = list(plink_reader._decode_split(split, loci, sample_ids))
    actual = pa.Table.from_batches(batches).to_pandas()
    assert max(map(len, batches)) < n_samples / 4
    assert np.array_equal(actual.sample_id, sample_ids) and (actual.bp == 150).all()
    assert np.array_equal(actual.sample_id[actual.type == "hom"], column_offsets)


def test_round_trip_handles_empty_table(spark, biobank):
    assert exchange.plink_round_trip(spark, biobank()).count() == 0
