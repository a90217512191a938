"""VCF reader and writer tests: file format, input splits, region queries and third-party files."""

import gzip
import json
from pathlib import Path

import pytest

from cohortscan.plans import exchange, exchange_sql, studies
from cohortscan.sources import bgzf
from cohortscan.sources.tables import SCHEMAS, Biobank
from cohortscan.sources.vcf_reader import Region, read_range, read_vcf
from cohortscan.sources.vcf_writer import VcfLayout, write_vcf
from tests.support import assert_same_rows, create_df, query_duckdb, rows_of, work_done

# Synthetic data mimicking other tools: multiallelic sites, phasing, extra fields, missing values.
EXTERNAL_VCF = """\
##fileformat=VCFv4.3
#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT ann bob cy
chr1 10 rs1 A G,TT 50 PASS AC=3 GT:AD:GQ:DP 0/0:9,0:99:9 1|2:0,3,4:31.6:7 2/2:0,0,8
chr1 20 . C T . . . GT ./. ./1 0|0
chr1 30 . C T . . . DS 0.1 1 2

chrX 5 . G <DEL> . . . GT:DP 1:. 0:4 1/1:12\r
""".replace(" ", "\t").encode()
EXTERNAL_VCF_CALLS = [
    ("ann", "chrX_5_G_<DEL>", "hom", None, None),
    ("bob", "chr1_10_A_G", "het", 7, 32),
    ("bob", "chr1_10_A_TT", "het", 7, 32),
    ("bob", "chr1_20_C_T", "het", None, None),
    ("cy", "chr1_10_A_TT", "hom", None, None),
    ("cy", "chrX_5_G_<DEL>", "hom", 12, None),
]
VCF_BYTES_BY_FILENAME = {
    "plain.vcf": EXTERNAL_VCF,
    "unended.vcf": EXTERNAL_VCF.rstrip(),
    "whole.vcf.gz": gzip.compress(EXTERNAL_VCF),
    "members.vcf.gz": b"".join(
        bgzf.compress(EXTERNAL_VCF[n : n + 23]) for n in range(0, 999, 23)
    ),
}


def test_write_vcf_matches_expected_file_content(spark, out_dir):
    calls = [
        *[(7, "2_100_A_G", "het", 30, None), (7, "2_100_A_G", "hom", 8, None)],
        *[
            (12, "2_100_A_C", "HOM", None, 5),
            (12, "2_99_AT_A"),
            (7, "Un_k41_5_N_T", None, 1, 2),
        ],
        (99, "2_0100_A_G", "het"),
    ]
    assert write_vcf(create_df(spark, SCHEMAS["genotype_calls"], calls), out_dir) == 1
    (path,) = Path(out_dir).glob("*.vcf")
    lines = path.read_text().splitlines()
    assert lines[:3] == [
        "##fileformat=VCFv4.2",
        "##contig=<ID=2>",
        "##contig=<ID=Un_k41>",
    ]
    assert [line.replace("\t", " ") for line in lines[6:]] == [
        "#CHROM POS ID REF ALT QUAL FILTER INFO FORMAT 7 12",
        "2 99 . AT A . . . GT:DP:GQ 0/0 0/1:.:.",
        "2 100 . A C . . . GT:DP:GQ 0/0 0/1:.:5",
        "2 100 . A G . . . GT:DP:GQ 1/1:30:. 0/0",
        "Un_k41 5 . N T . . . GT:DP:GQ 0/1:1:2 0/0",
    ]
    with pytest.raises(FileExistsError):
        write_vcf(create_df(spark, SCHEMAS["genotype_calls"], calls), out_dir)


@pytest.mark.parametrize("name", VCF_BYTES_BY_FILENAME)
def test_reads_each_call_once_for_any_split_size(tmp_path, name):
    (path := tmp_path / name).write_bytes(content := VCF_BYTES_BY_FILENAME[name])

    def read_splits(split_bytes: int) -> list[dict]:
        splits = (
            read_range(str(path), n, n + split_bytes, Region())
            for n in range(0, len(content), split_bytes)
        )
        return [row for split in splits for batch in split for row in batch.to_pylist()]

    assert len(expected := read_splits(len(content))) == len(EXTERNAL_VCF_CALLS)
    assert all(read_splits(split_bytes) == expected for split_bytes in range(1, 90))


def test_reads_third_party_vcf_files(spark, tmp_path):
    for name, content in (VCF_BYTES_BY_FILENAME | {"notes.txt": b"not VCF"}).items():
        (tmp_path / name).write_bytes(content)
    for region, expected in (
        ("", EXTERNAL_VCF_CALLS),
        ("chr1:11-", EXTERNAL_VCF_CALLS[3:4]),
        ("chr9", []),
    ):
        calls = read_vcf(spark, str(tmp_path), region, "string", split_bytes=200)
        actual = calls.select("sample_id", "a_id", "type", "read_depth", "quality")
        assert rows_of(actual) == [
            row for row in expected for _ in VCF_BYTES_BY_FILENAME
        ]


# Each replacement deliberately makes the file malformed.
@pytest.mark.parametrize(
    "damage", [(b"\t0|0", b""), (b"./1", b"0/2"), (b"#CHROM", b"CHROM")]
)
def test_malformed_vcf_error_includes_filename(tmp_path, damage):
    (path := tmp_path / "damaged.vcf").write_bytes(EXTERNAL_VCF.replace(*damage))
    with pytest.raises(ValueError, match="damaged.vcf is not valid VCF"):
        list(read_range(str(path), 0, 999, Region()))


def test_custom_layout_round_trips_to_valid_study_input(spark, awkward, out_dir):
    layout = VcfLayout(50, calls_per_file=500, records_per_block=3, compressed=True)
    actual = exchange.vcf_round_trip(spark, awkward, layout=layout, out_dir=out_dir)
    assert_same_rows(actual, query_duckdb(awkward, exchange_sql.VCF_ROUND_TRIP))
    assert len(paths := list(Path(out_dir).glob("vcf/*.vcf.gz"))) > 12
    for path in paths:
        lines = gzip.decompress(path.read_bytes()).decode().splitlines()
        loci = [
            (line.split()[0], int(line.split()[1])) for line in lines if line[0] != "#"
        ]
        assert lines[0] == "##fileformat=VCFv4.2" and loci == sorted(loci)

    calls = Biobank(spark, awkward).calls()
    unmatched_calls = calls.join(actual, calls.a_id == actual.variant_id, "left_anti")
    assert rows_of(spark.read.parquet(f"{out_dir}/quarantine")) == rows_of(
        unmatched_calls
    )
    assert (
        studies.allele_frequencies(
            spark, awkward, genotypes=f"{out_dir}/genotypes"
        ).count()
        > 20
    )


def test_region_query_reads_only_overlapping_blocks(spark, awkward, out_dir):
    write_vcf(Biobank(spark, awkward).calls(), out_dir, VcfLayout(records_per_block=4))
    condition = "chrom = '7' AND bp BETWEEN 900010 AND 1800020"
    expected = rows_of(read_vcf(spark, out_dir).filter(condition))
    # Corrupt every block outside the region so that parsing any of them would fail.
    for path in Path(out_dir).glob("*.vcf"):
        content = bytearray(path.read_bytes())
        for chrom, start_bp, end_bp, offset, length in json.loads(
            Path(f"{path}.blocks").read_text()
        )["blocks"]:
            if chrom != "7" or end_bp < 900_010 or start_bp > 1_800_020:
                content[offset : offset + length] = b"x" * length
        path.write_bytes(content)
    actual = read_vcf(spark, out_dir, "7:900010-1800020", split_bytes=50_000)
    assert rows_of(actual) == expected != []


def test_filter_pushdown_does_not_leak_between_queries(spark, tmp_path, configure):
    configure("spark.sql.python.filterPushdown.enabled", True)
    (tmp_path / "calls.vcf").write_bytes(EXTERNAL_VCF)
    calls = read_vcf(spark, str(tmp_path), id_type="string")
    chrom_dfs = [calls.filter(f"chrom = '{chrom}'") for chrom in ("chr1", "chrX")]
    assert [
        df.count() for df in (*chrom_dfs, chrom_dfs[0].union(chrom_dfs[1]), calls)
    ] == [4, 2, 6, 6]


def test_export_pre_aggregates_duplicate_calls_and_shuffles_once(spark, out_dir):
    calls = [
        (sample, f"1_{bp}_A_C", "het", 9, 30)
        for sample in range(60)
        for bp in range(1, 51)
    ]
    duplicates = [(0, "1_1_A_C", "hom", depth, None) for depth in range(3000)]
    calls_df = create_df(spark, SCHEMAS["genotype_calls"], calls + duplicates)
    with work_done(spark) as metrics:
        write_vcf(calls_df, out_dir, VcfLayout(samples_per_file=6))
    assert len(calls) <= metrics["shuffled_rows"] < 1.4 * len(calls)
    actual = read_vcf(spark, out_dir).select(*calls_df.columns[:5])
    assert rows_of(actual) == sorted([(0, "1_1_A_C", "hom", 2999, 30), *calls[1:]])


def test_export_task_size_stays_bounded_as_input_grows(spark, tmp_path):
    layout = VcfLayout(samples_per_file=4, calls_per_task=400)
    task_sizes = []
    for n in (400 * spark.sparkContext.defaultParallelism * scale for scale in (1, 4)):
        columns = "id div 50 AS sample_id", "concat('1_', 1 + id % 50, '_A_C') AS a_id"
        calls = spark.range(n).selectExpr(*columns, "'het' AS type")
        folder = tmp_path / str(n)
        with work_done(spark) as metrics:
            n_files = write_vcf(calls, str(folder), layout)
        task_sizes.append(metrics["rows_per_task"])
        assert n_files == len(list(folder.glob("*.vcf")))
        assert rows_of(read_vcf(spark, str(folder)).select(*calls.columns)) == rows_of(
            calls
        )
    assert 0 < min(task_sizes) and max(task_sizes) <= layout.calls_per_task


def test_export_spark_memory_does_not_grow_with_input(spark, tmp_path):
    columns = (
        "id % 8 AS sample_id",
        "concat('1_', 1 + id div 8, '_A_C') AS a_id",
        "'het' AS type",
    )
    memory_usage = []
    for n in (80, 400_000):
        with work_done(spark) as metrics:
            assert (
                write_vcf(
                    spark.range(0, n, 1, 2).selectExpr(*columns), f"{tmp_path}/{n}"
                )
                == 1
            )
        memory_usage.append(metrics["memory"])
    assert memory_usage[1] <= memory_usage[0]


def test_wide_sparse_file_preserves_sample_column_alignment(spark, out_dir):
    calls = [(n * 7 % 1100, f"1_{1 + n // 2}_A_C", "het", n, None) for n in range(2400)]
    calls_df = create_df(spark, SCHEMAS["genotype_calls"], calls)
    assert write_vcf(calls_df, out_dir, VcfLayout(samples_per_file=1100)) == 1
    assert rows_of(read_vcf(spark, out_dir).select(*calls_df.columns[:5])) == sorted(
        calls
    )


def test_writes_no_file_when_all_variant_ids_are_invalid(spark, out_dir):
    calls_df = create_df(
        spark, SCHEMAS["genotype_calls"], [(1, "rs12", "het"), (2, None, "hom")]
    )
    assert write_vcf(calls_df, out_dir) == 0 and not list(Path(out_dir).glob("*.vcf"))


def test_empty_table_round_trips(spark, biobank):
    assert exchange.vcf_round_trip(spark, biobank()).count() == 0
