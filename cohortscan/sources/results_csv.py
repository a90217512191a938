"""Read and write the eight-column results CSV, as part files or merged files."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.functions.formulas import with_derived_columns
from cohortscan.sources.files import Files
from cohortscan.sources.scratch import materialize

# The CSV header, and the DataFrame column name and type of each field.
HEADER = "Variant,FreqCases,Ncases,FreqControls,Ncontrols,Beta,SE,log10p"
FIELDS = {
    "variant_id": "string",
    "freq_cases": "double",
    "n_cases": "bigint",
    "freq_controls": "double",
    "n_controls": "bigint",
    "beta": "float",
    "se": "float",
    "log10p": "float",
}
RESULT_COLUMNS = tuple(FIELDS)
STATISTICS = ("beta", "se", "log10p")

_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Restrict the character set so that any value Spark casts to a finite double is a decimal number.
_NUMERIC_RECORD_PATTERN = r"^[^,]++[-+.,0123456789eENa]*+\z"
# Keep each record on one line so that large files are splittable: line breaks in an id are escaped
# as %0A and %0D, and a '%' that could be mistaken for an escape sequence as %25.
_ESCAPED_ID = r"""replace(replace(
    regexp_replace(variant_id, '%(?=0A|0D|25)', '%25'), '\n', '%0A'), '\r', '%0D')"""
_UNESCAPED_ID = (
    r"replace(replace(replace(variant_id, '%0A', '\n'), '%0D', '\r'), '%25', '%')"
)


def csv_fields(results: DataFrame, *extra_cols: str) -> DataFrame:
    """Format the eight CSV fields for output. Statistics are 32-bit floats, with NaN for null."""
    fields = (
        (
            f"coalesce(float({name}), float('NaN')) AS {name}"
            if name in STATISTICS
            else name
        )
        for name in RESULT_COLUMNS[1:]
    )
    return results.selectExpr(f"{_ESCAPED_ID} AS variant_id", *fields, *extra_cols)


def write_parts(results: DataFrame, folder: str) -> None:
    """Write headerless part files in parallel. Fails if ``folder`` exists."""
    csv_fields(results).write.options(**_CSV_OPTIONS).csv(folder)


def merge_parts(files: Files, folder: str, path: str) -> None:
    """Concatenate a folder's part files into one file with a single header.

    A file has only one writer, so this is a serial byte copy. No rows are parsed or held in memory.
    """
    parts = files.names(folder) if files.exists(folder) else []
    files.publish(path, HEADER + "\n", [f"{folder}/{part}" for part in parts])


def write_csv(results: DataFrame, folder: str, name: str) -> str:
    """Write ``<name>.parts`` and then ``<name>.csv`` in ``folder``, and return the file's path."""
    parts_folder = f"{folder}/{name}.parts"
    path = f"{folder}/{name}.csv"
    write_parts(results, parts_folder)
    merge_parts(Files(results.sparkSession), parts_folder, path)
    return path


def write_csv_set(
    results: DataFrame, folder: str, name: Column, always: Iterable[str] = ()
) -> list[str]:
    """Write part files and one ``<name>.csv`` per value of ``name``, and return the CSV paths.

    Executors write the files in parallel to a staging folder, and the driver only renames them.
    Names in ``always`` get a file even if they have no rows. Fails if ``<folder>/parts`` exists.
    """
    files = Files(results.sparkSession)
    output_df = materialize(csv_fields(results.withColumn("file", name), "file"))
    output_df.write.partitionBy("file").options(**_CSV_OPTIONS).csv(f"{folder}/parts")

    staging = files.new_folder(folder, "drafts")
    writer = (
        output_df.toDF(*HEADER.split(","), "file")
        .repartition("file")
        .write.partitionBy("file")
    )
    writer.options(**_CSV_OPTIONS, header=True, maxRecordsPerFile=0).csv(staging.path)
    written_stems = {entry.removeprefix("file=") for entry in files.names(staging.path)}
    for stem in written_stems:
        (staged_file,) = files.names(f"{staging.path}/file={stem}")
        files.move(f"{staging.path}/file={stem}/{staged_file}", f"{folder}/{stem}.csv")
    staging.remove()
    empty_stems = set(always) - written_stems
    for stem in empty_stems:
        files.publish(f"{folder}/{stem}.csv", HEADER + "\n")
    return [f"{folder}/{stem}.csv" for stem in sorted(written_stems | empty_stems)]


def read_csv(
    spark: SparkSession, paths: str | list[str], header: bool = True
) -> DataFrame:
    """Read well-formed files with the results schema, adding ``file_name``. NaN becomes null.

    A malformed line fails the job. For external files, see ``read_lines`` and ``parse_lines``.
    """
    schema = ", ".join(map(" ".join, zip(HEADER.split(","), FIELDS.values())))
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        paths, schema, header=header, mode="FAILFAST"
    )
    renamed_df = raw_df.select("*", "_metadata.file_name").toDF(*FIELDS, "file_name")
    return renamed_df.selectExpr(
        "file_name",
        f"coalesce({_UNESCAPED_ID}, '') AS variant_id",
        *RESULT_COLUMNS[1:5],
        *(f"IF(isnan({name}), NULL, {name}) AS {name}" for name in STATISTICS),
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files as ``line_id``, ``file_name`` and ``line_text``.

    Line ids are unique, and stable as long as the input splits don't change.
    """
    return spark.read.text(paths).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"),
        F.col("value").alias("line_text"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` and the eight parsed fields to each raw line. Bad input never fails the job.

    The status is 'blank', 'header', 'record' or 'malformed'. A record has a non-empty id and seven
    fields that are finite decimal numbers, 'NaN' or empty. 'NaN' and empty fields become null, as
    do sample counts that aren't 1 to 18 digits. All eight fields are null for any other status.
    """
    raw_fields = {name: f"_fields[{index}]" for index, name in enumerate(FIELDS)}
    numeric_cols = RESULT_COLUMNS[1:]
    intermediates = {
        "_split": f"IF(line_text RLIKE r'{_NUMERIC_RECORD_PATTERN}', split(line_text, ','), NULL)",
        "_fields": f"IF(size(_split) = {len(FIELDS)}, _split, NULL)",
        **{
            f"_{name}": f"try_cast(nullif({raw_fields[name]}, '') AS double)"
            for name in numeric_cols
        },
        "_is_record": " AND ".join(
            f"(abs(_{name}) < double('Infinity') OR {raw_fields[name]} IN ('', 'NaN'))"
            for name in numeric_cols
        ),
    }
    outputs = {
        "status": f"""CASE WHEN _is_record THEN 'record'
                           WHEN line_text = '' THEN 'blank'
                           WHEN line_text = '{HEADER}' THEN 'header'
                           ELSE 'malformed' END""",
    }
    for name, raw in raw_fields.items():
        count_expr = f"IF({raw} RLIKE '^[0-9]{{1,18}}$', bigint({raw}), NULL)"
        value_expr = {"string": raw, "bigint": count_expr}.get(
            FIELDS[name], f"nanvl(_{name}, NULL)"
        )
        outputs[name] = f"IF(_is_record, {value_expr}, NULL)"
    return with_derived_columns(lines, intermediates, outputs)
