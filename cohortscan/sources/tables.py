"""The biobank's input tables and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortscan.sources.files import Files

GENOTYPE_TABLE = "genotype_calls"
GENOTYPE_COLUMNS = ("sample_id", "a_id", "type")

SCHEMAS = {
    "genotype_calls": (
        "sample_id bigint, a_id string, type string, read_depth int, quality int, run_id bigint,"
        " called_at timestamp"
    ),
    "participants": (
        "sample_id bigint, sex string, birth_year int, centre string, ancestry string,"
        " smoking string, diagnoses array<string>, withdrawn_at timestamp"
    ),
    "cohorts": "cohort_id string, cohort_name string, source_dbs array<string>",
    "cohort_members": "cohort_id string, sample_id bigint, added_at timestamp",
    "study_requests": (
        "request_id bigint, case_cohort string, control_cohort string, geno_tb string,"
        " min_maf double, firth boolean, test string, out_name string"
    ),
    "freq_summaries": (
        "summary_id bigint, trait string, site string, variant_id string, freq_cases double,"
        " n_cases bigint, freq_controls double, n_controls bigint, freq_pooled double,"
        " reported_at timestamp"
    ),
    "result_lines": "line_id bigint, file_name string, line_text string",
    "variant_annotations": "a_id string, gene_id bigint, consequence string",
    "genes": "gene_id bigint, symbol string, chrom string, start_bp bigint, end_bp bigint",
    "marker_panel": "a_id string, chrom string, bp bigint",
}


def _read_calls(spark: SparkSession, source: str) -> DataFrame:
    df = spark.read.parquet(source) if "/" in source else spark.table(source)
    missing_columns = [name for name in GENOTYPE_COLUMNS if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"genotype table {source} has no column {', '.join(missing_columns)}"
        )
    return df


def read_genotypes(spark: SparkSession, source: str) -> DataFrame:
    """Read ``sample_id``, ``a_id`` and ``type`` from a Parquet path or catalog table.

    ``source`` is treated as a path if it contains a slash.
    """
    return _read_calls(spark, source).selectExpr(*GENOTYPE_COLUMNS)


@dataclass(frozen=True)
class Biobank:
    """A folder that stores each table in ``SCHEMAS`` as a ``<name>.parquet`` file or folder.

    ``genotype_table`` sets the source of the calls. An unqualified name is resolved against the
    folder first, then the catalog. Paths and qualified names are used as is.
    """

    spark: SparkSession
    folder: str
    genotype_table: str = GENOTYPE_TABLE

    def path(self, name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _genotype_source(self, database: str | None = None) -> str:
        name = self.genotype_table
        if "/" not in name and Files(self.spark).exists(self.path(name)):
            return self.path(name)
        if database and database.isidentifier() and name.isidentifier():
            qualified_name = f"`{database}`.`{name}`"
            if self.spark.catalog.tableExists(qualified_name):
                return qualified_name
        return name

    def genotype_path(self) -> str:
        """Return the storage location of the genotype table."""
        source = self._genotype_source()
        if "/" in source:
            return source
        details = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": source}
        )
        return details.filter("col_name = 'Location'").first().data_type

    def calls(self) -> DataFrame:
        """Read the genotype table, selecting the declared columns that are present."""
        source = self._genotype_source()
        schema = SCHEMAS[GENOTYPE_TABLE]
        df = _read_calls(self.spark, source)
        declared_columns = (field.split()[0] for field in schema.split(","))
        typed_df = (
            self.spark.read.schema(schema).parquet(source) if "/" in source else df
        )
        return typed_df.selectExpr(
            *(name for name in declared_columns if name in df.columns)
        )

    def call_files(self) -> DataFrame:
        """Read the genotype files with all declared columns, opening no file during planning."""
        if "/" not in self._genotype_source():
            self.spark.catalog.refreshTable(self.genotype_table)
            return self.calls()
        return self.spark.read.schema(SCHEMAS[GENOTYPE_TABLE]).parquet(
            self._genotype_source()
        )

    def genotypes(self, database: str | None = None) -> DataFrame:
        """Read the three columns a study needs, searching ``database`` before the current one."""
        return read_genotypes(self.spark, self._genotype_source(database))
