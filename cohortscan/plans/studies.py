"""End-to-end case-control studies, from genotype calls and two cohorts to a results CSV."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.functions.calls import MIN_DEPTH, MIN_QUALITY
from cohortscan.functions.loci import CHROMOSOMES, chromosome
from cohortscan.operators import quality, requests
from cohortscan.operators.association import ScanOptions, associate
from cohortscan.operators.cohorts import (
    Arms,
    CohortPair,
    arm_members,
    get_common_origin,
)
from cohortscan.operators.frequencies import (
    frequency_table,
    sum_alleles,
    to_frequencies,
)
from cohortscan.operators.genotypes import (
    called_samples,
    pack_genotypes,
    index_called_samples,
    count_packed_genotypes,
    partial_genotype_counts,
)
from cohortscan.operators.plots import GENOME_ORDER, Thinning, manhattan_points
from cohortscan.operators.requests import DEFAULT_OUT_NAME
from cohortscan.plans.defaults import GOUT, MIGRAINE, MYOPIA
from cohortscan.plans.warehouse import genotype_ingest
from cohortscan.sources import results_csv
from cohortscan.sources.files import Files, require_plain_path
from cohortscan.sources.outputs import encode_file_name, write_table
from cohortscan.sources.results_csv import RESULT_COLUMNS, STATISTICS
from cohortscan.sources.scratch import materialize, resolve_output_folder
from cohortscan.sources.stored import StoredTable, require_settings
from cohortscan.sources.tables import GENOTYPE_TABLE, Biobank

log = logging.getLogger(__name__)

OTHER_CONTIGS = "other"
WORK_UNITS = (*CHROMOSOMES, OTHER_CONTIGS)
_LONGEST_OUT_NAME = 180


@dataclass(frozen=True)
class Study:
    """Validated inputs for a single study."""

    title: str
    calls: DataFrame
    arms: Arms

    @classmethod
    def open(cls, biobank: Biobank, cohorts: CohortPair) -> "Study":
        """Raise ``CohortError`` unless both cohorts have members and share their databases."""
        origin = get_common_origin(biobank.table("cohorts"), cohorts)
        arms = Arms.of(
            arm_members(biobank.table("cohort_members"), cohorts)
        ).require_both()
        return cls(origin.title, biobank.genotypes(origin.database), arms)

    def frequencies(self) -> DataFrame:
        """Return the frequency table for variants with carriers in both arms."""
        return frequency_table(self.calls, self.arms)

    def results(self, options: ScanOptions = ScanOptions()) -> DataFrame:
        """Return the eight result columns as a single lazy plan that scans the calls once."""
        return associate(self.frequencies(), options).selectExpr(*RESULT_COLUMNS)


def publish(results: DataFrame, folder: str, name: str) -> DataFrame:
    """Write and return the full-precision ``<name>.parquet``, and export it to ``<name>.csv``."""
    files = Files(results.sparkSession)
    for path in (f"{folder}/{name}.parts", f"{folder}/{name}.csv"):
        require_plain_path(path)
        files.require_absent(path)
    saved_results = write_table(results, f"{folder}/{name}.parquet")
    results_csv.write_csv(saved_results, folder, name)
    return saved_results


def allele_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
) -> DataFrame:
    """Compute ALT allele frequencies for both cohorts, the most expensive stage of a study."""
    return Study.open(Biobank(spark, data_dir, genotypes), cohorts).frequencies()


def case_control_study(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    options: ScanOptions = ScanOptions(),
    out_name: str = DEFAULT_OUT_NAME,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a study and write each variant's effect size and significance to ``<out_name>.csv``.

    The output has one row per variant with carriers in both arms. Statistics are null for variants
    that are too rare or can't be fitted. The headerless part files are retained in
    ``<out_name>.parts``. Existing output is never overwritten.
    """
    study = Study.open(Biobank(spark, data_dir, genotypes), cohorts)
    return publish(
        study.results(options), resolve_output_folder(spark, out_dir, "study"), out_name
    )


def case_control_study_firth(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = GOUT,
    genotypes: str = GENOTYPE_TABLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a study of unbalanced cohorts with Firth's bias correction."""
    options = ScanOptions(firth=True)
    return case_control_study(
        spark,
        data_dir,
        cohorts=cohorts,
        genotypes=genotypes,
        options=options,
        out_dir=out_dir,
    )


def case_control_study_firth_compat(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = GOUT,
    genotypes: str = GENOTYPE_TABLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a study with the legacy Firth penalty and 21-iteration limit to match earlier output."""
    options = ScanOptions(firth=True, compat=True)
    return case_control_study(
        spark,
        data_dir,
        cohorts=cohorts,
        genotypes=genotypes,
        options=options,
        out_dir=out_dir,
    )


def case_control_study_lrt_compat(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a legacy likelihood-ratio study with no MAF filter to match published results."""
    options = ScanOptions(min_maf=0, test="lrt", compat=True)
    return case_control_study(
        spark,
        data_dir,
        cohorts=cohorts,
        genotypes=genotypes,
        options=options,
        out_dir=out_dir,
    )


def study_with_report(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    options: ScanOptions = ScanOptions(min_maf=0),
    thinning: Thinning = Thinning(),
    out_name: str = DEFAULT_OUT_NAME,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a study and build downsampled Manhattan plot data labeled with the study title.

    Plot rows are written to ``<out_name>.manhattan`` in genomic order. Their statistics are read
    from the published CSV.
    """
    folder = resolve_output_folder(spark, out_dir, "study")
    study = Study.open(Biobank(spark, data_dir, genotypes), cohorts)
    publish(study.results(options), folder, out_name)

    published = results_csv.read_csv(spark, f"{folder}/{out_name}.csv")
    points = manhattan_points(published, thinning, identity="variant_id")
    titled_points = points.drop("file_name").withColumn("title", F.lit(study.title))
    saved_points = write_table(
        titled_points.orderBy(*GENOME_ORDER), f"{folder}/{out_name}.manhattan"
    )
    stat_exprs = (f"double({name}) AS {name}" for name in STATISTICS)
    return saved_points.selectExpr("title", "variant_id", "chrom", "bp", *stat_exprs)


def _tag_member_exclusions(biobank: Biobank, cohorts: CohortPair) -> DataFrame:
    """Tag each member of either cohort with the first matching exclusion ``rule``, or 'kept'."""
    participants = biobank.table("participants")
    consent = participants.selectExpr("sample_id", "withdrawn_at IS NULL AS agrees")
    members = arm_members(biobank.table("cohort_members"), cohorts)
    return members.join(consent, "sample_id", "left").selectExpr(
        "* EXCEPT (agrees)",
        """CASE WHEN is_case AND is_control THEN 'in_both_arms'
                WHEN agrees IS NULL THEN 'no_participant_row'
                WHEN NOT agrees THEN 'withdrawn'
                ELSE 'kept' END AS rule""",
    )


def _count_by_rule(
    members: DataFrame, call_counts: DataFrame, call_rules: list[str]
) -> DataFrame:
    """Count members and their calls per rule. Member exclusions take precedence over call rules."""
    unpivoted = members.join(call_counts, "sample_id").unpivot(
        "rule", call_rules, "own", "n_rows"
    )
    counts = members.selectExpr("'members' AS subject", "rule", "1L AS n_rows").union(
        unpivoted.filter("n_rows > 0").selectExpr(
            "'calls'", "IF(rule = 'kept', own, rule)", "n_rows"
        )
    )
    return counts.groupBy("subject", "rule").agg(F.expr("sum(n_rows) AS n_rows"))


def qc_filtered_study(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    options: ScanOptions = ScanOptions(),
    min_depth: int = MIN_DEPTH,
    min_quality: int = MIN_QUALITY,
    out_name: str = DEFAULT_OUT_NAME,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a study on disjoint arms of consenting members, using deduplicated calls that pass QC.

    ``<out_name>.exclusions`` counts members and calls by the first rule that excluded them. The
    remainder are counted under 'kept'.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "study")
    calls = biobank.calls()
    members = materialize(_tag_member_exclusions(biobank, cohorts))
    depth_filter = f"read_depth >= {min_depth}"
    quality_filter = f"quality >= {min_quality}"
    call_rules = {
        "no_variant": "a_id IS NULL",
        "low_depth": f"({depth_filter}) IS NOT TRUE",
        "low_quality": f"({quality_filter}) IS NOT TRUE",
        "kept": "true",
    }
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{rule}'" for rule, condition in call_rules.items()
    )
    count_exprs = (
        F.expr(f"count_if(CASE {when_clauses} END = '{rule}') AS {rule}")
        for rule in call_rules
    )
    call_counts = materialize(called_samples(calls, *count_exprs))
    exclusions = _count_by_rule(members, call_counts, list(call_rules))
    exclusions.write.parquet(f"{folder}/{out_name}.exclusions")

    arms = Arms.of(members.filter("rule = 'kept'").drop("rule"))
    passing_calls = calls.filter(f"{depth_filter} AND {quality_filter}")
    genotype_counts = count_packed_genotypes(
        pack_genotypes(passing_calls, index_called_samples(call_counts, arms.members))
    )
    frequencies = to_frequencies(sum_alleles(genotype_counts), arms)
    return publish(
        associate(frequencies, options).selectExpr(*RESULT_COLUMNS), folder, out_name
    )


def ingest_qc_study(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    table: str = "checked_genotypes",
    cohorts: CohortPair = MIGRAINE,
    options: ScanOptions = ScanOptions(),
    min_good_percent: int = 90,
    out_name: str = DEFAULT_OUT_NAME,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest raw calls into ``table`` and run a study on the samples and variants that pass QC.

    QC excludes samples with outlying heterozygosity and variants with too many low-quality calls.
    Both are recorded with the reason in ``<out_name>.exclusions``. Samples that belong to both
    cohorts are also dropped.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "study")
    members = Study.open(biobank, cohorts).arms.members.filter("is_case != is_control")
    genotype_ingest(spark, data_dir, genotypes=genotypes, table=table, out_dir=folder)

    samples = quality.profile_samples(spark.table(table))
    outlier_samples = samples.filter("het_outlier").selectExpr(
        "sample_id", "'heterozygosity' AS reason"
    )
    low_quality_variants = quality.poorly_called_variants(
        spark.table(table), min_good_percent
    )
    exclusions = outlier_samples.unionByName(
        low_quality_variants.selectExpr("variant_id", "'low_quality' AS reason"),
        allowMissingColumns=True,
    )
    excluded_variants = (
        write_table(exclusions, f"{folder}/{out_name}.exclusions")
        .select("variant_id")
        .dropna()
    )

    arms = Arms.of(
        members.join(samples.filter("NOT het_outlier"), "sample_id", "left_semi")
    )
    genotype_counts = partial_genotype_counts(
        spark.table(table), arms.require_both().members
    )
    allele_counts = sum_alleles(genotype_counts).join(
        excluded_variants, "variant_id", "left_anti"
    )
    results = associate(to_frequencies(allele_counts, arms), options)
    return publish(results.selectExpr(*RESULT_COLUMNS), folder, out_name)


def _validated_requests(biobank: Biobank, other_tables: Collection[str]) -> DataFrame:
    tables = map(biobank.table, ("study_requests", "cohorts", "cohort_members"))
    return requests.validate_requests(*tables, other_tables)


def study_request_validation(
    spark: SparkSession, data_dir: str, *, other_tables: Collection[str] = ()
) -> DataFrame:
    """Apply defaults and validate each study request's options and cohorts."""
    return _validated_requests(Biobank(spark, data_dir), other_tables).select(
        "request_id",
        "geno_tb",
        "min_maf",
        "firth",
        "test",
        "n_cases",
        "n_controls",
        "verdict",
    )


def requested_studies(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    other_tables: Collection[str] = (),
    out_dir: str | None = None,
) -> DataFrame:
    """Run every valid request with its own cohorts and options, scanning each genotype table once.

    A request's ``geno_tb`` may be the default table or one of ``other_tables``, which are resolved
    the same way as ``genotypes``. Only tables referenced by an accepted request are scanned.

    Each request is written to ``request-<id>-<out_name>.csv``, so duplicate output names don't
    collide. The ``verdicts`` table records the reason for each rejected request.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "requests")
    out_name = F.substring(encode_file_name("out_name"), 1, _LONGEST_OUT_NAME)
    validated = _validated_requests(biobank, other_tables).withColumn(
        "file", F.concat_ws("-", F.lit("request"), "request_id", out_name)
    )
    verdicts = write_table(validated, f"{folder}/verdicts")
    for request in verdicts.filter("verdict != 'ok'").toLocalIterator():
        log.warning("request %d rejected: %s", request.request_id, request.verdict)
    accepted = verdicts.filter("verdict = 'ok'")

    def compute_frequencies(table: str) -> DataFrame:
        source = biobank if table == GENOTYPE_TABLE else Biobank(spark, data_dir, table)
        table_requests = accepted.filter(F.col("geno_tb") == table)
        cohort_members = biobank.table("cohort_members")
        return requests.request_frequencies(
            source.calls(), cohort_members, table_requests, carry=["file"]
        )

    requested_tables = sorted(
        request.geno_tb for request in accepted.select("geno_tb").distinct().collect()
    )
    frequencies = reduce(
        DataFrame.union, map(compute_frequencies, requested_tables or [GENOTYPE_TABLE])
    )
    fits = requests.run_requested_associations(frequencies)
    results = write_table(
        fits.selectExpr("request_id", *RESULT_COLUMNS, "file"),
        f"{folder}/results.parquet",
    )
    file_names = (request.file for request in accepted.toLocalIterator())
    results_csv.write_csv_set(results, folder, F.col("file"), always=file_names)
    return results.drop("file")


class ResumableStudy:
    """A study that checkpoints by chromosome and can resume after an interruption.

    Each chromosome is one work unit, with an extra unit for all other contigs. A unit is complete
    only once its results are committed, so partially written units are ignored and recomputed.
    """

    def __init__(
        self,
        biobank: Biobank,
        folder: str,
        cohorts: CohortPair,
        options: ScanOptions = ScanOptions(),
    ):
        """Start or resume a study in ``folder``. Raise if its saved settings don't match."""
        self._study = Study.open(biobank, cohorts)
        self._options = options
        self._folder = folder
        self._files = Files(biobank.spark)
        unit = F.when(chromosome().isin(*CHROMOSOMES), chromosome()).otherwise(
            OTHER_CONTIGS
        )
        self._frequencies = StoredTable(
            biobank.spark, f"{folder}/frequencies", bucket=unit
        )
        self._table = StoredTable(biobank.spark, f"{folder}/results")
        inputs = {
            "cohorts": list(cohorts),
            "members": self._study.arms.digest,
            "genotypes": biobank.genotype_table,
        }
        require_settings(biobank.spark, folder, inputs | asdict(options))

    def pending(self) -> list[str]:
        """Return the work units whose results have not been committed."""
        completed_units = self._table.loads()
        return [unit for unit in WORK_UNITS if unit not in completed_units]

    def advance(
        self, units_per_scan: int = len(WORK_UNITS), max_units: int | None = None
    ) -> None:
        """Fit and commit pending work units one at a time.

        Frequencies for ``units_per_scan`` units are computed in one scan and checkpointed, so
        completed scans are not repeated on resume. Scanning once per unit is cheap when the calls
        are partitioned by chromosome.
        """
        for unit in self.pending()[:max_units]:
            scanned_units = {
                name
                for load_id in self._frequencies.loads()
                for name in load_id.split(",")
            }
            if unit not in scanned_units:
                batch = [name for name in WORK_UNITS if name not in scanned_units][
                    :units_per_scan
                ]
                self._frequencies.upsert(",".join(batch), self._frequencies_of(batch))
            fits = associate(self._frequencies.read([unit]), self._options)
            self._table.upsert(
                unit, fits.select(chromosome().alias("chrom"), *RESULT_COLUMNS)
            )

    def _frequencies_of(self, units: Sequence[str]) -> DataFrame:
        def build_contig_filter(contigs: Sequence[str]) -> str:
            conditions = (
                f"startswith(a_id, '{contig}_') OR a_id = '{contig}'"
                for contig in contigs
            )
            return " OR ".join(["false", *conditions])

        predicate = build_contig_filter(units)
        if OTHER_CONTIGS in units:
            predicate = f"NOT ({build_contig_filter([name for name in CHROMOSOMES if name not in units])})"
        return frequency_table(self._study.calls.filter(predicate), self._study.arms)

    def publish(self, out_name: str = DEFAULT_OUT_NAME) -> DataFrame:
        """Write ``<out_name>.csv`` if absent and return the results. All units must be complete."""
        if pending := self.pending():
            raise RuntimeError(f"chromosomes still to do: {', '.join(pending)}")
        results = self._table.read()
        path = f"{self._folder}/{out_name}.csv"
        if not self._files.exists(path):
            parts_dir = self._files.new_folder(self._folder, "parts")
            results_csv.write_parts(results, parts_dir.path)
            results_csv.merge_parts(self._files, parts_dir.path, path)
            parts_dir.remove()
        return results


def resumable_study(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MIGRAINE,
    genotypes: str = GENOTYPE_TABLE,
    options: ScanOptions = ScanOptions(),
    units_per_scan: int = len(WORK_UNITS),
    out_name: str = DEFAULT_OUT_NAME,
    out_dir: str | None = None,
) -> DataFrame:
    """Run a long study one chromosome at a time; rerun with the same ``out_dir`` to resume.

    The study is reopened from its checkpoint halfway through, so restarted and uninterrupted runs
    follow the same code path.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "study")
    for max_units in (len(WORK_UNITS) // 2, None):
        study = ResumableStudy(biobank, folder, cohorts, options)
        study.advance(units_per_scan, max_units)
    return study.publish(out_name)
