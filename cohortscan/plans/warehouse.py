"""Jobs that ingest genotype data into stored tables and update them incrementally."""

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.functions.calls import (
    call_quarter,
    dosage,
    has_invalid_call_type,
    format_quarter,
    within_quarters,
)
from cohortscan.functions.loci import chromosome, is_well_formed
from cohortscan.operators.cohorts import Arms, CohortPair, arm_members, fingerprint
from cohortscan.operators.frequencies import (
    CARRIER_FILTERS,
    count_alleles,
    select_dosages,
    sum_alleles,
    to_frequencies,
)
from cohortscan.operators.joins import lookup_join
from cohortscan.plans.defaults import MYOPIA
from cohortscan.sources.files import Files
from cohortscan.sources.manifest import FileTotals, checksum
from cohortscan.sources.outputs import write_unsorted
from cohortscan.sources.scratch import materialize, resolve_output_folder
from cohortscan.sources.stored import StoredTable, require_settings
from cohortscan.sources.tables import GENOTYPE_TABLE, Biobank

log = logging.getLogger(__name__)

_ARMS = ("cases", "controls")
_RUN = ["sample_id", "run_id"]
# Stored calls are bucketed by sample. More buckets make updates to a few samples cheaper.
SAMPLE_BUCKETS = 32


class ErasureIncomplete(RuntimeError):
    """Withdrawn samples were removed from the tables but remain on disk in ``folders``."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"delete these outdated folders, then run again: {' '.join(folders)}"
        )
        self.folders = folders


def _sample_bucket(n_buckets: int) -> Column:
    return F.expr(f"string(pmod(xxhash64(sample_id), {n_buckets}))")


def _require_replaceable(spark: SparkSession, table: str) -> None:
    """Reject invalid names and non-external tables, whose files a DROP would delete."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", table, re.ASCII):
        raise ValueError(f"not a table name: {table!r}")
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(f"{table} is not an external table, so it can't be replaced")


def _register_external_table(
    spark: SparkSession, table: str, path: str, rows: DataFrame
) -> None:
    """Register ``table`` as an external table at ``path``, replacing only its catalog entry."""
    _require_replaceable(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({rows.schema.toDDL()}) USING parquet"
        " PARTITIONED BY (chrom) LOCATION :path",
        args={"path": path},
    )
    spark.catalog.recoverPartitions(table)


def _build_load_report(calls: DataFrame) -> DataFrame:
    """Compute load statistics by outcome and chromosome.

    The two distinct counts run separately, as each pre-aggregates well before its own shuffle.
    """
    group_cols = ["outcome", "chrom"]
    sample_stats = calls.groupBy(*group_cols).agg(
        F.expr("count(*) AS n_calls"),
        F.expr("count(DISTINCT sample_id) AS n_samples"),
        F.sum(dosage()).alias("n_alleles"),
        F.count_if(has_invalid_call_type()).alias("n_odd_type"),
    )
    variant_stats = calls.groupBy(*group_cols).agg(
        F.expr("count(DISTINCT a_id) AS n_variants")
    )
    return sample_stats.join(variant_stats, group_cols).select(
        *group_cols, "n_calls", "n_samples", "n_variants", "n_alleles", "n_odd_type"
    )


def genotype_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    table: str = "genotypes_by_chromosome",
    out_dir: str | None = None,
) -> DataFrame:
    """Load raw calls into a catalog table partitioned by chromosome, and return a load report.

    Calls without a valid variant id are quarantined in ``outcome=no_variant`` and
    ``outcome=bad_variant``, next to the table's ``outcome=loaded``. Each run writes a new folder
    and then points the table at it, so a rerun replaces the load and a failed run changes nothing.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    files = Files(spark)
    _require_replaceable(spark, table)
    outcome = F.when(is_well_formed("a_id"), "loaded").otherwise(
        F.expr("IF(a_id IS NULL, 'no_variant', 'bad_variant')")
    )
    classified = biobank.calls().withColumn("outcome", outcome)
    chrom = F.when(F.expr("outcome = 'loaded'"), chromosome("a_id"))
    calls = classified.withColumn("chrom", chrom)

    load_dir = files.new_folder(
        resolve_output_folder(spark, out_dir, "genotypes"), "load"
    ).path
    write_unsorted(calls, load_dir, "outcome", "chrom")
    table_location = files.ensure_folder(f"{load_dir}/outcome=loaded")
    _register_external_table(spark, table, table_location, calls.drop("outcome"))
    return _build_load_report(
        spark.read.schema(calls.schema).parquet(load_dir).fillna("", "chrom")
    )


def _refresh_from_source(
    store: FileTotals, biobank: Biobank, agg_fn: Callable, **options
) -> None:
    if not store.exist() and biobank.call_files().inputFiles():
        # Raises if a required column is missing. Later runs skip this to open only changed files.
        biobank.genotypes()
    changes = store.refresh(
        biobank.genotype_path(), biobank.call_files, agg_fn, **options
    )
    log.info(
        "at version %d; source files since the last run: %s", store.version(), changes
    )


def refresh_call_checksums(
    biobank: Biobank,
    folder: str,
    group_by: Mapping[str, Column],
    extra_exprs: Sequence[str] = (),
    recount: bool = False,
) -> FileTotals:
    """Refresh the ``n_calls`` and ``checksum`` stored in ``folder`` for each group of calls.

    The checksum covers the sample, variant and zygosity, plus the SQL in ``extra_exprs``.
    """
    checksum_sql = checksum("sample_id", "a_id", "type <=> 'hom'", *extra_exprs)

    def compute_checksums(calls: DataFrame) -> DataFrame:
        grouped = calls.withColumns(dict(group_by)).groupBy("file_id", *group_by)
        return grouped.agg(
            F.expr("count(*) AS n_calls"), F.expr(f"{checksum_sql} AS checksum")
        )

    checksums = FileTotals(biobank.spark, folder, list(group_by))
    _refresh_from_source(checksums, biobank, compute_checksums, recount=recount)
    return checksums


def _compare_with_version(
    store: FileTotals, version: int, keys: list[str], sums: Sequence[str]
) -> DataFrame:
    """Return each key's ``old_`` sums at ``version`` (zero for 0) and current ``new_`` sums."""
    baseline = store.totals(version) if version else store.totals().limit(0)
    old, new = ([f"{prefix}_{name}" for name in sums] for prefix in ("old", "new"))
    combined = baseline.toDF(*keys, *old).unionByName(
        store.totals().toDF(*keys, *new), allowMissingColumns=True
    )
    return (
        combined.fillna(0, old + new)
        .groupBy(*keys)
        .agg(*(F.sum(c).alias(c) for c in old + new))
    )


def delivery_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    since: int | None = None,
    recount: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Report which sequencing runs were added, edited or deleted in the genotype files.

    Returns each run's ``old_calls``, ``new_calls`` and ``outcome`` (the change type, or
    'unchanged'). The baseline is the last audit in ``out_dir``, or version ``since``. Only changed
    files are read. A run's checksum covers every column but is independent of file layout, so
    merging, splitting or sorting files leaves their runs unchanged.
    """
    folder = f"{resolve_output_folder(spark, out_dir, 'audit')}/run_checksums"
    since = FileTotals(spark, folder, _RUN).version() if since is None else since
    # The hash skips nulls, so without the null flag it would miss a value shifted by one column.
    hash_exprs = ["type", "called_at", "read_depth", "read_depth IS NULL", "quality"]
    by_run = {name: F.col(name) for name in _RUN}
    store = refresh_call_checksums(
        Biobank(spark, data_dir, genotypes), folder, by_run, hash_exprs, recount
    )
    return _compare_with_version(store, since, _RUN, ["calls", "checksum"]).selectExpr(
        "* EXCEPT (old_checksum, new_checksum)",
        """CASE WHEN old_calls = 0 THEN 'added' WHEN new_calls = 0 THEN 'deleted'
                WHEN old_calls != new_calls OR old_checksum != new_checksum THEN 'edited'
                ELSE 'unchanged' END AS outcome""",
    )


def refresh_allele_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    since: int | None = None,
    recount: bool = False,
    note_touched: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update stored allele counts for added, edited and deleted genotype files.

    Reads only added and edited files, or all files with ``recount``, and the result matches a full
    recompute. Returns each variant's old and new counts and its ``outcome``: 'inserted', 'deleted',
    'updated' or 'unchanged'. With ``since``, the old counts come from that version of the store.
    If files were only touched, nothing is stored unless ``note_touched`` is set to record their new
    modification times. Cohort membership must not change between runs.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "counts")
    arms = Arms.of(arm_members(biobank.table("cohort_members"), cohorts))
    require_settings(spark, folder, {"cohorts": list(cohorts), "members": arms.digest})
    store = FileTotals(spark, f"{folder}/counts_by_file", ["variant_id"])

    def count_by_file(calls: DataFrame) -> DataFrame:
        return sum_alleles(arms.label(select_dosages(calls, "file_id")), ["file_id"])

    since = store.version() if since is None else since
    _refresh_from_source(
        store, biobank, count_by_file, recount=recount, note_touched=note_touched
    )
    return _compare_with_version(store, since, ["variant_id"], _ARMS).selectExpr(
        "*",
        """CASE WHEN old_cases + old_controls = 0 THEN 'inserted'
                WHEN new_cases + new_controls = 0 THEN 'deleted'
                WHEN old_cases != new_cases OR old_controls != new_controls THEN 'updated'
                ELSE 'unchanged' END AS outcome""",
    )


class AlleleCountStore:
    """Per-variant allele totals for both arms, updated incrementally by genotype release."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path, keys=["variant_id"])

    def releases(self) -> dict[str, str]:
        """Return the last merged version of each release, in merge order."""
        loads = (name.split() for name in self._table.loads())
        return {release: version for release, version, _ in loads}

    def merge(self, release: str, version: str, counts: DataFrame) -> bool:
        """Upsert one release's allele counts into the per-variant totals.

        ``version`` is any whitespace-free token that changes with the release. A new version
        applies only the delta. Returns False without writing if this version is already merged.
        """
        merged_versions = self.releases()
        if merged_versions.get(release) == version:
            return False
        deltas = counts.selectExpr(
            "variant_id", *(f"alleles_{a} AS added_{a}" for a in _ARMS)
        )
        if release in merged_versions:
            previous = self._table.history().filter(F.col("release_name") == release)
            retractions = previous.selectExpr(
                "variant_id", *(f"-added_{arm}" for arm in _ARMS)
            )
            deltas = deltas.union(retractions)
        added_exprs = (F.expr(f"sum(added_{arm}) AS added_{arm}") for arm in _ARMS)
        total_exprs = (
            F.expr(f"sum(coalesce(added_{a}, total_{a})) AS total_{a}") for a in _ARMS
        )
        updates = (
            deltas.unionByName(self.totals(), allowMissingColumns=True)
            .groupBy(F.lit(release).alias("release_name"), "variant_id")
            .agg(*added_exprs, *total_exprs)
            .filter("added_cases != 0 OR added_controls != 0")
        )
        return self._table.upsert(
            f"{release} {version} #{len(self._table.loads())}", updates
        )

    def _nothing(self) -> DataFrame:
        count_exprs = (
            f"0L AS {prefix}_{arm}" for prefix in ("added", "total") for arm in _ARMS
        )
        empty_df = self._table.spark.range(0).limit(0)
        return empty_df.selectExpr(
            "'' AS release_name", "'' AS variant_id", *count_exprs
        )

    def totals(self) -> DataFrame:
        """Return each variant's ``total_cases`` and ``total_controls`` over all merged releases."""
        rows = self._table.read() if self._table.loads() else self._nothing()
        return rows.select("variant_id", "total_cases", "total_controls")

    def ledger(self) -> DataFrame:
        """Return allele counts by release and variant, with running totals through each release."""
        rows = self._table.history() if self._table.loads() else self._nothing()
        release_counts = rows.groupBy("release_name", "variant_id").agg(
            *(F.expr(f"sum(added_{arm}) AS added_{arm}") for arm in _ARMS)
        )
        window_sql = "OVER (PARTITION BY variant_id ORDER BY release_name)"
        return release_counts.filter("added_cases + added_controls > 0").selectExpr(
            "*", *(f"sum(added_{arm}) {window_sql} AS total_{arm}" for arm in _ARMS)
        )


def incremental_allele_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    last_release: str | None = None,
    reconcile: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge each quarter's calls into stored allele counts, and return the store's ledger.

    Checksums, refreshed from changed source files only, identify the quarters up to
    ``last_release`` that are new or have late-arriving or corrected calls. Only those are counted,
    in a single scan of their files, and merged in chronological order. Cohort membership must not
    change between runs.

    A quarter missing from the source is assumed to be archived. ``reconcile`` instead retracts such
    quarters, so the ledger matches a full recompute, and verifies the checksums of all files.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "counts")
    arms = Arms.of(arm_members(biobank.table("cohort_members"), cohorts))
    require_settings(spark, folder, {"cohorts": list(cohorts), "members": arms.digest})
    store = AlleleCountStore(spark, f"{folder}/allele_counts")
    merged_versions = store.releases()
    by_quarter = {"quarter": call_quarter()}
    checksums = refresh_call_checksums(
        biobank, f"{folder}/sources", by_quarter, recount=reconcile
    )
    totals = checksums.totals()
    releases = {
        format_quarter(day): (day, f"{n}:{digest}")
        for day, n, digest in totals.collect()
    }
    if reconcile:
        releases = dict.fromkeys(merged_versions, (None, "0")) | releases
    pending = {
        release: (quarter, version)
        for release, (quarter, version) in sorted(releases.items())
        if merged_versions.get(release) != version
        and release <= (last_release or release)
    }
    files = checksums.subtotals().filter(
        F.col("quarter").isin([day for day, _ in pending.values()])
    )
    calls = checksums.rows_in(biobank.call_files(), files).filter(
        within_quarters(pending)
    )
    dosages = select_dosages(calls.withColumns(by_quarter), "quarter")
    counts = materialize(sum_alleles(arms.label(dosages), ["quarter"]))
    for release, (quarter, version) in pending.items():
        store.merge(release, version, counts.filter(F.col("quarter") == quarter))
    return store.ledger()


class CurrentCalls:
    """The latest genotype call for each sample and variant, regardless of load order."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = SAMPLE_BUCKETS):
        require_settings(spark, path, {"buckets": buckets})
        self._bucket = _sample_bucket(buckets)
        self._table = StoredTable(
            spark,
            path,
            keys=["sample_id", "variant_id"],
            newest_by=["called_at", "run_id", "quality", "dosage"],
            bucket=self._bucket,
            delivery=_RUN,
        )

    def upsert(self, load: str, calls: DataFrame) -> bool:
        """Upsert a named load of raw calls. Returns False without writing if already applied."""
        return self._table.upsert(
            load, select_dosages(calls, "called_at", "run_id", "quality")
        )

    def restate(self, load: str, samples: DataFrame, calls: DataFrame) -> bool:
        """Replace all stored rows for ``samples`` with ``calls``, rewriting only their buckets."""
        buckets = {row[0] for row in samples.select(self._bucket).distinct().collect()}
        unaffected = lookup_join(
            self._table.read(buckets), samples, "sample_id", "left_anti"
        )
        restated = select_dosages(calls, "called_at", "run_id", "quality").unionByName(
            unaffected
        )
        return self._table.replace(load, restated, buckets)

    def compact(self) -> None:
        """Drop all superseded calls now. Buckets also compact automatically after many loads."""
        self._table.compact()

    def read(self) -> DataFrame:
        """Return each current genotype with the quality and run id of its source call."""
        return self._table.read().select(
            "sample_id", "variant_id", "dosage", "quality", "run_id"
        )


def latest_calls_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    genotypes: str = GENOTYPE_TABLE,
    loads: int = 2,
    buckets: int = SAMPLE_BUCKETS,
    reconcile: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Deduplicate repeated and re-sequenced calls to the latest genotype per sample and variant.

    Only sequencing runs that are new or have a changed checksum are written, and only their source
    files are read. They are upserted in ``loads`` batches by run id range; after an interruption,
    completed batches are skipped.

    By default, a loaded call is retained even if it is deleted from the source. ``reconcile``
    propagates such deletes by rebuilding the affected samples, so the table matches a full reload.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    folder = resolve_output_folder(spark, out_dir, "calls")
    store = CurrentCalls(spark, f"{folder}/current_calls", buckets)
    loaded = StoredTable(spark, f"{folder}/loaded_checksums")
    by_run = {name: F.col(name) for name in _RUN}
    checksums = refresh_call_checksums(
        biobank, f"{folder}/sources", by_run, ["called_at", "quality"]
    )
    runs = checksums.totals()

    def read_matching_calls(keys_df: DataFrame) -> DataFrame:
        files = lookup_join(
            checksums.subtotals(), keys_df, keys_df.columns, "left_semi"
        )
        candidate_calls = checksums.rows_in(biobank.call_files(), files)
        return lookup_join(candidate_calls, keys_df, keys_df.columns, "left_semi")

    pending = materialize(runs.subtract(loaded.read()) if loaded.loads() else runs)
    digest, min_id, max_id = (
        pending.agg(fingerprint(), F.min("run_id"), F.max("run_id")).fillna(0).first()
    )
    if not (pending.isEmpty() and loaded.loads()):
        updates, name = (
            read_matching_calls(pending.select(*_RUN)),
            f"{digest} #{len(loaded.loads())}",
        )
        boundaries = {
            min_id + (max_id + 1 - min_id) * step // loads for step in range(loads + 1)
        }
        for low, high in pairwise(sorted(boundaries)):
            batch_filter = f"run_id BETWEEN {low} AND {high - 1}"
            store.upsert(f"{batch_filter} among {name}", updates.filter(batch_filter))
        loaded.upsert(name, pending)
    if reconcile:
        stale_samples = materialize(
            loaded.read().subtract(runs).select("sample_id").distinct()
        )
        if not stale_samples.isEmpty():
            name = f"restated as {runs.agg(fingerprint()).first()[0]} #{len(loaded.loads())}"
            store.restate(name, stale_samples, read_matching_calls(stale_samples))
            loaded.replace(name, runs)
    return store.read()


class StudyCopy:
    """A study's stored copy of its calls and cohort memberships, plus the derived counts.

    Loads are named after the membership they describe, so every step is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cohorts: CohortPair,
        buckets: int = SAMPLE_BUCKETS,
    ):
        require_settings(spark, folder, {"cohorts": list(cohorts), "buckets": buckets})
        self._cohorts = cohorts
        self._bucket = _sample_bucket(buckets)
        self.calls = StoredTable(spark, f"{folder}/calls", bucket=self._bucket)
        self.listings = StoredTable(spark, f"{folder}/listings")
        self.counts = StoredTable(spark, f"{folder}/counts")
        self.frequencies = StoredTable(spark, f"{folder}/frequencies")
        self._reported = StoredTable(spark, f"{folder}/reported_frequencies")

    def arms(self) -> Arms:
        """Return the copy's current case and control members."""
        return Arms.of(arm_members(self.listings.read(), self._cohorts))

    def _catch_up(self, arms: Arms) -> None:
        self.counts.replace(arms.digest, count_alleles(self.calls.read(), arms))
        self.frequencies.replace(arms.digest, to_frequencies(self.counts.read(), arms))

    def load(self, calls: DataFrame, listings: DataFrame) -> None:
        """Run the initial load of the four tables, unless they are already loaded."""
        self.listings.replace(
            "first load", listings.filter(F.col("cohort_id").isin(*self._cohorts))
        )
        arms = self.arms()
        self.calls.replace("first load", arms.label(calls).select(*calls.columns))
        self._catch_up(arms)
        if not self._reported.loads():
            self.mark_reported()

    def last_reported(self) -> DataFrame:
        """Return the frequencies as of the last report. A failed removal leaves them intact."""
        return self._reported.read()

    def mark_reported(self) -> None:
        """Save the current frequencies as the baseline for the next report."""
        self._reported.replace(self.frequencies.loads()[-1], self.frequencies.read())
        for folder in self._reported.purge():
            log.warning("%s holds outdated frequencies and can be deleted", folder)

    def remove(self, samples: DataFrame) -> None:
        """Delete samples from every table, reading and rewriting only their buckets of calls.

        The library never deletes files written by an earlier run. If such files still contain the
        samples, this updates the tables and then raises ``ErasureIncomplete`` with their folders.
        """

        def exclude_samples(rows: DataFrame) -> DataFrame:
            return lookup_join(rows, samples, "sample_id", "left_anti").select(
                *rows.columns
            )

        old_arms = self.arms()
        removed = Arms.of(
            lookup_join(old_arms.members, samples, "sample_id", "left_semi")
        )
        if removed.n_total:
            new_arms = Arms.of(exclude_samples(old_arms.members))
            buckets = {
                row[0]
                for row in removed.members.select(self._bucket).distinct().collect()
            }
            bucket_calls = self.calls.read(buckets)
            if self.counts.loads()[-1] == old_arms.digest:
                deltas = count_alleles(bucket_calls, removed)
                self.counts.replace(
                    new_arms.digest, _subtract_counts(self.counts.read(), deltas)
                )
            self.calls.replace(new_arms.digest, exclude_samples(bucket_calls), buckets)
            self.listings.replace(
                new_arms.digest, exclude_samples(self.listings.read())
            )
            self._catch_up(new_arms)
        tables = (self.calls, self.listings, self.counts, self.frequencies)
        if stale_folders := [folder for table in tables for folder in table.purge()]:
            raise ErasureIncomplete(stale_folders)


def _subtract_counts(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    signed = counts.union(
        deltas.selectExpr("variant_id", *(f"-alleles_{arm}" for arm in _ARMS))
    )
    sums = (F.expr(f"sum(alleles_{arm}) AS alleles_{arm}") for arm in _ARMS)
    return signed.groupBy("variant_id").agg(*sums).filter(CARRIER_FILTERS["either"])


def withdrawal_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: CohortPair = MYOPIA,
    genotypes: str = GENOTYPE_TABLE,
    buckets: int = SAMPLE_BUCKETS,
    out_dir: str | None = None,
) -> DataFrame:
    """Remove participants who withdrew consent from a study copy, and report frequency changes.

    Creates the copy in ``out_dir`` if it doesn't exist. A variant is marked ``dropped`` and removed
    from the stored frequency table when an arm no longer carries it. The job succeeds only if no
    stored file still contains a withdrawn sample; see ``StudyCopy.remove``. The old frequencies
    come from the last successful run, so changes made by a failed run still appear in the report.
    """
    biobank = Biobank(spark, data_dir, genotypes)
    study = StudyCopy(
        spark, resolve_output_folder(spark, out_dir, "study-copy"), cohorts, buckets
    )
    study.load(biobank.genotypes(), biobank.table("cohort_members"))
    baseline = materialize(
        study.last_reported().selectExpr(
            "variant_id",
            "freq_cases AS old_freq_cases",
            "freq_controls AS old_freq_controls",
        )
    )
    study.remove(
        biobank.table("participants")
        .filter("withdrawn_at IS NOT NULL")
        .select("sample_id")
    )
    study.mark_reported()

    arms = study.arms()
    return (
        baseline.join(study.counts.read(), "variant_id", "left")
        .fillna(0)
        .selectExpr(
            "variant_id",
            f"try_divide(alleles_cases, {2 * arms.n_cases}) AS freq_cases",
            f"{arms.n_cases}L AS n_cases",
            f"try_divide(alleles_controls, {2 * arms.n_controls}) AS freq_controls",
            f"{arms.n_controls}L AS n_controls",
            "old_freq_cases",
            "old_freq_controls",
            "alleles_cases = 0 OR alleles_controls = 0 AS dropped",
        )
    )
