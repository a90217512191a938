"""Incrementally maintained sums over a folder of Parquet files, reading only changed files.

A manifest records the size and modification time of each file included in the sums. Comparing it
with the folder identifies added, edited and deleted files. Subtotals are stored per file, so a
file's contribution can be subtracted after it is deleted. Every committed refresh creates a
numbered version, whose totals and change log remain readable.
"""

import json
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.sources.files import Files
from cohortscan.sources.outputs import write_table
from cohortscan.sources.task_sizes import limit_task_size

log = logging.getLogger(__name__)

_MAX_ATTEMPTS = 3
_FILE_ID = "xxhash64(_metadata.file_path)"
_MANIFEST_SCHEMA = (
    "path string, file_id bigint, size bigint, modified timestamp, counted_in string"
)


class Changes(NamedTuple):
    """Counts of the added, edited and deleted files detected by a refresh."""

    added: int = 0
    edited: int = 0
    deleted: int = 0


class SourceChanged(RuntimeError):
    """A source file was edited or deleted during the scan. Nothing was committed."""


def checksum(*exprs: str) -> str:
    """Return SQL for a sum of row hashes, sensitive to any row and additive across partitions."""
    return f"sum(CAST(xxhash64({', '.join(exprs)}) AS decimal(28)))"


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """List the data files at a file or folder path without opening them."""
    return spark.read.load(source, "binaryFile").selectExpr(
        "_metadata.file_path AS path",
        f"{_FILE_ID} AS file_id",
        "length AS size",
        "modificationTime AS modified",
    )


def _file_filter_sql(id_expr: str, files: DataFrame) -> str:
    """Return a SQL predicate that matches the ids in ``files``.

    Collecting the ids is acceptable because Spark already lists the files to plan a scan.
    """
    ids = files.select("file_id").distinct().toArrow()[0].to_pylist()
    return (
        f"{id_expr} IN ({', '.join(f'{file_id}L' for file_id in ids)})"
        if ids
        else "false"
    )


class FileTotals:
    """Versioned sums by ``keys`` over all files of a source. Supports one writer at a time.

    A refresh writes to a new folder and becomes visible only once a small commit file references
    it, so an interrupted refresh leaves the store unchanged.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: Sequence[str]):
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._files = Files(spark)

    def _commits(self) -> list[str]:
        folder = f"{self._folder}/commits"
        return self._files.names(folder) if self._files.exists(folder) else []

    def _commit(self, name: str) -> dict:
        return json.loads(self._files.read_text(f"{self._folder}/commits/{name}"))

    def _home(self, table: str, version: int | None = None) -> str:
        """Return a table's folder at ``version``. An unchanged table may be in an earlier one."""
        names = self._commits()
        version = len(names) if version is None else version
        if not 1 <= version <= len(names):
            raise ValueError(
                f"{self._folder} has {len(names)} versions, so no version {version}"
            )
        commit = self._commit(names[version - 1])
        return commit.get(table, commit["folder"])

    def _stored(self, table: str, version: int | None = None) -> DataFrame:
        return self._spark.read.parquet(
            f"{self._folder}/{self._home(table, version)}/{table}"
        )

    def version(self) -> int:
        """Return the latest version number (1-based), or 0 before the first refresh."""
        return len(self._commits())

    def exist(self) -> bool:
        """Return whether any refresh has been committed."""
        return self.version() > 0

    def manifest(self) -> DataFrame:
        """Return the files included in the current totals."""
        if self.exist():
            return self._stored("manifest")
        return self._spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{_MANIFEST_SCHEMA}>>))"
        )

    def totals(self, version: int | None = None) -> DataFrame:
        """Return the sums by key at ``version`` (default: latest). All-zero keys are omitted."""
        return self._stored("totals", version)

    def history(self) -> DataFrame:
        """Return the ``path`` and ``change`` of every file that each ``version`` read or removed."""
        folders = [self._commit(name)["folder"] for name in self._commits()]
        paths = (f"{self._folder}/{folder}/changes" for folder in folders)
        changes = self._spark.read.schema(f"{_MANIFEST_SCHEMA}, change string").parquet(
            *paths
        )
        folder = F.expr("split_part(_metadata.file_path, '/', -3)")
        version = F.find_in_set(folder, F.lit(",".join(folders))).alias("version")
        return changes.select(version, "path", "change", "size", "modified").dropna(
            subset="change"
        )

    def subtotals(self, files: DataFrame | None = None) -> DataFrame:
        """Return the sums by ``file_id`` for the given manifest rows (default: all)."""
        files = self.manifest() if files is None else files
        grouped = files.groupBy("counted_in").agg(
            F.expr("concat_ws('L, ', collect_list(file_id))")
        )
        ids_by_folder = dict(grouped.collect())
        filters = (
            f"counted_in = '{name}' AND file_id IN ({ids}L)"
            for name, ids in ids_by_folder.items()
        )
        reader = self._spark.read.schema(self._stored("subtotals").schema)
        df = reader.parquet(
            *(f"{self._folder}/{name}/subtotals" for name in ids_by_folder)
        )
        return df.filter(" OR ".join(["false", *filters])).drop("counted_in")

    def rows_in(self, scan: DataFrame, files: DataFrame) -> DataFrame:
        """Filter a Parquet ``scan`` to the files whose ``file_id`` is in ``files``."""
        return scan.filter(_file_filter_sql(_FILE_ID, files))

    def _added_up(self, df: DataFrame, group_cols: list[str]) -> DataFrame:
        sum_cols = [name for name in df.columns if name not in ("file_id", *self._keys)]
        totals = df.groupBy(*group_cols).agg(
            *(F.sum(name).alias(name) for name in sum_cols)
        )
        return totals.filter(" OR ".join(f"{name} != 0" for name in sum_cols))

    def _compare(self, source: str, recount: bool) -> DataFrame:
        """Diff the source files against the manifest. ``change`` is null for unchanged files."""
        old = self.manifest().selectExpr(
            "path", "file_id", "counted_in", "(size, modified) AS was"
        )
        change_sql = f"""CASE WHEN was IS NULL THEN 'added' WHEN size IS NULL THEN 'deleted'
                          WHEN {recount} OR was != (size, modified) THEN 'edited' END AS change"""
        joined = list_files(self._spark, source).join(old, ["path", "file_id"], "full")
        return joined.selectExpr("* EXCEPT (was)", change_sql)

    def _require_settled(self, source: str, scanned_files: DataFrame) -> None:
        """Raise if a file changed during the scan, as its manifest entry would be unreliable."""
        current = list_files(self._spark, source)
        if changed_file := scanned_files.join(
            current, current.columns, "left_anti"
        ).first():
            raise SourceChanged(
                f"{changed_file.path} changed while it was being counted"
            )

    def _prepare(
        self,
        path: str,
        source: str,
        files: DataFrame,
        subtotal_fn: Callable,
        note_touched: bool,
    ) -> dict | None:
        """Write the next version to ``path`` and return its commit, or None if none is needed."""
        name = path.rpartition("/")[2]
        changes = Changes(**dict(files.groupBy("change").count().dropna().collect()))
        if self.exist() and not any(changes):
            return None

        pending = files.filter("change IN ('added', 'edited')")
        subtotals = (
            subtotal_fn(pending)
            .withColumn("counted_in", F.lit(name))
            .sortWithinPartitions("file_id")
        )
        try:
            deltas = write_table(subtotals, f"{path}/subtotals").drop("counted_in")
        finally:
            # A deleted file can also fail the scan. Report SourceChanged in that case.
            self._require_settled(source, pending)
        commit = {"folder": name} | changes._asdict()
        if self.exist():
            group_cols = ["file_id", *self._keys]
            stale = self.subtotals(files.filter("change IN ('edited', 'deleted')"))
            negated = {
                name: -F.col(name) for name in stale.columns if name not in group_cols
            }
            deltas = deltas.unionByName(stale.withColumns(negated))
            if (
                changes.edited == sum(changes)
                and self._added_up(deltas, group_cols).isEmpty()
            ):
                touched = pending.join(
                    self.manifest(), ["path", "size", "modified"], "left_anti"
                )
                if not note_touched or touched.isEmpty():
                    return None
                commit = {
                    "folder": name,
                    "totals": self._home("totals"),
                } | Changes()._asdict()
            deltas = deltas.unionByName(self.totals(), allowMissingColumns=True)

        if "totals" not in commit:
            self._added_up(deltas, self._keys).write.parquet(f"{path}/totals")
        subtotal_folder = F.expr(f"IF(change IS NULL, counted_in, '{name}')")
        current_files = files.filter("size IS NOT NULL").withColumn(
            "counted_in", subtotal_folder
        )
        current_files.drop("change").write.parquet(f"{path}/manifest")
        return commit

    def _try_version(self, prepare_fn: Callable[[str], dict | None]) -> Changes:
        """Commit what ``prepare_fn`` writes, or delete its folder if it raises or returns None."""
        version = self.version()
        folder = self._files.new_folder(self._folder, "refresh")
        commit = None
        try:
            commit = prepare_fn(folder.path)
        finally:
            if commit is None:
                folder.remove()
        if commit is None:
            return Changes()
        self._files.publish(
            f"{self._folder}/commits/{version:08d}.json", json.dumps(commit)
        )
        return Changes(*map(commit.get, Changes._fields))

    def refresh(
        self,
        source: str,
        scan_fn: Callable[[], DataFrame],
        agg_fn: Callable[[DataFrame], DataFrame],
        recount: bool = False,
        note_touched: bool = False,
    ) -> Changes:
        """Incrementally update the totals from the files at ``source``, which ``scan_fn`` reads.

        ``agg_fn`` receives the rows of added and edited files, with their ``file_id``, and returns
        exact sums per file and key. If files were only touched, nothing is stored unless
        ``note_touched`` is set, which records their new modification times to avoid rereading them.
        An edit that preserves a file's size and modification time is detected only with
        ``recount``, which reads every file.

        Files that arrive during a refresh are picked up by the next one. If a file changes during
        the scan, the refresh retries, and raises ``SourceChanged`` after ``_MAX_ATTEMPTS`` attempts.
        If a concurrent refresh commits first, this one raises ``FileExistsError`` without
        committing.
        """

        def compute_subtotals(files: DataFrame) -> DataFrame:
            return agg_fn(
                self.rows_in(scan_fn(), files).selectExpr("*", f"{_FILE_ID} AS file_id")
            )

        def prepare_version(path: str) -> dict | None:
            files = write_table(self._compare(source, recount), f"{path}/changes")
            with limit_task_size(self._spark, files.agg(F.sum("size")).first()[0] or 0):
                return self._prepare(
                    path, source, files, compute_subtotals, note_touched
                )

        for _ in range(_MAX_ATTEMPTS - 1):
            try:
                return self._try_version(prepare_version)
            except SourceChanged as error:
                log.warning("starting over: %s", error)
        return self._try_version(prepare_version)
