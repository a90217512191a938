"""Incrementally loaded Parquet tables with merge-on-read upserts."""

import json
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortscan.functions.versions import latest_per_key
from cohortscan.operators.joins import lookup_join, measure_memory_size
from cohortscan.sources.files import Files, OwnFolder
from cohortscan.sources.scratch import materialize

_WRITERS_PER_BUCKET = 16


def require_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Save a job's settings in ``folder`` on the first run, and raise if a later run's differ."""
    files = Files(spark)
    path = f"{folder}/settings.json"
    if not files.exists(path):
        files.publish(path, json.dumps(settings))
    saved = json.loads(files.read_text(path))
    changed = [name for name, value in settings.items() if saved.get(name) != value]
    if changed:
        raise ValueError(f"cannot resume {folder} with other {', '.join(changed)}")


def _parse_bucket(folder: str) -> str:
    return folder.partition("/bucket=")[2]


class StoredTable:
    """A table that applies each load exactly once, by load id. Supports one writer at a time.

    A load writes only its own rows to a new folder, and becomes visible once a small commit file
    references that folder. Its cost is therefore independent of table size, and an interrupted load
    leaves the table unchanged. Reads deduplicate on ``keys``, keeping the row with the highest
    ``newest_by`` and breaking ties by latest commit. Without keys, loads are simply appended.

    ``bucket`` is a low-cardinality partition expression whose values must be path-safe and equal
    for equal keys. Each bucket has its own folders and can be read, replaced and compacted
    independently.

    ``delivery`` lists the columns, including some of the keys, that identify the small batches in
    which a bucketed table's data arrives. Loads then deduplicate each delivery on write, and reads
    shuffle only the rows that could have a duplicate key in another delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        newest_by: Sequence[str] = (),
        compact_after: int = 16,
        bucket: Column | None = None,
        delivery: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self._keys = keys
        self._newest_by = newest_by
        self._compact_after = compact_after
        self._bucket = bucket
        self._delivery = [] if bucket is None else list(delivery)
        self._files = Files(spark)
        self._known_commits: list[dict] = []
        self._own_folders: dict[str, OwnFolder] = {}

    def loads(self) -> list[str]:
        """Return the ids of all committed loads, oldest first."""
        return [
            commit["load"] for commit in self._commits() if commit["load"] is not None
        ]

    def read(self, buckets: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``buckets``."""
        folders = self._live(buckets)
        rows = self._read_folders(folders)
        if self._keys and not set(self._loaded()).isdisjoint(folders):
            rows = self._current(rows, folders)
        return rows.drop("_commit")

    def versions(self) -> DataFrame:
        """Read all row versions in live folders, including superseded ones, without a shuffle."""
        return self._read_folders(self._live()).drop("_commit")

    def history(self) -> DataFrame:
        """Read every row written by any load, even if superseded. Unavailable after a purge."""
        return self._read_folders(self._loaded()).drop("_commit")

    def upsert(self, load_id: str, rows: DataFrame) -> bool:
        """Upsert ``rows`` by key. Skips the load and returns False if it is already committed."""
        if load_id in self.loads():
            return False
        self._commit(load_id, rows, replaced=[])
        folder_counts = Counter(map(_parse_bucket, self._live()))
        self.compact(
            [bucket for bucket, n in folder_counts.items() if n > self._compact_after]
        )
        return True

    def compact(self, buckets: Collection[str] | None = None) -> None:
        """Rewrite ``buckets`` (default: all) with one row per key so that reads avoid a shuffle."""
        if self._keys and not set(self._loaded()).isdisjoint(self._live(buckets)):
            self._commit(None, self.read(buckets), self._live(buckets))

    def replace(
        self, load_id: str, rows: DataFrame, buckets: Collection[str] | None = None
    ) -> bool:
        """Overwrite ``buckets`` (default: all) with ``rows``. Skips an already committed load."""
        if load_id in self.loads():
            return False
        self._commit(load_id, rows, self._live(buckets))
        return True

    def purge(self) -> list[str]:
        """Delete stale folders written by this instance, and return the paths of other stale ones.

        Folders from earlier runs are left for their owner to delete.
        """
        live = set(self._live())
        committed = {name for commit in self._commits() for name in commit["added"]}
        stale = []
        for folder in self._files.names(f"{self.path}/data"):
            if children := [
                f"{folder}/{name}" for name in self._files.names(self._data(folder))
            ]:
                stale += (committed.intersection(children) or {folder}) - live
        for name in set(stale) & set(self._own_folders):
            self._own_folders[name].remove()
        return sorted(
            self._data(name) for name in stale if name not in self._own_folders
        )

    def _data(self, name: str) -> str:
        return f"{self.path}/data/{name}"

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:08d}.json"

    def _commits(self) -> list[dict]:
        commits = self._known_commits
        while self._files.exists(path := self._commit_path(len(commits))):
            commit = json.loads(self._files.read_text(path))
            commits.append({"added": commit["live"][-1:]} | commit)
        return commits

    def _live(self, buckets: Collection[str] | None = None) -> list[str]:
        live = self._commits()[-1]["live"] if self._commits() else []
        return [
            name for name in live if buckets is None or _parse_bucket(name) in buckets
        ]

    def _loaded(self) -> list[str]:
        """Return the folders written by loads, excluding compactions."""
        load_commits = (
            commit for commit in self._commits() if commit["load"] is not None
        )
        return [name for commit in load_commits for name in commit["added"]]

    def _current(self, rows: DataFrame, folders: list[str]) -> DataFrame:
        """Deduplicate ``rows`` read from ``folders``, keeping the latest row per key."""
        order_by = [*self._newest_by, "_commit"]
        mismatched_commits = (
            commit
            for commit in self._commits()
            if commit.get("delivery") != self._delivery
        )
        mismatched_folders = {
            name for commit in mismatched_commits for name in commit["added"]
        }
        if not self._delivery or mismatched_folders.intersection(folders):
            return latest_per_key(rows, self._keys, order_by)
        # Hashing makes the join null-safe; a collision only sends extra rows through deduplication.
        key_hash = F.xxhash64(*(name for name in self._delivery if name in self._keys))
        hashed_rows = rows.withColumn("_owner", key_hash)
        deliveries = hashed_rows.select("_owner", *self._delivery, "_commit").distinct()
        duplicate_hashes = (
            deliveries.groupBy("_owner").count().filter("count > 1").drop("count")
        )
        duplicate_hashes = materialize(duplicate_hashes)
        lookup_size = measure_memory_size(duplicate_hashes)
        unique_rows, possible_duplicates = (
            lookup_join(
                hashed_rows, duplicate_hashes, "_owner", how, lookup_size
            ).select(*rows.columns)
            for how in ("left_anti", "left_semi")
        )
        return unique_rows.union(
            latest_per_key(possible_duplicates, self._keys, order_by)
        )

    def _by_bucket(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by ``bucket``, deduplicating each delivery in the same shuffle."""
        if not self._delivery:
            return rows.withColumn("bucket", self._bucket).hint("rebalance", "bucket")
        salt = F.pmod(F.xxhash64(*self._delivery), F.lit(_WRITERS_PER_BUCKET))
        partition_cols = {"bucket": self._bucket, "_writer": salt}
        partitioned_rows = rows.repartition(*partition_cols.values()).withColumns(
            partition_cols
        )
        keys = list(dict.fromkeys([*partition_cols, *self._delivery, *self._keys]))
        return latest_per_key(partitioned_rows, keys, self._newest_by).drop("_writer")

    def _read_folders(self, names: list[str]) -> DataFrame:
        if not self._known_commits:
            raise FileNotFoundError(f"{self.path} has not been loaded yet")
        schema = StructType.fromJson(self._known_commits[-1]["schema"])
        paths = map(self._data, names)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _commit(
        self, load_id: str | None, rows: DataFrame, replaced: list[str]
    ) -> None:
        version = len(self._commits())
        folder = self._files.new_folder(f"{self.path}/data", f"{version:08d}")
        name = folder.path.rpartition("/")[2]
        self._own_folders[name] = folder
        versioned_rows = rows.withColumn("_commit", F.lit(version))
        if self._bucket is None:
            versioned_rows.write.parquet(folder.path)
            added = {name: folder}
        else:
            bucketed_rows = self._by_bucket(rows).withColumn("_commit", F.lit(version))
            bucketed_rows.write.parquet(folder.path, partitionBy="bucket")
            partitions = self._files.names(folder.path)
            added = {
                f"{name}/{partition}": folder.inner(partition)
                for partition in partitions
            }
        self._own_folders |= added
        live = sorted(set(self._live()).difference(replaced).union(added))
        schema = versioned_rows.schema.jsonValue()
        commit = {"load": load_id, "live": live, "added": list(added), "schema": schema}
        if self._delivery:
            commit["delivery"] = self._delivery
        self._files.publish(self._commit_path(version), json.dumps(commit))
        self._known_commits.append(commit)
