"""Working space in the shared folder that ``spark.checkpoint.dir`` names."""

import logging
import tempfile
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cohortscan.sources.files import Files, OwnFolder, require_plain_path

log = logging.getLogger(__name__)

# Folders to delete when the innermost active scope exits.
_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar("scoped", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortscan-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None, label: str) -> str:
    """Return ``out_dir`` if provided, otherwise a new folder under the checkpoint folder."""
    if out_dir:
        require_plain_path(f"{out_dir}/")
        return out_dir.rstrip("/")
    folder = Files(spark).new_folder(get_shared_folder(spark), label).path
    log.info("writing to %s", folder)
    return folder


def register_cleanup(folder: OwnFolder) -> None:
    """Register a folder for deletion when the active ``ScratchScope`` or the application exits."""
    folder.remove_at_exit()
    if (folders := _scoped_folders.get()) is not None:
        folders.append(folder)


def materialize(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Checkpoint ``frame`` to Parquet so that it is computed once and survives executor loss.

    The copy is deleted when the active ``ScratchScope`` exits, or otherwise at application exit.
    """
    spark = frame.sparkSession
    folder = Files(spark).new_folder(get_shared_folder(spark), "scratch")
    frame.write.parquet(folder.path, compression=compression)
    register_cleanup(folder)
    return spark.read.schema(frame.schema).parquet(folder.path)


class ScratchScope:
    """Context manager that deletes, on exit, the scratch data its thread created in the block.

    DataFrames built in the block may depend on that data, so results must be written, collected or
    passed to ``keep`` before it exits. Scopes can be nested and never delete job outputs.
    """

    def __enter__(self) -> "ScratchScope":
        self._outer, self._folders = _scoped_folders.get(), []
        _scoped_folders.set(self._folders)
        return self

    def __exit__(self, *_) -> None:
        _scoped_folders.set(self._outer)
        for folder in self._folders:
            folder.remove()

    def keep(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` in the enclosing scope so it stays valid after this one exits."""
        token = _scoped_folders.set(self._outer)
        try:
            return materialize(frame)
        finally:
            _scoped_folders.reset(token)
