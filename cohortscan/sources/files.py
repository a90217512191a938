"""File utilities for any file system that Spark is configured to use."""

import re
import uuid
from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


def require_plain_path(path: str) -> None:
    """Reject an output path that Spark could write but would treat as a glob or hidden on read."""
    if re.search(r"[*?\[\]{}\\]", path):
        raise ValueError(f"Spark would take {path} for a pattern")
    if re.search(r"(^|/)(_|\.[^./])[^/]*$", path):
        raise ValueError(f"Spark would skip {path} as hidden")


class Files:
    """Hadoop FileSystem wrapper that takes Spark path strings: local, ``hdfs://``, ``s3a://``, etc."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def file_version(self, path: str) -> str | None:
        """Return a version string from the file's size and modification time; None for a folder."""
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        if status.isDirectory():
            return None
        return f"{status.getLen()} bytes, written at {status.getModificationTime()}"

    def require_absent(self, path: str) -> None:
        """Raise ``FileExistsError`` if a file or folder exists at ``path``."""
        if self.exists(path):
            raise FileExistsError(f"{path} exists already")

    def names(self, folder: str) -> list[str]:
        """Return the sorted names in a folder, excluding the hidden files that Spark ignores."""
        fs, hadoop_path = self._locate(folder)
        names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def address(self, path: str) -> str:
        """Return the fully qualified URI, so the path resolves the same way on every node."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def ensure_folder(self, folder: str) -> str:
        """Create a folder if it doesn't exist, and return its fully qualified URI."""
        fs, hadoop_path = self._locate(folder)
        fs.mkdirs(hadoop_path)
        return self.address(folder)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Never overwrites the target."""
        self.require_absent(target)
        fs, hadoop_path = self._locate(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not move {source} to {target}")

    def publish(self, path: str, text: str, part_files: Iterable[str] = ()) -> None:
        """Write ``text`` followed by the contents of ``part_files``, streamed in constant memory.

        Writes to a temporary file and renames it when complete. Never overwrites an existing file.
        """
        self.require_absent(path)
        folder, _, _ = path.rpartition("/")
        temp_path = f"{folder or '.'}/.draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as output:
            output.write(text.encode())
            for part in part_files:
                part_fs, part_path = self._locate(part)
                with closing(part_fs.open(part_path)) as stream:
                    stream.transferTo(output)
        self.move(temp_path, path)

    def new_folder(self, parent: str, prefix: str) -> "OwnFolder":
        """Generate a unique folder path under ``parent`` without creating the folder."""
        path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        return OwnFolder(path, *self._locate(path))


class OwnFolder:
    """A folder named and written by the current run. The library deletes only these folders."""

    def __init__(self, path: str, fs, hadoop_path):
        self.path = path
        self._system = fs
        self._location = hadoop_path

    def inner(self, name: str) -> "OwnFolder":
        """Return a handle to a subfolder."""
        return OwnFolder(
            f"{self.path}/{name}", self._system, self._location.suffix(f"/{name}")
        )

    def remove(self) -> None:
        """Delete the folder now."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits. The folder must already exist."""
        self._system.deleteOnExit(self._location)
