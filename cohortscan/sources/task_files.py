"""Direct binary file I/O for Spark tasks, on any file system that Arrow supports."""

import re
import uuid
from collections.abc import Callable
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark URI to an Arrow file system and path."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _locate(uri)
    return filesystem.open_input_file(path)


def get_modified_time(uri: str) -> int:
    """Return a file's modification time in whole seconds since the Unix epoch."""
    filesystem, path = _locate(uri)
    return filesystem.get_file_info(path).mtime_ns // 10**9


def file_sizes(uri: str) -> dict[str, int]:
    """Return sizes in bytes keyed by URI, for a single file or recursively for a folder."""
    filesystem, path = _locate(uri := uri.rstrip("/"))
    file_infos = [filesystem.get_file_info(path)]
    if not file_infos[0].is_file:
        file_infos = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    return {
        uri + info.path.removeprefix(path): info.size
        for info in file_infos
        if info.is_file
    }


def write_file(uri: str, write_fn: Callable[[pa.NativeFile], object]) -> object:
    """Write a file with ``write_fn`` and return the callback's result.

    Output goes to a temporary file that is renamed on completion, so failed or duplicate task
    attempts are safe.
    """
    filesystem, path = _locate(uri)
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as output:
        result = write_fn(output)
    filesystem.move(temp_path, path)
    return result
