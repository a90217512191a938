"""Save and load small fitted models as files of named arrays, for reuse across runs."""

import io

import numpy as np
from pyspark.sql import SparkSession

from cohortscan.sources.files import Files
from cohortscan.sources.task_files import open_file, write_file


def save_arrays(spark: SparkSession, path: str, model_type: str, arrays: dict) -> None:
    """Atomically write the arrays to a new ``.npz`` file."""
    files, buffer = Files(spark), io.BytesIO()
    files.require_absent(path)
    uri = files.address(path)
    files.ensure_folder(uri.rpartition("/")[0])
    np.savez_compressed(buffer, kind=model_type, **arrays)
    write_file(uri, lambda stream: stream.write(buffer.getvalue()))


def load_arrays(
    spark: SparkSession, path: str, model_type: str
) -> dict[str, np.ndarray]:
    """Load arrays written by ``save_arrays`` and validate the model type. Nothing is unpickled."""
    with open_file(Files(spark).address(path)) as stream:
        arrays = dict(np.load(io.BytesIO(stream.read())))
    if str(arrays.pop("kind", None)) != model_type:
        raise ValueError(f"{path} doesn't hold a {model_type} model")
    return arrays
