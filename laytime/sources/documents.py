"""Read and write small files, such as metadata and model weights, on any Hadoop-compatible file system."""

import io
import json
from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from laytime.session import map_concurrently


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def find_latest_completed(
    spark: SparkSession, directory: str, marker_file: str
) -> int | None:
    """Return the number of the highest-numbered subdirectory containing ``marker_file``, or ``None``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    versions = sorted((int(name) for name in names if name.isdecimal()), reverse=True)
    return next(
        (
            version
            for version in versions
            if exists(spark, f"{directory}/{version}/{marker_file}")
        ),
        None,
    )


class OwnedFolders:
    """Track the directories created by this process so that cleanup never deletes any others."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def claim(self, spark: SparkSession, path: str) -> None:
        """Register ``path`` as owned before it is created. Paths that already exist are ignored."""
        if not exists(spark, path):
            self._paths.add(path)

    def remove_all_but(self, spark: SparkSession, retained_paths: set[str]) -> None:
        """Delete all owned directories except those in ``retained_paths``."""
        for path in self._paths - retained_paths:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)
        self._paths &= retained_paths


def replace_suffix(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Replace ``old_suffix`` with ``new_suffix`` in the file names of a newly written ``directory``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)

    def rename(name: str) -> None:
        source, target = (
            _get_filesystem_and_path(spark, f"{directory}/{file_name}")[1]
            for file_name in (name, name.removesuffix(old_suffix) + new_suffix)
        )
        if not fs.rename(source, target):
            raise OSError(f"Could not rename {name} in {directory}.")

    names = [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
    map_concurrently(
        spark, rename, [name for name in names if name.endswith(old_suffix)]
    )


def _write(spark: SparkSession, path: str, content: bytes) -> None:
    """Write to a temporary file and rename it, so an interrupted job never leaves a partial file at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, temp_path, hadoop_path, rename_options)


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document, overwriting any existing file."""
    _write(spark, path, json.dumps(document, indent=2).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document, raising ``FileNotFoundError`` if it does not exist."""
    return json.loads(_read_bytes(spark, path))


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, np.ndarray]
) -> None:
    """Write named arrays to a compressed ``.npz`` archive, overwriting any existing file."""
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **arrays)
    _write(spark, path, buffer.getvalue())


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    """Read the named arrays from an archive written by ``write_arrays``."""
    return dict(np.load(io.BytesIO(_read_bytes(spark, path))))
