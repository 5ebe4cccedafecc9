"""Task-side file I/O in a shared folder, for formats that Spark has no writer for.

Each task attempt writes to unique file names and returns them as rows. Only rows from successful attempts are
committed to the manifest, and readers only open files listed there, so orphaned files from a lost executor are
never read.
"""

import re
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from fitloom.plans.lineage import resolve_hadoop_path

WRITE_BUFFER_BYTES = 2**20


def generate_file_name() -> str:
    return uuid.uuid4().hex


@dataclass(frozen=True)
class Folder:
    """A folder on a mounted file system, HDFS, S3 or any other file system that Arrow supports."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> Self:
        """Resolve ``path`` to a fully qualified folder using the session's Hadoop configuration."""
        file_system, hadoop_path = resolve_hadoop_path(spark, path)
        return cls(
            re.sub(
                r"^s3[an]:",
                "s3:",
                file_system.makeQualified(hadoop_path).toUri().toASCIIString(),
            )
        )

    def create(self, name: str) -> pa.NativeFile:
        file_system, root = self._store
        file_system.create_dir(root)
        return file_system.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=WRITE_BUFFER_BYTES
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access, using a memory map on local file systems and range reads otherwise."""
        file_system, root = self._store
        is_local = isinstance(file_system, fs.LocalFileSystem)
        return (
            pa.memory_map(f"{root}/{name}")
            if is_local
            else file_system.open_input_file(f"{root}/{name}")
        )

    @cached_property
    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.uri)
