"""Versioned Parquet tables in a job's output folder."""

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitloom.plans.lineage import resolve_hadoop_path, new_scratch_path
from fitloom.plans.parallel import run_concurrently

VERSION_FOLDER_PATTERN = re.compile(r"/v(\d+)(/_SUCCESS)?$")


class OutputFolder:
    """Versioned Parquet tables under a base path, which defaults to a new path in the shared scratch folder.

    Each write creates a new folder (``<name>/v000001``, ``<name>/v000002``, ...) that is committed once Spark
    writes its ``_SUCCESS`` marker. Nothing is overwritten or deleted, so a rerun replaces a table without
    duplicating rows, and an interrupted run leaves the previous version readable. Only one job may write at a time.
    ``options`` are passed to the Parquet writer.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, **options: str):
        self.spark, self._options = spark, options
        self.path = str(path or new_scratch_path(spark)).rstrip("/")

    def write(self, name: str, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write the next version of a table and read it back. Pass ``version`` to avoid a directory listing."""
        output_path = self.version_path(name, version or self.next_version(name))
        # Driver-local DataFrames are small (model-sized), so write a single file instead of one per core.
        writer = (df.coalesce(1) if df.isLocal() else df).write.options(**self._options)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            output_path, mode="errorifexists"
        )
        return self.spark.read.schema(df.schema).parquet(output_path)

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write several tables concurrently and return the written DataFrames by table name."""
        written_dfs = run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))

    def names(self) -> list[str]:
        """Return the sorted names of the entries in the folder."""
        return sorted(path.rsplit("/", 1)[1] for path in self._glob("*"))

    def holds(self, df: DataFrame) -> bool:
        """Return whether ``df`` has input files and all of them are under this folder."""
        file_system, path = resolve_hadoop_path(self.spark, self.path)
        root = file_system.makeQualified(path).toUri().getRawPath()
        files = df.inputFiles()
        return bool(files) and all(
            urlparse(file).path.startswith(f"{root}/") for file in files
        )

    def versions(self, name: str) -> list[int]:
        """Return the committed versions of a table, oldest first."""
        return self._versions(name, "v*/_SUCCESS")

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.read_versions(name, self.versions(name)[-1:])

    def read_log(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the union of all committed versions of an append-only table."""
        return self.read_versions(name, self.versions(name), schema)

    def read_versions(
        self, name: str, versions: list[int], schema: StructType | str | None = None
    ) -> DataFrame:
        if not versions:
            raise FileNotFoundError(f"no complete table {name} in {self.path}")
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(
            *(self.version_path(name, version) for version in versions)
        )

    def next_version(self, name: str) -> int:
        """Return the version number after the highest existing one, including uncommitted versions."""
        return max(self._versions(name, "v*"), default=0) + 1

    def version_path(self, name: str, version: int) -> str:
        return f"{self.path}/{name}/v{version:06d}"

    def _versions(self, name: str, pattern: str) -> list[int]:
        matches = map(VERSION_FOLDER_PATTERN.search, self._glob(f"{name}/{pattern}"))
        return sorted(int(match[1]) for match in matches if match)

    def _glob(self, pattern: str) -> list[str]:
        file_system, glob = resolve_hadoop_path(self.spark, f"{self.path}/{pattern}")
        return [
            status.getPath().toString() for status in file_system.globStatus(glob) or []
        ]
