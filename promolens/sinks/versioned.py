"""Versioned tables on shared storage, committed with a marker file.

Each version lives in `<root>/v=<n>/`; it counts only once its `_COMMITTED`
marker exists, which is written after all its data.  Rewriting a version
(after a failure, or when a stream replays a batch) overwrites the same
folder, so a step computed from version n-1 is idempotent.  Uses the Hadoop
file system of the session, so any storage Spark writes to works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MARKER = "_COMMITTED"


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path):
        return path.getFileSystem(self._conf)

    def path(self, version: int, part: str = "") -> str:
        base = f"{self.root}/v={version}"
        return f"{base}/{part}" if part else base

    def committed_versions(self) -> list[int]:
        root = self._Path(self.root)
        fs = self._fs(root)
        if not fs.exists(root):
            return []
        versions = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("v="):
                if fs.exists(self._Path(f"{status.getPath().toString()}/{MARKER}")):
                    versions.append(int(name[2:]))
        return sorted(versions)

    def latest(self, before: int | None = None) -> int | None:
        versions = [v for v in self.committed_versions() if before is None or v < before]
        return versions[-1] if versions else None

    def read(self, version: int, part: str) -> DataFrame:
        return self.spark.read.parquet(self.path(version, part))

    def write(self, version: int, part: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(version, part))

    def commit(self, version: int) -> None:
        marker = self._Path(f"{self.path(version)}/{MARKER}")
        self._fs(marker).create(marker, True).close()
