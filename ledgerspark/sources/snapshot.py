"""Tables replaced atomically by writing complete snapshots.

Each write goes to a new folder ``v<N>`` beside the earlier ones.  Spark
writes a folder's ``_SUCCESS`` marker only when the job commits, so the
current table is the highest-numbered folder that has one: a failed or
interrupted write leaves the previous snapshot current, re-running a job
never duplicates rows, and readers never see a partial table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class SnapshotTable:
    """A Parquet table under ``path`` whose writes replace it as a whole."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _hadoop_path(self, *parts: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        for part in parts:
            p = jvm.org.apache.hadoop.fs.Path(p, part)
        return p

    def committed_versions(self) -> list[int]:
        root = self._hadoop_path()
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        out = []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if status.isDirectory() and name[:1] == "v" and name[1:].isdigit() \
                    and fs.exists(self._hadoop_path(name, "_SUCCESS")):
                out.append(int(name[1:]))
        return sorted(out)

    def current_path(self) -> str | None:
        versions = self.committed_versions()
        return f"{self.path}/v{versions[-1]}" if versions else None

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        path = self.current_path()
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"no committed snapshot under {self.path}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)

    def write(self, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the next snapshot and return its folder."""
        versions = self.committed_versions()
        target = f"{self.path}/v{(versions[-1] + 1) if versions else 0}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        return target
