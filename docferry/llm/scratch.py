"""Intermediate tables in the cluster's shared folder.

Long jobs cut their lineage by writing a table that every executor can read:
a lost executor then repeats one step, not the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docferry.session import work_dir


class Scratch:
    """The intermediate tables of one run."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, job)
        self._written = 0

    def new_path(self, name: str) -> str:
        self._written += 1
        return f"{self.root}/{self._written}-{name}"

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back from the shared folder."""
        path = self.new_path(name)
        df.write.parquet(path)
        stored = self.spark.read.schema(df.schema).parquet(path)
        stored.scratch_path = path
        return stored

    def drop(self, *stored: DataFrame) -> None:
        """Delete tables that this object wrote and no later step reads."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for df in stored:
            path = jvm.org.apache.hadoop.fs.Path(df.scratch_path)
            path.getFileSystem(conf).delete(path, True)
