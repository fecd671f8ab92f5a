"""Materialised steps for iterative jobs.

Iterative DataFrame jobs (graph propagation, model fitting) must cut their
lineage each step or plans and their size estimates grow with every
iteration.  A step is written as a Parquet table below the shared checkpoint
folder (``spark.checkpoint.dir``) and read back, which also survives the loss
of executors.  Steps older than the last two are removed; every removed
folder was written by the same store in the same run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.session import scratch_path


class StepStore:
    """Writes steps of one iterative job; ``pin=True`` keeps inputs for the whole run."""

    def __init__(self, spark: SparkSession, name: str, keep: int = 2):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self.keep = keep
        self.count = 0
        self.rotating: list[str] = []

    def put(self, df: DataFrame, pin: bool = False) -> DataFrame:
        path = f"{self.root}/{'input' if pin else 'step'}={self.count}"
        self.count += 1
        df.write.mode("errorifexists").parquet(path)
        if not pin:
            self.rotating.append(path)
            while len(self.rotating) > self.keep:
                self._remove(self.rotating.pop(0))
        return self.spark.read.parquet(path)

    def free_shuffles(self) -> None:
        """Let go of the shuffle files of finished steps: Spark keeps them until their plans are collected as garbage."""
        self.spark.sparkContext._jvm.System.gc()

    def _remove(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        hadoop_path.getFileSystem(conf).delete(hadoop_path, True)
