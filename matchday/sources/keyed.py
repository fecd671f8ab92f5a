"""Keyed tables that change bucket by bucket.

Parquet has no in-place merge, so a new version of a table means new files.
The rows are dealt into buckets by a hash of their key, and a new version
writes only the buckets in which a row has changed; all others keep the files
of earlier versions.  Which files make up a version stands in a small text
file that is put in place last, so readers see a version whole or not at all,
and a load that failed midway leaves earlier versions as they were.

Layout::

    <path>/data/write=<id>/bucket=<n>/...   rows
    <path>/changes/<id>/...                 old and new row of every key a version changed
    <path>/versions/<version>.json          the folder of every bucket

Each write goes to a folder of its own; none is ever overwritten.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.session import hadoop_path
from matchday.sources.tables import conform

#: Ids this close are mostly in one bucket, because a load changes neighbours more often than others.
NEIGHBOURS = 256


class KeyedTable:
    """One row per ``key`` (a whole number, or null), in buckets of about ``bucket_rows`` rows."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType, bucket_rows: int = 500_000):
        self.spark, self.path, self.key, self.schema, self.bucket_rows = spark, path, key, schema, bucket_rows

    def versions(self) -> list[int]:
        path, fs = hadoop_path(self.spark, f"{self.path}/versions")
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(name.removesuffix(".json")) for name in names if name.endswith(".json"))

    def has(self, version: int | None) -> bool:
        path, fs = hadoop_path(self.spark, f"{self.path}/versions/{version}.json")
        return fs.exists(path)

    def contents(self, version: int) -> dict:
        """``n_buckets``, ``rows``, the ``folders`` by bucket and the folder of the ``changes``."""
        path, fs = hadoop_path(self.spark, f"{self.path}/versions/{version}.json")
        stream = fs.open(path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _commit(self, version: int, contents: dict) -> None:
        draft, fs = hadoop_path(self.spark, f"{self.path}/versions/{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        out.write(bytearray(json.dumps(contents).encode()))
        out.close()
        if not fs.rename(draft, hadoop_path(self.spark, f"{self.path}/versions/{version}.json")[0]):
            raise FileExistsError(f"version {version} of {self.path} exists already")

    def _bucket(self, n_buckets: int, key: Column | None = None) -> Column:
        key = F.col(self.key) if key is None else key
        return F.pmod(F.xxhash64(F.floor(key / NEIGHBOURS)), F.lit(n_buckets)).cast("int")

    def _rows(self, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/data/{folder}/bucket={bucket}" for bucket, folder in folders.items()]
        return conform(self.spark.read.schema(self.schema).parquet(*paths), self.schema)

    def _write(self, rows: DataFrame, n_buckets: int) -> dict[str, str]:
        """Write rows and return the new folder of every bucket that has some."""
        folder = f"write={uuid.uuid4().hex}"
        (conform(rows, self.schema).withColumn("bucket", self._bucket(n_buckets)).hint("rebalance", "bucket")
         .write.partitionBy("bucket").parquet(f"{self.path}/data/{folder}"))
        path, fs = hadoop_path(self.spark, f"{self.path}/data/{folder}")
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return {name.removeprefix("bucket="): folder for name in names if name.startswith("bucket=")}

    def read(self, version: int) -> DataFrame:
        return self._rows(self.contents(version)["folders"])

    def changes(self, version: int) -> DataFrame:
        """``old`` and ``new`` row of every key that the version changed; null where there is none."""
        return self.spark.read.parquet(f"{self.path}/changes/{self.contents(version)['changes']}")

    def create(self, rows: DataFrame, version: int) -> None:
        """Write a whole table, one row per key, as a first version."""
        n_rows = rows.count()
        n_buckets = -(-n_rows // self.bucket_rows) or 1
        self._commit(version, {"n_buckets": n_buckets, "rows": n_rows, "folders": self._write(rows, n_buckets),
                               "changes": None})

    def apply(self, changes: DataFrame, base: int, version: int) -> list[int]:
        """Write ``version`` as ``base`` with ``changes`` (see :meth:`changes`); return the buckets written.

        Once the buckets hold four times the rows they should, all of them are
        dealt anew.
        """
        before = self.contents(base)
        name = uuid.uuid4().hex
        changes.write.parquet(f"{self.path}/changes/{name}")
        changes = self.spark.read.parquet(f"{self.path}/changes/{name}")
        key = F.coalesce(F.col("new"), F.col("old"))[self.key]
        added = F.col("new").isNotNull().cast("int") - F.col("old").isNotNull().cast("int")
        touched = changes.groupBy(self._bucket(before["n_buckets"], key).alias("bucket")).agg(F.sum(added)).collect()
        n_rows = before["rows"] + sum(row[1] for row in touched)
        buckets = {str(row["bucket"]) for row in touched}
        n_buckets = before["n_buckets"]
        if n_rows > 4 * self.bucket_rows * n_buckets:
            n_buckets, buckets = -(-n_rows // self.bucket_rows), set(before["folders"]) | buckets
        kept = self._rows({b: f for b, f in before["folders"].items() if b in buckets})
        changed = changes.select(key.alias("_key"))
        rows = (kept.join(changed, F.col(self.key).eqNullSafe(F.col("_key")), "left_anti")
                .unionByName(changes.where("new is not null").select("new.*")))
        folders = {b: f for b, f in before["folders"].items() if b not in buckets}
        if buckets:
            folders |= self._write(rows, n_buckets)
        self._commit(version, {"n_buckets": n_buckets, "rows": n_rows, "folders": folders, "changes": name})
        return sorted(map(int, buckets))
