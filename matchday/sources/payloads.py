"""Landed API documents: the four kinds fetched per tracked competition.

Documents arrive either as the ``api_payloads`` table or as files landed as
``<root>/sync_id=<n>/code=<code>/endpoint=<kind>/<file>.json`` (one document
per file).  Both give the same columns: sync_id, code, endpoint, fetched_at,
body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.functions.parsing import object_keys

# Competitions that are loaded, with the display names the load sets and
# their place in the load order.
TRACKED_COMPETITIONS = [
    ("CL", "Champions League"),
    ("PL", "Premier League"),
    ("PD", "La Liga"),
    ("BL1", "Bundesliga"),
    ("SA", "Serie A"),
]

ENDPOINTS = ["competition", "teams", "matches", "standings"]


def read_landed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Read landed JSON files, one document per file, with partition columns."""
    df = (spark.read.option("wholetext", "true").option("basePath", root)
          .text(f"{root.rstrip('/')}/sync_id=*/code=*/endpoint=*/*.json"))
    return df.select(F.col("sync_id").cast("bigint"), F.col("code").cast("string"),
                     F.col("endpoint").cast("string"),
                     F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                      .alias("fetched_at"),
                     F.col("value").alias("body"))


def tracked_table(spark: SparkSession) -> DataFrame:
    """code, tracked_name, code_rank for the tracked competitions (five rows)."""
    rows = [(code, name, rank) for rank, (code, name) in enumerate(TRACKED_COMPETITIONS)]
    return spark.createDataFrame(rows, "code string, tracked_name string, code_rank int")


def tracked_documents(payloads: DataFrame) -> DataFrame:
    """Documents of tracked codes with their load-order rank and top-level keys.

    Adds ``tracked_name`` and ``code_rank`` (a broadcast join with the five
    tracked codes) and ``keys``, the top-level keys of the body, NULL when
    the body is not a JSON object.  Stored copies of a (sync_id, code,
    endpoint) are exact, so they are removed after parsing, from the small
    typed rows, rather than by shuffling whole document bodies.
    """
    tracked = tracked_table(payloads.sparkSession)
    return (payloads.join(F.broadcast(tracked), "code", "inner")
            .withColumn("keys", object_keys("body")))


def default_load_time(payloads: DataFrame):
    """The load time of a batch of documents: the latest fetch among them."""
    return payloads.select(F.max("fetched_at")).scalar()
