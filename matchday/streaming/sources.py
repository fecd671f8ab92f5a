"""Streaming readers for the live-event topic: Kafka in production, files in tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday import schemas
from matchday.session import hadoop_path

TOPIC = "match-events"


def read_kafka_events(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                      starting_offsets: str = "latest",
                      max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the topic; with no checkpoint the stream starts at the latest offsets.

    Records come out as (topic_partition, record_offset, broker_time, payload).
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select(F.col("partition").alias("topic_partition"),
                      F.col("offset").alias("record_offset"),
                      F.col("timestamp").cast("timestamp_ntz").alias("broker_time"),
                      F.col("value").cast("string").alias("payload"))


def read_event_files(spark: SparkSession, path: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream topic records landed as Parquet files with the event_messages schema.

    ``path`` is a folder; ``file_glob`` restricts which file names in it are
    read (new matching files are picked up as they land).
    """
    reader = spark.readStream.schema(schemas.EVENT_MESSAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def subscribe(records: DataFrame, log: DataFrame, positions: str, start: str = "latest") -> DataFrame:
    """Read a retained topic log as a consumer that keeps its position.

    ``records`` streams the files of ``log``.  The first time, the end of each
    topic partition is stored in the folder ``positions``, and with ``start``
    "latest" only later records come through; "earliest" gives all.  A restart
    finds the folder and goes on from the checkpoint of its query.  Topic
    partitions that appear later are read from their beginning.
    """
    if start not in ("latest", "earliest"):
        raise ValueError(f"start must be latest or earliest, not {start}")
    spark = records.sparkSession
    marker, fs = hadoop_path(spark, f"{positions}/_SUCCESS")
    if not fs.exists(marker):
        seen = log.where(F.lit(start == "latest"))
        ends = seen.groupBy(F.col("topic_partition").alias("_partition")).agg(F.max("record_offset").alias("_end"))
        ends.coalesce(1).write.mode("overwrite").parquet(positions)
    ends = spark.read.schema("_partition int, _end bigint").parquet(positions)  # one row per topic partition
    return (records.join(F.broadcast(ends), F.col("topic_partition") == F.col("_partition"), "left")
            .where(F.col("_end").isNull() | (F.col("record_offset") > F.col("_end"))).drop("_partition", "_end"))


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str = TOPIC) -> None:
    """Send encoded messages unkeyed; wait for all replicas and retry up to three times."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .option("kafka.acks", "all")
     .option("kafka.retries", "3")
     .save())
