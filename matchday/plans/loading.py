"""Jobs that flatten landed documents and merge them into the stored tables.

Each merge job writes the whole merged table and the documents and items it
rejects below ``target_dir`` (by default a new folder below the checkpoint
folder) and returns the table; the stored tables in ``tables_dir`` stay as they
are, so a rerun gives the same.  :mod:`matchday.plans.refresh` updates tables in
place instead.  ``load_time`` (the audit time given to new rows) defaults to the
latest fetch time among the landed documents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.operators import documents, history, loading
from matchday.plans.common import overwritten, table
from matchday.plans.refresh import LOAD_STEPS, DailyRefresh
from matchday.session import scratch_path
from matchday.sources.database import replace_table
from matchday.sources.payloads import default_load_time, tracked_documents
from matchday.sources.tables import overwrite_table, read_table, table_path


def _load(spark: SparkSession, tables_dir: str, load_time=None) -> loading.Load:
    payloads = table(spark, tables_dir, "api_payloads")
    load_time = default_load_time(payloads) if load_time is None else load_time
    return loading.prepare_load(payloads, table(spark, tables_dir, "teams"), load_time)


def flatten_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.flat_matches(tracked_documents(table(spark, tables_dir, "api_payloads")))


def flatten_teams(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.flat_teams(tracked_documents(table(spark, tables_dir, "api_payloads")))


def flatten_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return documents.flat_standings(tracked_documents(table(spark, tables_dir, "api_payloads")))


def _rejects(load: loading.Load, endpoint: str) -> DataFrame:
    return loading.payload_rejects(load).where(F.col("endpoint") == endpoint)


def upsert_competitions(spark: SparkSession, tables_dir: str, load_time=None, target_dir: str | None = None) -> DataFrame:
    load = _load(spark, tables_dir, load_time)
    merged = loading.merged(load, "competitions", table(spark, tables_dir, "competitions"))
    return overwritten(spark, target_dir, competitions=merged, payload_rejects=_rejects(load, "competition"))


def upsert_teams(spark: SparkSession, tables_dir: str, load_time=None, target_dir: str | None = None) -> DataFrame:
    load = _load(spark, tables_dir, load_time)
    return overwritten(spark, target_dir, teams=load.merged_teams, payload_rejects=_rejects(load, "teams"))


def merged_matches(spark: SparkSession, tables_dir: str, load_time=None) -> DataFrame:
    """The matches as they are once the landed documents are loaded."""
    return loading.merged(_load(spark, tables_dir, load_time), "matches", table(spark, tables_dir, "matches"))


def upsert_matches(spark: SparkSession, tables_dir: str, load_time=None, target_dir: str | None = None) -> DataFrame:
    return overwritten(spark, target_dir, matches=merged_matches(spark, tables_dir, load_time),
                       payload_rejects=_rejects(_load(spark, tables_dir, load_time), "matches"))


def append_standings(spark: SparkSession, tables_dir: str, load_time=None, target_dir: str | None = None) -> DataFrame:
    """Write the standings, stored and new, with one partition per sync."""
    target_dir = target_dir or scratch_path(spark, "tables")
    load = _load(spark, tables_dir, load_time)
    rows = loading.appended_standings(load, table(spark, tables_dir, "standings"))
    (rows.hint("rebalance", "sync_id").write.mode("overwrite").partitionBy("sync_id")
     .option("partitionOverwriteMode", "dynamic").parquet(table_path(target_dir, "standings")))
    overwrite_table(_rejects(load, "standings"), target_dir, "payload_rejects")
    return read_table(spark, target_dir, "standings")


def payload_rejects(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    return overwritten(spark, target_dir, payload_rejects=loading.payload_rejects(_load(spark, tables_dir)))


def _loaded(spark: SparkSession, tables_dir: str, warehouse: str | None, load_time=None) -> DailyRefresh:
    """Merge all landed documents into the tables of a warehouse."""
    run = DailyRefresh(spark, warehouse or scratch_path(spark, "warehouse"), tables_dir, tables_dir, load_time=load_time)
    run.run(stop_after=LOAD_STEPS[-1])
    return run


def sync_competitions(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed sync into a warehouse and report the status of every document."""
    _loaded(spark, tables_dir, warehouse)
    return loading.sync_report(_load(spark, tables_dir), table(spark, tables_dir, "api_payloads"))


def export_base_tables(spark: SparkSession, tables_dir: str, url: str | None = None,
                       properties: dict[str, str] | None = None, warehouse: str | None = None,
                       load_time=None) -> DataFrame:
    """Load all landed documents and replace the four base tables in the database at ``url``.

    Without a ``url`` they are only written to the warehouse.  Returns what the
    documents changed: an ``insert`` or ``update`` for each id, and for each
    sync that brought standings.
    """
    run = _loaded(spark, tables_dir, warehouse, load_time)
    for name in ("competitions", "teams", "matches", "standings") if url else ():
        replace_table(run.read(name), url, name, properties or {})
    stored = table(spark, tables_dir, "standings").select("sync_id").distinct().withColumn("known", F.lit(True))
    sent = loading.new_standings(_load(spark, tables_dir)).select("sync_id").distinct()
    action = F.when(F.col("known"), F.lit("update")).otherwise(F.lit("insert"))
    changes = [sent.join(stored, "sync_id", "left").select(
        F.lit("standings").alias("table_name"), F.col("sync_id").alias("id"), action.alias("action"))]
    for name in ("competitions", "teams", "matches"):
        changes.append(run.keyed(name).changes(run.run_id).select(
            F.lit(name).alias("table_name"), "new.id",
            F.when(F.col("old").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("action")))
    return reduce(DataFrame.unionByName, changes)


def rescheduled_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.rescheduled_matches(table(spark, tables_dir, "matches"),
                                       _sightings(spark, tables_dir))


def match_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.status_transitions(table(spark, tables_dir, "matches"),
                                      _sightings(spark, tables_dir))


def match_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each match's stored state and every later one, with the syncs between which it was valid."""
    items = _load(spark, tables_dir).match_items
    return history.match_history(table(spark, tables_dir, "matches"), items.where(
        F.col("doc_rule").isNull() & F.col("item_rule").isNull()))


def team_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.team_name_history(flatten_teams(spark, tables_dir))


def position_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.position_changes(table(spark, tables_dir, "standings"))


def _sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = tracked_documents(table(spark, tables_dir, "api_payloads"))
    ranks = docs.select("sync_id", "code", "code_rank").distinct()
    return (documents.flat_matches(docs).where(F.col("id").isNotNull())
            .join(ranks, ["sync_id", "code"]))
