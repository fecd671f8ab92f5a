"""How stored entities changed across successive loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.matches import distinct_by_id
from matchday.operators.merge import load_sequence, stored_sequence


def _stored_and_sent(stored: DataFrame, sightings: DataFrame, column: str) -> DataFrame:
    """(id, value, seq, sent): the stored value first, then each sighting in load order."""
    kept = distinct_by_id(stored).select("id", F.col(column).alias("value"),
                                         stored_sequence().alias("seq"),
                                         F.lit(False).alias("sent"))
    sent = sightings.select("id", F.col(column).alias("value"), load_sequence().alias("seq"),
                            F.lit(True).alias("sent"))
    return kept.unionByName(sent)


def rescheduled_matches(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Matches with at least two distinct known kick-off times."""
    dates = _stored_and_sent(stored, sightings, "match_date").where(F.col("value").isNotNull())
    out = dates.groupBy("id").agg(
        F.min_by("value", "seq").alias("first_date"),
        F.max_by(F.when(F.col("sent"), F.col("value")),
                 F.when(F.col("sent"), F.col("seq"))).alias("last_date"),
        F.count_distinct("value").alias("distinct_dates"))
    return out.where(F.col("distinct_dates") >= 2)


def status_transitions(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Counts of status changes between consecutive sightings of a match."""
    seq = _stored_and_sent(stored, sightings, "status")
    w = Window.partitionBy("id").orderBy("seq")
    steps = seq.select(F.lag("value").over(w).alias("from_status"),
                       F.col("value").alias("to_status"),
                       F.row_number().over(w).alias("n"))
    return (steps.where((F.col("n") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
            .groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n")))


def team_name_history(flat_teams: DataFrame) -> DataFrame:
    """Every name each team was sent under, with first and last sync."""
    named = flat_teams.where(F.col("id").isNotNull() & F.col("name").isNotNull())
    names = named.groupBy(F.col("id").alias("team_id"), "name").agg(
        F.min("sync_id").alias("first_sync_id"), F.max("sync_id").alias("last_sync_id"))
    return names.withColumn("n_names", F.count(F.lit(1)).over(Window.partitionBy("team_id")))


def position_changes(standings: DataFrame) -> DataFrame:
    """Position moves of each team between consecutive syncs of a competition."""
    rows = standings.distinct()
    single = (rows.groupBy("competition_id", "team_id", "sync_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.first("position").alias("position"))
              .where(F.col("_n") == 1).drop("_n"))
    w = Window.partitionBy("competition_id", "team_id").orderBy("sync_id")
    return (single.withColumn("prev_position", F.lag("position").over(w))
            .withColumn("change", F.col("prev_position") - F.col("position"))
            .select("competition_id", "team_id", "sync_id", "position", "prev_position",
                    "change"))


MATCH_STATE = ["status", "home_goals", "away_goals", "winner"]


def match_history(stored: DataFrame, accepted_items: DataFrame) -> DataFrame:
    """Every version of a match's status, goals and winner, and the syncs that bound it.

    The stored state comes first, then the last accepted item of each sync.  A
    state that equals the one before it is no new version.
    """
    sent = (accepted_items.groupBy("id", "sync_id")
            .agg(F.max_by(F.struct(*MATCH_STATE), load_sequence()).alias("state")))
    states = distinct_by_id(stored).select("id", F.lit(None).cast("bigint").alias("sync_id"),
                                           F.struct(*MATCH_STATE).alias("state")).unionByName(sent)
    w = Window.partitionBy("id").orderBy(F.col("sync_id").asc_nulls_first())
    versions = states.withColumn("before", F.lag("state").over(w)).where(
        F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before")))
    return versions.select(F.col("id").alias("match_id"), F.row_number().over(w).alias("version"), "state.*",
                           F.col("sync_id").alias("from_sync_id"), F.lead("sync_id").over(w).alias("to_sync_id"))
