"""Merging landed documents into the keyed stored tables.

An upsert is a union of the stored rows and the incoming sightings followed by
one ``groupBy(key)``: insert-only columns take the value of the first
sighting (``min_by`` on the load sequence) and mutable columns the value of
the last one (``max_by``).  Both are partial aggregates, so the plan is one
shuffle on the key with map-side combining.  An incoming NULL does overwrite
a mutable column; rows are never deleted.

:func:`changed_rows` gives the same merge as the keys it changes: only the
incoming sightings are grouped, and stored rows are read but not moved when the
sightings are few.

Load sequence: stored rows first, then by sync_id, by the tracked
competitions' load order, and by array position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday import schemas
from matchday.sources.tables import conform


def stored_sequence() -> Column:
    """Load sequence of stored rows: before every landed sighting."""
    return F.struct(F.lit(0).alias("origin"), F.lit(0).cast("bigint").alias("sync_id"),
                    F.lit(0).alias("code_rank"), F.lit(0).cast("bigint").alias("position"))


def load_sequence(position: Column | None = None) -> Column:
    """Load sequence of a landed sighting: sync, tracked-code order, array position."""
    position = F.col("position") if position is None else position
    return F.struct(F.lit(1).alias("origin"), F.col("sync_id").cast("bigint").alias("sync_id"),
                    F.col("code_rank").cast("int").alias("code_rank"),
                    position.cast("bigint").alias("position"))


KEYED_SCHEMAS = {"competitions": schemas.COMPETITIONS, "teams": schemas.TEAMS, "matches": schemas.MATCHES}


def upsert(stored: DataFrame, incoming: DataFrame, name: str) -> DataFrame:
    """Merge the sightings of :func:`sightings` into the stored rows of the table ``name``."""
    mutable, first_only = _column_groups(name)
    columns = KEYED_SCHEMAS[name].names
    both = (stored.select(*columns, stored_sequence().alias("seq"))
            .unionByName(incoming.select(*columns, "seq")))
    merged = both.groupBy("id").agg(
        F.min_by(F.struct(*first_only), "seq").alias("_first"),
        F.max_by(F.struct(*mutable), "seq").alias("_last"))
    return conform(merged.select("id", "_first.*", "_last.*"), KEYED_SCHEMAS[name])


def changed_rows(stored: DataFrame, incoming: DataFrame, name: str) -> DataFrame:
    """The rows that :func:`upsert` would insert or change: ``old`` (null if inserted) and ``new``.

    ``stored`` must have one row per id; ``incoming`` is read twice and best comes from a table.
    """
    mutable, first_only = _column_groups(name)
    columns = KEYED_SCHEMAS[name].names
    latest = incoming.groupBy("id").agg(
        F.min_by(F.struct(*first_only), "seq").alias("_first"),
        F.max_by(F.struct(*mutable), "seq").alias("_last"))
    # Only rows that were sent go on from here: few sightings can be broadcast to the stored rows.
    old = stored.join(latest.select("id"), "id", "left_semi").select(F.col("id").alias("_id"), F.struct(*columns).alias("old"))

    def merged(column: str) -> Column:
        if column in mutable:
            return F.col("_last")[column]
        kept = F.col("id") if column == "id" else F.col("_first")[column]
        return F.when(F.col("old").isNull(), kept).otherwise(F.col("old")[column])

    new = F.struct(*(merged(f.name).cast(f.dataType).alias(f.name) for f in KEYED_SCHEMAS[name].fields))
    return (latest.join(old, F.col("id") == F.col("_id"), "left").select("old", new.alias("new"))
            .where(~F.col("new").eqNullSafe(F.col("old"))))


def effects_by_sync(stored: DataFrame, incoming: DataFrame, name: str) -> DataFrame:
    """Per id and sync of the sightings, the ``effect`` of merging the syncs in turn: inserted, changed or unchanged.

    Once an id is stored only its mutable columns change, so its state after
    a sync is that sync's last sighting, compared with the one before.
    ``stored`` must have one row per id.
    """
    types = {f.name: f.dataType for f in KEYED_SCHEMAS[name].fields}
    state = F.struct(*(F.col(c).cast(types[c]).alias(c) for c in _column_groups(name)[0]))
    sent = incoming.groupBy("id", F.col("seq.sync_id").alias("sync_id")).agg(F.max_by(state, "seq").alias("state"))
    before = stored.join(incoming.select("id"), "id", "left_semi").select(
        "id", F.lit(None).cast("bigint").alias("sync_id"), state.alias("state"))
    previous = F.lag("state").over(Window.partitionBy("id").orderBy(F.col("sync_id").asc_nulls_first()))
    return (before.unionByName(sent).withColumn("_previous", previous).where(F.col("sync_id").isNotNull())
            .select("id", "sync_id", F.when(F.col("_previous").isNull(), "inserted")
                    .when(F.col("state").eqNullSafe(F.col("_previous")), "unchanged").otherwise("changed").alias("effect")))


def _column_groups(name: str) -> tuple[list[str], list[str]]:
    """The columns that follow the last sighting, and those that keep the first one."""
    mutable = list(schemas.MUTABLE_COLUMNS[name])
    return mutable, [c for c in KEYED_SCHEMAS[name].names if c != "id" and c not in mutable]


def sightings(name: str, accepted: DataFrame, load_time) -> DataFrame:
    """The accepted documents (competitions) or items as rows of the table ``name``, with ``seq``.

    A competition's name is the tracked display name, not the document's own.
    """
    position = None
    if name == "competitions":
        accepted = accepted.select(F.col("competition_id").alias("id"), F.col("tracked_name").alias("name"),
                                   "code", "country", "sync_id", "code_rank")
        position = F.lit(0)
    columns = [c for c in KEYED_SCHEMAS[name].names if c != "created_at"]
    return accepted.select(*columns, _time(load_time).alias("created_at"), load_sequence(position).alias("seq"))


def _time(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp_ntz")


def new_standings_rows(accepted_entries: DataFrame, load_time) -> DataFrame:
    """Standings rows of accepted TOTAL entries, figures copied as sent."""
    return conform(accepted_entries.withColumn("updated_at", _time(load_time)), schemas.STANDINGS)


def append_standings(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored rows plus new rows; a reloaded sync_id replaces its earlier rows."""
    reloaded = new_rows.select("sync_id").distinct()
    kept = stored.join(reloaded, "sync_id", "left_anti")
    return conform(kept, schemas.STANDINGS).unionByName(new_rows)
