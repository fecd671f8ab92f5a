"""One load of landed documents: validation results and merged tables.

:func:`prepare_load` parses and validates every tracked document once and
returns the intermediate DataFrames; the merge, reject and report functions
read from it.  Nothing is evaluated until a result is written or collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators import documents as docs_ops
from matchday.operators import merge
from matchday.operators.matches import distinct_by_id
from matchday.sources.payloads import ENDPOINTS, TRACKED_COMPETITIONS, tracked_documents


SYNC_CHANGES = "sync_id bigint, table_name string, inserted bigint, changed bigint, unchanged bigint"


@dataclass
class Load:
    documents: DataFrame
    competition_docs: DataFrame
    accepted_competitions: DataFrame
    team_docs: DataFrame
    team_items: DataFrame
    match_docs: DataFrame
    unchecked_match_items: DataFrame
    match_items: DataFrame
    standings_docs: DataFrame
    standings_entries: DataFrame
    merged_teams: DataFrame
    load_time: object


def prepare_load(payloads: DataFrame, stored_teams: DataFrame, load_time,
                 persist: bool = False) -> Load:
    """Parse and validate one batch of landed documents.

    With ``persist`` the de-duplicated documents are kept (memory, then
    disk) for the several steps that read them; a load batch is one day's
    landed documents.
    """
    documents = tracked_documents(payloads)
    if persist:
        documents = documents.persist(StorageLevel.MEMORY_AND_DISK)
    comp_docs = docs_ops.competition_documents(documents)
    accepted = docs_ops.accepted_competitions(comp_docs)
    team_docs, team_items = docs_ops.team_items(documents)
    accepted_teams = team_items.where(F.col("doc_rule").isNull() & F.col("item_rule").isNull())
    merged_teams = merge.upsert(distinct_by_id(stored_teams), merge.sightings("teams", accepted_teams, load_time), "teams")
    match_docs, unchecked = docs_ops.match_items(documents, accepted)
    match_items = docs_ops.mark_unknown_teams(unchecked, merged_teams.select("id"))
    standings_docs, entries = docs_ops.standings_entries(documents, accepted)
    return Load(documents, comp_docs, accepted, team_docs, team_items, match_docs, unchecked,
                match_items, standings_docs, entries, merged_teams, load_time)


def use_merged_teams(load: Load, merged_teams: DataFrame) -> None:
    """Check match items against an already written merged teams table."""
    load.merged_teams = merged_teams
    load.match_items = docs_ops.mark_unknown_teams(load.unchecked_match_items,
                                                   merged_teams.select("id"))


def use_teams_by_sync(load: Load, stored_teams: DataFrame) -> None:
    """Check match items against the teams that were stored or accepted up to their own sync."""
    accepted = load.team_items.where(F.col("doc_rule").isNull() & F.col("item_rule").isNull())
    known = (stored_teams.select("id", F.lit(docs_ops.ALWAYS).alias("since"))
             .unionByName(accepted.select("id", F.col("sync_id").alias("since")))
             .groupBy("id").agg(F.min("since").alias("since")))
    load.match_items = docs_ops.mark_unknown_teams(load.unchecked_match_items, known)


def sightings(load: Load, name: str) -> DataFrame:
    """What the accepted documents say about the rows of a keyed table."""
    items = {"competitions": load.competition_docs, "teams": load.team_items, "matches": load.match_items}[name]
    accepted = F.col("doc_rule").isNull()
    if name != "competitions":
        accepted &= F.col("item_rule").isNull()
    return merge.sightings(name, items.where(accepted), load.load_time)


def merged(load: Load, name: str, stored: DataFrame) -> DataFrame:
    """The whole keyed table after the load."""
    return merge.upsert(distinct_by_id(stored), sightings(load, name), name)


def new_standings(load: Load) -> DataFrame:
    accepted = load.standings_entries.where(F.col("doc_rule").isNull())
    return merge.new_standings_rows(accepted, load.load_time)


def appended_standings(load: Load, stored: DataFrame) -> DataFrame:
    return merge.append_standings(stored, new_standings(load))


def payload_rejects(load: Load) -> DataFrame:
    """Rejected documents (item_position NULL) and rejected items of accepted documents."""
    doc_cols = ["sync_id", "code", "endpoint"]

    def rejected_docs(d: DataFrame) -> DataFrame:
        return d.where(F.col("doc_rule").isNotNull()).select(
            *doc_cols, F.lit(None).cast("int").alias("item_position"),
            F.lit(None).cast("bigint").alias("item_id"), F.col("doc_rule").alias("rule"))

    def rejected_items(items: DataFrame) -> DataFrame:
        return items.where(F.col("doc_rule").isNull() & F.col("item_rule").isNotNull()).select(
            *doc_cols, F.col("position").cast("int").alias("item_position"),
            F.col("id").alias("item_id"), F.col("item_rule").alias("rule"))

    return (rejected_docs(load.competition_docs)
            .unionByName(rejected_docs(load.team_docs))
            .unionByName(rejected_docs(load.match_docs))
            .unionByName(rejected_docs(load.standings_docs))
            .unionByName(rejected_items(load.team_items))
            .unionByName(rejected_items(load.match_items)))


def sync_report(load: Load, payloads: DataFrame) -> DataFrame:
    """Per sync, tracked code and endpoint: loaded, rejected or missing, with item counts.

    The grid of (sync, code, endpoint) expands each distinct sync into the
    twenty tracked (code, endpoint) pairs with ``inline`` of a literal array.
    """
    pairs = F.array(*[F.struct(F.lit(code).alias("code"), F.lit(endpoint).alias("endpoint"))
                      for code, _ in TRACKED_COMPETITIONS for endpoint in ENDPOINTS])
    grid = payloads.select("sync_id").distinct().select("sync_id", F.inline(pairs))

    def doc_status(d: DataFrame, items: DataFrame | None) -> DataFrame:
        base = d.select("sync_id", "code", "endpoint", "doc_rule",
                        F.coalesce(F.col("n_items"), F.lit(0)).cast("bigint").alias("n_items"))
        if items is None:
            return base.withColumn("rejected_items", F.lit(0).cast("bigint"))
        bad = (items.where(F.col("item_rule").isNotNull())
               .groupBy("sync_id", "code").agg(F.count(F.lit(1)).alias("rejected_items")))
        return (base.join(bad, ["sync_id", "code"], "left")
                .withColumn("rejected_items", F.coalesce("rejected_items", F.lit(0))
                            .cast("bigint")))

    comp = (load.competition_docs.withColumn("n_items", F.lit(1).cast("bigint")))
    statuses = (doc_status(comp, None)
                .unionByName(doc_status(load.team_docs, load.team_items))
                .unionByName(doc_status(load.match_docs, load.match_items))
                .unionByName(doc_status(load.standings_docs, None)))
    out = grid.join(statuses, ["sync_id", "code", "endpoint"], "left")
    loaded = F.col("n_items").isNotNull() & F.col("doc_rule").isNull()
    return out.select(
        "sync_id", "code", "endpoint",
        F.when(F.col("n_items").isNull(), F.lit("missing"))
         .when(F.col("doc_rule").isNotNull(), F.lit("rejected"))
         .otherwise(F.lit("loaded")).alias("status"),
        F.when(loaded, F.col("n_items")).otherwise(F.lit(0)).cast("bigint").alias("items"),
        F.when(loaded, F.col("rejected_items")).otherwise(F.lit(0)).cast("bigint")
         .alias("rejected_items"))


def sync_changes(load: Load, stored: dict[str, DataFrame], standings: DataFrame) -> DataFrame:
    """What each sync of the load did to each stored table, as if they had been loaded one by one.

    ``stored`` holds the keyed tables as they were before the load, and
    ``standings`` the rows it has added.  Standings are only ever added.
    """
    counts = standings.groupBy("sync_id").agg(F.count(F.lit(1)).alias("inserted")).select(
        "sync_id", F.lit("standings").alias("table_name"), "inserted", F.lit(0).alias("changed"), F.lit(0).alias("unchanged"))
    for name, before in stored.items():
        effects = merge.effects_by_sync(before, sightings(load, name), name)
        counts = counts.unionByName(effects.groupBy("sync_id").agg(
            *(F.count_if(F.col("effect") == effect).alias(effect) for effect in ("inserted", "changed", "unchanged")))
            .withColumn("table_name", F.lit(name)))
    tables = F.array(*map(F.lit, [*stored, "standings"]))
    grid = load.documents.select("sync_id").distinct().select("sync_id", F.explode(tables).alias("table_name"))
    return grid.join(counts, ["sync_id", "table_name"], "left").select(
        "sync_id", "table_name", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("inserted", "changed", "unchanged")))
