"""Flattening and validation of landed API documents.

Every document kind is parsed once with ``from_json`` into only the fields
the load uses; list items are kept as JSON text so that each item can be
checked for absent keys before it is typed.  Validation never aborts: each
rejected document or item gets the first rule it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday import schemas
from matchday.functions.parsing import (
    has_key, lenient_int, lenient_long, parse_zoneless_timestamp, season_year,
)

DOC_COLUMNS = ["sync_id", "code", "endpoint", "code_rank", "tracked_name", "fetched_at"]
DOC_KEY = ["sync_id", "code", "endpoint"]

#: The sync since which stored teams are known: before any other.
ALWAYS = -1 << 63


def _one_per_document(df: DataFrame) -> DataFrame:
    """Drop stored copies of a document from small per-document rows."""
    return df.dropDuplicates(DOC_KEY)


def _one_per_item(df: DataFrame, *position: str) -> DataFrame:
    """Drop stored copies from typed item rows (copies are exact, so any one will do)."""
    return df.dropDuplicates(["sync_id", "code", *position])


def _list_of(name: str) -> T.StructType:
    return T.StructType([T.StructField(name, T.ArrayType(T.StringType()))])


def _doc_rule(keys: Column, listed: Column | None = None) -> Column:
    rule = F.when(keys.isNull(), F.lit("invalid_json"))
    if listed is not None:
        rule = rule.when(listed.isNull(), F.lit("missing_list"))
    return rule


def competition_documents(docs: DataFrame) -> DataFrame:
    """Competition documents with id, country and the document rule (NULL = accepted)."""
    c = docs.where(F.col("endpoint") == "competition")
    c = c.select(*DOC_COLUMNS, "keys", F.from_json("body", schemas.COMPETITION_DOC).alias("_doc"))
    c = c.select(*DOC_COLUMNS, "keys",
                 lenient_long(F.col("_doc")["id"]).alias("competition_id"),
                 F.col("_doc")["area"]["name"].alias("country"))
    rule = _doc_rule(F.col("keys")).when(F.col("competition_id").isNull(), F.lit("missing_id"))
    return _one_per_document(c.withColumn("doc_rule", rule))


def accepted_competitions(comp_docs: DataFrame) -> DataFrame:
    """(sync_id, code) -> competition_id of the accepted competition documents."""
    return (comp_docs.where(F.col("doc_rule").isNull())
            .select("sync_id", "code", "competition_id"))


def _listed(docs: DataFrame, endpoint: str, list_name: str) -> DataFrame:
    """Documents of one kind with their ``items`` (JSON texts) and document rule."""
    d = docs.where(F.col("endpoint") == endpoint)
    listed = F.from_json("body", _list_of(list_name))[list_name]
    d = d.select(*DOC_COLUMNS, "keys", listed.alias("items"))
    return (d.withColumn("doc_rule", _doc_rule(F.col("keys"), F.col("items")))
             .withColumn("n_items", F.size("items").cast("bigint")))


def _explode(d: DataFrame, *extra: str) -> DataFrame:
    return d.select(*DOC_COLUMNS, "doc_rule", *extra,
                    F.posexplode("items").alias("position", "item"))


def team_items(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Team documents and their items, typed, with the item rule (NULL = accepted)."""
    d = _listed(docs, "teams", "teams")
    items = _explode(d)
    items = items.select(*DOC_COLUMNS, "doc_rule", "position",
                         F.from_json("item", schemas.TEAM_ITEM).alias("_t"))
    t = F.col("_t")
    items = items.select(
        *DOC_COLUMNS, "doc_rule", "position",
        lenient_long(t["id"]).alias("id"), t["name"].alias("name"),
        t["shortName"].alias("short_name"), t["tla"].alias("tla"),
        t["crest"].alias("crest_url"))
    limits = schemas.MAX_LENGTHS["teams"]
    too_long = ((F.length("name") > limits["name"]) | (F.length("short_name") > limits["short_name"])
                | (F.length("tla") > limits["tla"]))
    rule = (F.when(F.col("id").isNull(), F.lit("missing_id"))
             .when(F.col("name").isNull(), F.lit("null_name"))
             .when(too_long, F.lit("too_long")))
    return (_one_per_document(d.drop("items")),
            _one_per_item(items.withColumn("item_rule", rule), "position"))


def match_items(docs: DataFrame, accepted_comps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match documents and typed items.

    A document whose same-sync competition document was not accepted gets
    ``no_competition``; items carry ``competition_id`` of that document and
    a preliminary item rule (unknown teams are checked against the merged
    teams later, by :func:`mark_unknown_teams`).
    """
    d = (_listed(docs, "matches", "matches")
         .join(accepted_comps, ["sync_id", "code"], "left")
         .withColumn("doc_rule", F.coalesce(
             F.col("doc_rule"),
             F.when(F.col("competition_id").isNull(), F.lit("no_competition")))))
    items = _explode(d, "competition_id")
    keys = F.json_object_keys("item")
    items = items.select(*DOC_COLUMNS, "doc_rule", "position", "competition_id",
                         F.from_json("item", schemas.MATCH_ITEM).alias("_m"),
                         (keys.isNotNull() & has_key(keys, "homeTeam") & has_key(keys, "awayTeam"))
                         .alias("has_sides"))
    m = F.col("_m")
    items = items.select(
        *DOC_COLUMNS, "doc_rule", "position", "competition_id",
        lenient_long(m["id"]).alias("id"),
        lenient_long(m["homeTeam"]["id"]).alias("home_team_id"),
        lenient_long(m["awayTeam"]["id"]).alias("away_team_id"),
        lenient_int(m["matchday"]).alias("matchday"),
        m["status"].alias("status"),
        parse_zoneless_timestamp(m["utcDate"]).alias("match_date"),
        lenient_int(m["score"]["fullTime"]["home"]).alias("home_goals"),
        lenient_int(m["score"]["fullTime"]["away"]).alias("away_goals"),
        m["score"]["winner"].alias("winner"), "has_sides")
    rule = (F.when(F.col("id").isNull(), F.lit("missing_id"))
             .when(~F.col("has_sides"), F.lit("missing_team_key")))
    return (_one_per_document(d.drop("competition_id", "items")),
            _one_per_item(items.withColumn("item_rule", rule).drop("has_sides"), "position"))


def mark_unknown_teams(items: DataFrame, team_ids: DataFrame) -> DataFrame:
    """Give ``unknown_team`` to items whose non-null team id is not a known team.

    ``team_ids`` holds distinct ids in ``id``.  With a column ``since``, a team
    is known to the documents of that sync and of later ones only.  Two left joins on
    the team id; adaptive execution broadcasts the id list when it is small.
    """
    since = F.col("since") if "since" in team_ids.columns else F.lit(ALWAYS)
    home = team_ids.select(F.col("id").alias("home_team_id"), since.alias("_home_since"))
    away = team_ids.select(F.col("id").alias("away_team_id"), since.alias("_away_since"))
    j = items.join(home, "home_team_id", "left").join(away, "away_team_id", "left")

    def unknown(side: str) -> Column:
        known = F.coalesce(F.col(f"_{side}_since") <= F.col("sync_id"), F.lit(False))
        return F.col(f"{side}_team_id").isNotNull() & ~known

    return (j.withColumn("item_rule", F.coalesce(
                F.col("item_rule"), F.when(unknown("home") | unknown("away"), F.lit("unknown_team"))))
             .drop("_home_since", "_away_since"))


STANDINGS_FIELDS = {
    "position": "position", "playedGames": "played_games", "won": "won", "draw": "draw",
    "lost": "lost", "goalsFor": "goals_for", "goalsAgainst": "goals_against",
    "goalDifference": "goal_difference", "points": "points",
}


def standings_entries(docs: DataFrame, accepted_comps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Standings documents with their rule, and one row per TOTAL-stage entry.

    A TOTAL entry lacking a field (absent, null or not a number) rejects its
    whole document with ``missing_field``.
    """
    s = docs.where(F.col("endpoint") == "standings")
    s = s.select(*DOC_COLUMNS, "keys", F.from_json("body", schemas.STANDINGS_DOC).alias("_p"))
    p = F.col("_p")
    s = s.select(*DOC_COLUMNS, "keys", p["standings"].alias("stages"),
                 season_year(p["season"]["startDate"]).alias("season_year"))
    s = s.join(accepted_comps, ["sync_id", "code"], "left")
    stages = s.select("sync_id", "code", F.posexplode("stages").alias("stage_position", "stage"))
    stages = stages.where(F.col("stage")["type"] == F.lit("TOTAL"))
    entries = stages.select(
        "sync_id", "code", "stage_position", F.col("stage")["group"].alias("group_name"),
        F.posexplode(F.col("stage")["table"]).alias("entry_position", "entry"))
    entries = entries.select("sync_id", "code", "stage_position", "entry_position", "group_name",
                             F.from_json("entry", schemas.STANDINGS_ENTRY).alias("_e"))
    e = F.col("_e")
    entries = entries.select(
        "sync_id", "code", "stage_position", "entry_position", "group_name",
        lenient_long(e["team"]["id"]).alias("team_id"),
        *[lenient_int(e[src]).alias(dst) for src, dst in STANDINGS_FIELDS.items()])
    lacking = F.lit(False)
    for col in ["team_id", *STANDINGS_FIELDS.values()]:
        lacking = lacking | F.col(col).isNull()
    bad_docs = (entries.where(lacking).select("sync_id", "code").distinct()
                .withColumn("_lacking", F.lit(True)))
    rule = (_doc_rule(F.col("keys"), F.col("stages"))
            .when(F.col("competition_id").isNull(), F.lit("no_competition"))
            .when(F.col("_lacking"), F.lit("missing_field")))
    n_total = F.aggregate(
        F.coalesce(F.col("stages"), F.array()), F.lit(0).cast("bigint"),
        lambda acc, st: acc + F.when(st["type"] == F.lit("TOTAL"),
                                     F.coalesce(F.size(st["table"]), F.lit(0))).otherwise(0))
    docs_out = (s.join(bad_docs, ["sync_id", "code"], "left").withColumn("doc_rule", rule)
                 .withColumn("n_items", n_total.cast("bigint"))
                 .drop("_lacking", "stages"))
    docs_out = _one_per_document(docs_out)
    entries = _one_per_item(entries, "stage_position", "entry_position").join(
        docs_out.select("sync_id", "code", "doc_rule", "competition_id", "season_year",
                        "code_rank", "tracked_name", "endpoint", "fetched_at"),
        ["sync_id", "code"], "inner")
    return docs_out, entries


def flat_matches(docs: DataFrame) -> DataFrame:
    """Every match item of valid match documents as one typed row, unmerged."""
    items = (_explode(_listed(docs, "matches", "matches")).where(F.col("doc_rule").isNull())
             .select("sync_id", "code", "position",
                     F.from_json("item", schemas.MATCH_ITEM).alias("_m")))
    m = F.col("_m")
    return items.select(
        "sync_id", "code", F.col("position").cast("int"),
        lenient_long(m["id"]).alias("id"),
        lenient_long(m["homeTeam"]["id"]).alias("home_team_id"),
        lenient_long(m["awayTeam"]["id"]).alias("away_team_id"),
        lenient_int(m["matchday"]).alias("matchday"), m["status"].alias("status"),
        parse_zoneless_timestamp(m["utcDate"]).alias("match_date"),
        lenient_int(m["score"]["fullTime"]["home"]).alias("home_goals"),
        lenient_int(m["score"]["fullTime"]["away"]).alias("away_goals"),
        m["score"]["winner"].alias("winner")).transform(lambda df: _one_per_item(df, "position"))


def flat_teams(docs: DataFrame) -> DataFrame:
    """Every team item of valid team documents as one typed row, unmerged."""
    _, items = team_items(docs)
    return items.where(F.col("doc_rule").isNull()).select(
        "sync_id", "code", F.col("position").cast("int"), "id", "name", "short_name", "tla",
        "crest_url")


def flat_standings(docs: DataFrame) -> DataFrame:
    """Entries of TOTAL stages of valid standings documents, figures as sent."""
    s = docs.where((F.col("endpoint") == "standings") & F.col("keys").isNotNull())
    s = s.select("sync_id", "code", F.from_json("body", schemas.STANDINGS_DOC).alias("_p"))
    p = F.col("_p")
    s = s.select("sync_id", "code", p["standings"].alias("stages"),
                 season_year(p["season"]["startDate"]).alias("season_year"))
    stages = s.select("sync_id", "code", "season_year",
                      F.posexplode("stages").alias("stage_position", "stage"))
    stages = stages.where(F.col("stage")["type"] == F.lit("TOTAL"))
    entries = stages.select(
        "sync_id", "code", F.col("stage_position").cast("int"),
        F.posexplode(F.col("stage")["table"]).alias("entry_position", "entry"),
        F.col("stage")["group"].alias("group_name"), "season_year")
    entries = entries.select("sync_id", "code", "stage_position", "entry_position", "group_name",
                             "season_year", F.from_json("entry", schemas.STANDINGS_ENTRY)
                             .alias("_e"))
    e = F.col("_e")
    return entries.select(
        "sync_id", "code", "stage_position", F.col("entry_position").cast("int"), "group_name",
        "season_year", lenient_long(e["team"]["id"]).alias("team_id"),
        *[lenient_int(e[src]).alias(dst) for src, dst in STANDINGS_FIELDS.items()]
    ).transform(lambda df: _one_per_item(df, "stage_position", "entry_position"))
