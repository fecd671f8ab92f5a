"""Schemas of the stored tables and of the fields read from API documents.

Numeric fields of API documents are read as text and cast leniently, because
documents sometimes send a number as a string.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMPETITIONS = _struct(("id", L), ("name", S), ("code", S), ("country", S), ("created_at", TS))
TEAMS = _struct(("id", L), ("name", S), ("short_name", S), ("tla", S), ("crest_url", S),
                ("created_at", TS))
MATCHES = _struct(("id", L), ("competition_id", L), ("home_team_id", L), ("away_team_id", L),
                  ("matchday", I), ("status", S), ("match_date", TS), ("home_goals", I),
                  ("away_goals", I), ("winner", S), ("created_at", TS))
STANDINGS = _struct(("sync_id", L), ("competition_id", L), ("team_id", L), ("season_year", I),
                    ("position", I), ("played_games", I), ("won", I), ("draw", I), ("lost", I),
                    ("goals_for", I), ("goals_against", I), ("goal_difference", I),
                    ("points", I), ("updated_at", TS))
API_PAYLOADS = _struct(("sync_id", L), ("code", S), ("endpoint", S), ("fetched_at", TS),
                       ("body", S))
EVENT_MESSAGES = _struct(("topic_partition", I), ("record_offset", L), ("broker_time", TS),
                         ("payload", S))
LIVE_EVENTS = _struct(("topic_partition", I), ("record_offset", L), ("match_id", L),
                      ("home_team", S), ("away_team", S), ("event_type", S), ("team", S),
                      ("minute", I), ("event_time", TS))
EVENT_REJECTS = _struct(("topic_partition", I), ("record_offset", L), ("broker_time", TS),
                        ("payload", S), ("reason", S))
TEAM_STATS = _struct(("team_id", L), ("games_played", L), ("wins", L), ("draws", L),
                     ("goals_scored", L), ("goals_conceded", L), ("clean_sheets", L),
                     ("win_rate", T.DoubleType()), ("goals_per_game", T.DoubleType()))
TEAM_FORM = _struct(("team_id", L), ("last_5_form", T.ArrayType(S)))
PAYLOAD_REJECTS = _struct(("sync_id", L), ("code", S), ("endpoint", S), ("item_position", I),
                          ("item_id", L), ("rule", S))

# Keys and the columns an upsert may change; every other column keeps the
# value of the first sighting.
MUTABLE_COLUMNS = {
    "competitions": ("name", "country"),
    "teams": ("name", "tla"),
    "matches": ("status", "home_goals", "away_goals", "winner"),
}

# Declared maximum lengths in characters (table -> column -> length).
MAX_LENGTHS = {
    "competitions": {"name": 100, "code": 20, "country": 100},
    "teams": {"name": 150, "short_name": 50, "tla": 10},
    "matches": {"status": 30, "winner": 30},
}

# JSON shapes of the fields read from API documents (all leaves as text).
COMPETITION_DOC = _struct(("id", S), ("area", _struct(("name", S))))
TEAM_ITEM = _struct(("id", S), ("name", S), ("shortName", S), ("tla", S), ("crest", S))
MATCH_ITEM = _struct(
    ("id", S), ("homeTeam", _struct(("id", S))), ("awayTeam", _struct(("id", S))),
    ("matchday", S), ("status", S), ("utcDate", S),
    ("score", _struct(("winner", S), ("fullTime", _struct(("home", S), ("away", S))))))
STANDINGS_ENTRY_FIELDS = ("position", "playedGames", "won", "draw", "lost", "goalsFor",
                          "goalsAgainst", "goalDifference", "points")
STANDINGS_ENTRY = _struct(("team", _struct(("id", S))),
                          *[(f, S) for f in STANDINGS_ENTRY_FIELDS])
STANDINGS_DOC = _struct(
    ("season", _struct(("startDate", S))),
    ("standings", T.ArrayType(_struct(("type", S), ("group", S), ("table", T.ArrayType(S))))))
EVENT_PAYLOAD = _struct(("match_id", S), ("home_team", S), ("away_team", S), ("event_type", S),
                        ("team", S), ("minute", S), ("timestamp", S))
EVENT_KEYS = ("match_id", "home_team", "away_team", "event_type", "team", "minute", "timestamp")
