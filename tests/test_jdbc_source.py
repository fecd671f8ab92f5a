"""Partitioned JDBC reads, tested against an embedded (in-process) Derby database."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from matchday.operators.matches import finished_matches, team_games
from matchday.operators.teams import team_stats
from matchday.sources.tables import read_jdbc_table, read_table
from tests.conftest import data_root

DRIVER = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_partitioned_jdbc_read_round_trip(spark, tmp_path):
    tables_dir = os.path.join(data_root(), "sf0.001")
    url = f"jdbc:derby:{tmp_path}/football;create=true"
    matches = read_table(spark, tables_dir, "matches")
    # Derby has no TIMESTAMP_NTZ; store times as TIMESTAMP and read them back zoneless.
    stored = matches.withColumn("match_date", F.col("match_date").cast("timestamp")) \
                    .withColumn("created_at", F.col("created_at").cast("timestamp"))
    stored.write.jdbc(url, "MATCHES_RAW", mode="overwrite", properties=DRIVER)
    # Spark writes strings to Derby as CLOB, which Derby cannot compare; keep the
    # declared VARCHAR columns by converting inside the database.
    conn = spark.sparkContext._jvm.java.sql.DriverManager.getConnection(url)
    try:
        statement = conn.createStatement()
        statement.execute(
            "CREATE TABLE MATCHES (ID BIGINT, COMPETITION_ID BIGINT, HOME_TEAM_ID BIGINT, "
            "AWAY_TEAM_ID BIGINT, MATCHDAY INT, STATUS VARCHAR(30), MATCH_DATE TIMESTAMP, "
            "HOME_GOALS INT, AWAY_GOALS INT, WINNER VARCHAR(30), CREATED_AT TIMESTAMP)")
        statement.execute(
            'INSERT INTO MATCHES SELECT "id", "competition_id", "home_team_id", "away_team_id", '
            '"matchday", CAST("status" AS VARCHAR(30)), "match_date", "home_goals", '
            '"away_goals", CAST("winner" AS VARCHAR(30)), "created_at" FROM MATCHES_RAW')
    finally:
        conn.close()
    bounds = matches.agg(F.min("id"), F.max("id")).first()
    read = read_jdbc_table(spark, url, "MATCHES", DRIVER, partition_column="id",
                           lower_bound=bounds[0], upper_bound=bounds[1], num_partitions=4)
    assert read.rdd.getNumPartitions() == 4
    read = read.select([F.col(c.upper()).alias(c) for c in matches.columns])
    assert dict(read.dtypes)["match_date"] == "timestamp_ntz"
    assert read.count() == matches.count()
    pushed = finished_matches(read)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in pushed and "FINISHED" in pushed
    a = team_stats(team_games(finished_matches(read))).collect()
    b = team_stats(team_games(finished_matches(matches))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
