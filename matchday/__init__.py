"""Football match analytics on Apache Spark.

The package loads football API documents (competitions, teams, matches and
standings) into keyed tables, derives team statistics and form, answers the
dashboard and analysis queries, ingests the live match-event topic with
Structured Streaming and checks data quality.  Everything is expressed with
DataFrame and SQL operations so that Catalyst plans and distributes the work.

Layout:
    functions/  column expressions (outcome letters, lenient casts, JSON keys)
    sources/    readers and writers for stored tables, landed documents, events
    operators/  DataFrame -> DataFrame building blocks
    plans/      named jobs over a folder of tables, and the daily refresh
    streaming/  live-event stream jobs
"""

__version__ = "0.1.0"
