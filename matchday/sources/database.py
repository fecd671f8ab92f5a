"""Writing to a relational database in one transaction per batch.

Spark sends rows with one connection per task, and a task that fails after its
commit sends them again.  So rows go to a staging table first, each with a
number of its own.  One transaction then moves them to the target, copies of a
number once: readers see all of a batch or nothing, and a repeated batch
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.operators.iterative import StepStore
from matchday.sources.tables import write_jdbc_table

ROW = "staged_row"


def _moved(table: str, columns: list[str]) -> str:
    names = ", ".join(columns)
    return (f"INSERT INTO {table} ({names}) SELECT {names} "
            f"FROM (SELECT DISTINCT {ROW}, {names} FROM {table}_staged) s")


def _created(table: str, columns: list[str]) -> str:
    return f"CREATE TABLE IF NOT EXISTS {table} AS SELECT {', '.join(columns)} FROM {table}_staged WHERE 1 = 0"


def replace_statements(table: str, columns: list[str]) -> list[str]:
    """SQL that makes the staged rows all there is in ``table``."""
    return [_created(table, columns), f"DELETE FROM {table}", _moved(table, columns)]


def append_statements(table: str, columns: list[str], key: str) -> list[str]:
    """SQL that adds the staged rows whose ``key`` is not in ``table`` yet."""
    return [_created(table, columns),
            f"{_moved(table, columns)} WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE t.{key} = s.{key})"]


def _write(df: DataFrame, url: str, table: str, properties: dict[str, str], statements: list[str]) -> None:
    # Read back from files, so that a task sends the same numbers if it runs again.
    staged = StepStore(df.sparkSession, "staged").put(df.withColumn(ROW, F.monotonically_increasing_id()), pin=True)
    write_jdbc_table(staged, url, f"{table}_staged", properties)
    jvm = df.sparkSession.sparkContext._jvm
    options = jvm.java.util.Properties()
    for name, value in properties.items():
        options.setProperty(name, value)
    if "driver" in properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(url, options)
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        for text in statements:
            statement.executeUpdate(text)
        connection.commit()
    finally:
        connection.close()  # what is not committed is rolled back


def replace_table(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Make ``df`` the content of a database table, which is created if it is absent."""
    _write(df, url, table, properties, replace_statements(table, df.columns))


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str], key: str) -> None:
    """Add the rows of ``df`` whose unique ``key`` the database table does not hold."""
    _write(df, url, table, properties, append_statements(table, df.columns, key))
