"""The statements of a staged database write, run on made-up rows that a task has sent twice."""

from __future__ import annotations

import duckdb
import pytest

from matchday.sources import database


@pytest.fixture()
def staged():
    con = duckdb.connect()

    def stage(rows):
        con.execute("CREATE OR REPLACE TABLE t_staged (id BIGINT, name VARCHAR, staged_row BIGINT)")
        con.executemany("INSERT INTO t_staged VALUES (?, ?, ?)", rows)

    def run(statements):
        con.execute("BEGIN")
        for text in statements:
            con.execute(text)
        con.execute("COMMIT")
        return con.execute("SELECT id, name FROM t ORDER BY ALL").fetchall()

    return stage, run


def test_rows_sent_twice_are_stored_once(staged):
    stage, run = staged
    append = database.append_statements("t", ["id", "name"], key="id")
    stage([(1, "a", 10), (2, None, 11), (1, "a", 10)])  # the first task ran again
    assert run(append) == [(1, "a"), (2, None)]
    assert run(append) == [(1, "a"), (2, None)]  # the whole batch again
    stage([(2, None, 5), (3, "c", 6), (3, "c", 6)])
    assert run(append) == [(1, "a"), (2, None), (3, "c")]


def test_replacing_keeps_equal_rows_apart(staged):
    stage, run = staged
    replace = database.replace_statements("t", ["id", "name"])
    stage([(1, "a", 0), (1, "a", 1), (2, "b", 2), (2, "b", 2)])
    assert run(replace) == run(replace) == [(1, "a"), (1, "a"), (2, "b")]
    stage([(4, "d", 0)])
    assert run(replace) == [(4, "d")]
