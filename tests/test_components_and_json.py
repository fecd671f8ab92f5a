"""Long chains form one component; only whole JSON objects count as valid."""

from __future__ import annotations

from matchday.functions.parsing import object_keys
from matchday.operators.graph import component_labels


def test_long_chain_is_one_component(spark):
    links = [(i * 37 % 131, (i + 1) * 37 % 131) for i in range(130)]
    vertices = spark.range(0, 133)
    labels = component_labels(vertices, spark.createDataFrame(links, "src bigint, dst bigint")).collect()
    assert {r["id"]: r["label"] for r in labels} == {i: 0 if i < 131 else i for i in range(133)}


def test_only_whole_objects_have_keys(spark):
    # Made-up texts; all but the first two are invalid on purpose.
    texts = ['{"a": 1}', ' {"a": {"b": [1, "x,y"]}} ', "{'a': 1}", '{"a": 1} x', '{"a": 1}{"b": 2}', "[1]", "3", "", None,
             '{"a": 1']
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(object_keys(df["t"])).collect()] == [["a"], ["a"]] + [None] * 8
