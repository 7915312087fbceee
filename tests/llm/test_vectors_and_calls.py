"""Nearest neighbours against brute force; tool calls on made-up conversations."""

import json

import numpy as np
from pyspark.sql import functions as F

from changelake.llm.nearest import nearest_neighbours
from changelake.llm.tool_calls import link_tool_calls


def test_nearest_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 32)) + np.repeat(rng.normal(size=(30, 32)) * 2, 30, axis=0)
    vectors[10] = vectors[20] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 32), (1100, [float("nan")] * 32), (1150, [1.0]), (None, [1.0] * 32), (1200, [None] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0, block_rows=300).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 900, 50):
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(900), -cosine.round(12)))[:5]
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[i] - s) < 1e-12 for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(best.tolist()))
        if q == 0:
            assert [i for _, i, _ in mine[:2]] == [10, 20]
    assert hits >= 0.9 * 90 and len(found) == 90
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_tool_calls_are_linked_ordered_and_validated(spark):
    # Made up for the test: conversations whose calls need each other, break their schema or stay alone.
    calls = spark.createDataFrame(
        [
            ("a", 1, 0, "x", "add", '{"b": 2, "a": 1}'),
            ("a", 1, 1, "y", "add", '{"a": "${x}", "b": 1.5}'),
            ("a", 3, 0, "z", "add", '{"a": 1, "c": ["${y}"]}'),
            ("b", 1, 0, "p", "add", '{"a": 1, "b": 2, "n": "${q}"}'),
            ("b", 1, 1, "q", "nope", '{"n": "${p}"}'),
            ("b", 5, 0, "x", "add", "not json"),
            (None, 1, 0, None, None, None),
        ],
        "conv string, turn int, position int, call_id string, name string, arguments string",
    )
    results = spark.createDataFrame(
        [("a", 2, "x", "3"), ("a", 4, "x", "late"), ("a", 4, "y", None), ("b", 2, "x", "0"), ("b", 2, "lost", "7")],
        "conv string, turn int, call_id string, content string",
    )
    tools = spark.createDataFrame(
        [("add", [("a", "integer", True), ("b", "number", True)])],
        "name string, parameters array<struct<name:string,type:string,required:boolean>>",
    )
    found = {(r["conv"], r["call_id"]): r for r in link_tool_calls(calls, results, tools).collect()}
    short = {k: (r["level"], r["status"], r["faults"]) for k, r in found.items() if k[0]}
    assert short == {
        ("a", "x"): (0, "linked", []),
        ("a", "y"): (1, "linked", ["not integer: a"]),
        ("a", "z"): (2, "unanswered", ["missing b", "unknown c"]),
        ("b", "p"): (None, "unanswered", ["unknown n"]),
        ("b", "q"): (None, "unanswered", ["unknown tool"]),
        ("b", "x"): (0, "early", ["not a JSON object"]),
        ("b", "lost"): (None, "orphan", []),
    }
    assert found["a", "x"]["json"] == '{"arguments":{"a":1,"b":2},"id":"x","name":"add","result":"3"}'
    assert json.loads(found["b", "x"]["json"])["arguments"] is None
    assert link_tool_calls(calls.limit(0), results.limit(0), tools).count() == 0
