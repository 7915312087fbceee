"""Tool calls linked to their results, ordered, validated and written as canonical JSON.

Only DataFrame functions are used. Calls and results meet in a hash join on
conversation and identifier. A call whose arguments mention `${other}` needs the
result of the call `other`; levels come from joining chains of needs to chains twice
as long, so no conversation is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.tables import stored

REFERENCE = r"\$\{([^}]+)\}"
# The names that JSON schemas give to types, and how Spark names the types of parsed values.
JSON_TYPES = {
    "string": r"^STRING$",
    "integer": r"^(BIGINT|DECIMAL\(\d+,0\))$",
    "number": r"^(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))$",
    "boolean": r"^BOOLEAN$",
    "array": r"^ARRAY<",
    "object": r"^OBJECT<",
    "null": r"^VOID$",
}


def _levels(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """The level of each call: 0 without needs, else one above the highest call it needs; none on or above a cycle.

    `needs` (conv, call_id, needed) holds only needs of calls that exist. The level is
    the length of the longest chain of needs. Chains of 1, 2, 4, ... needs are joined
    from their halves, then each call's length is put together from the longest down.
    """
    keys = ["conv", "call_id"]
    sizes = calls.groupBy("conv").agg(F.count_distinct("call_id").alias("calls"))
    longest = sizes.agg(F.max("calls")).first()[0] or 0
    chains = [stored(needs.select(*keys, F.col("needed").alias("end")), "call-chains")]
    while not chains[-1].isEmpty() and 1 << (len(chains) - 1) < longest:
        more = chains[-1].select("conv", F.col("call_id").alias("end"), F.col("end").alias("far"))
        chains.append(stored(chains[-1].join(more, ["conv", "end"]).select(*keys, F.col("far").alias("end")).distinct(), "call-chains"))
    # A chain with as many needs as there are calls passes some call twice.
    endless = chains.pop().select(*keys).distinct() if 1 << (len(chains) - 1) >= longest else None
    levels = calls.select(*keys, F.col("call_id").alias("end"), F.lit(0).alias("level")).distinct()
    for k in reversed(range(len(chains))):
        more = chains[k].select("conv", F.col("call_id").alias("end"), F.col("end").alias("far"))
        onward = levels.join(more, ["conv", "end"]).select(
            *keys, F.col("far").alias("end"), (F.col("level") + (1 << k)).alias("level")
        )
        onward = stored(onward.distinct(), "call-levels")
        levels = stored(levels.join(onward.select(*keys).distinct(), keys, "left_anti").select(*onward.columns).union(onward), "call-levels")
    levels = levels.select(*keys, "level").distinct()
    return levels if endless is None else levels.join(endless, keys, "left_anti")


def _faults(arguments: Column, schema: Column) -> Column:
    """What is wrong with `arguments` (name to JSON value) under `schema` (name, type, required)."""
    pattern = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    missing = F.transform(
        F.filter(schema, lambda p: p["required"] & ~F.map_contains_key(arguments, p["name"])),
        lambda p: F.concat(F.lit("missing "), p["name"]),
    )
    wrong = F.transform(
        F.filter(
            schema,
            lambda p: F.map_contains_key(arguments, p["name"])
            & ~F.rlike(F.coalesce(F.schema_of_variant(arguments[p["name"]]), F.lit("VOID")), pattern[p["type"]]),
        ),
        lambda p: F.concat(F.lit("not "), p["type"], F.lit(": "), p["name"]),
    )
    unknown = F.transform(
        F.array_except(F.map_keys(arguments), F.transform(schema, lambda p: p["name"])),
        lambda name: F.concat(F.lit("unknown "), name),
    )
    return F.array_sort(F.concat(missing, wrong, unknown))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, and one per result that belongs to no call.

    `calls`: conv, turn, position, call_id, name, arguments (JSON text). `results`:
    conv, turn, call_id, content. `tools`: name, parameters (array of name, type as
    JSON schemas name it, required), one row per tool.

    Returns conv, call_id, name, level, turn, position, status, faults and json.
    Ordered by level, turn and position, the calls of a conversation stand after
    all calls they need. Status is `linked`, `unanswered`, `early` (the result stands
    before the call) or `orphan` (a result without a call). The first result of an
    identifier counts; calls with one identifier share it. Faults list what the
    arguments break of the tool's schema. The JSON has sorted keys and no spaces;
    arguments that are no JSON object are null there and a fault. Rows with a null
    conversation or identifier link with nothing.
    """
    keys = ["conv", "call_id"]
    first = results.where("conv is not null and call_id is not null").groupBy(*keys).agg(
        F.min(F.struct("turn", "content")).alias("result")
    )
    parsed = calls.select(
        *keys, "turn", "position", "name", F.try_parse_json("arguments").alias("value"), "arguments"
    ).withColumn("value", F.when(F.schema_of_variant("value").startswith("OBJECT<"), F.col("value")))
    needs = (
        calls.select(*keys, F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))).alias("needed"))
        .distinct()
        .join(calls.select("conv", F.col("call_id").alias("needed")).distinct(), ["conv", "needed"], "left_semi")
        .select(*keys, "needed")
    )
    linked = (
        parsed.join(first, keys, "left")
        .join(_levels(calls, needs), keys, "left")
        .join(tools.select("name", "parameters"), "name", "left")
    )
    # Arguments by name; an unparsable text counts as none given.
    named = F.coalesce(F.from_json(F.to_json("value"), "map<string,variant>"), F.create_map().cast("map<string,variant>"))
    faults = (
        F.when(F.col("value").isNull(), F.array(F.lit("not a JSON object")))
        .when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .otherwise(_faults(named, F.col("parameters")))
    )
    status = (
        F.when(F.col("result").isNull(), "unanswered").when(F.col("result.turn") < F.col("turn"), "early").otherwise("linked")
    )
    written = F.to_json(
        F.struct(F.col("value").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("result.content").alias("result")),
        {"ignoreNullFields": "false"},
    )
    answered = linked.select(*keys, "name", "level", "turn", "position", status.alias("status"), faults.alias("faults"), written.alias("json"))
    lonely = results.join(calls.select(*keys).distinct(), keys, "left_anti").select(
        *keys,
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("int").alias("level"),
        "turn",
        F.lit(None).cast("int").alias("position"),
        F.lit("orphan").alias("status"),
        F.array().cast("array<string>").alias("faults"),
        F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result")), {"ignoreNullFields": "false"}).alias("json"),
    )
    return answered.unionByName(lonely)
