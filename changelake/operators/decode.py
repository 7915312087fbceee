"""Decoding change envelopes.

A *candidate* is a non-blank trimmed lake line of a shop table, or a shop-topic
broker message with a value (one per topic, partition, offset). A candidate is a
*record* when it is a JSON object whose ``after`` or ``before`` is an object;
otherwise it is quarantined with a reason.

Each candidate is parsed once, with its own table's typed envelope schema: one
``from_json`` per table under a ``CASE`` on the table name, so only one parser
runs per row and the whole step stays inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.text import strip_ws
from changelake.sources.broker import shop_messages
from changelake.sources.lake import object_lines
from changelake.specs import SHOP_TABLES, TABLE_NAMES, TableSpec, spec_for

LAKE, BROKER = "lake", "broker"
_CORRUPT = "_corrupt_record"

POSITION_COLUMNS = ["table_name", "origin", "object_name", "line_no", "partition", "offset"]


def envelope_schema(spec: TableSpec) -> T.StructType:
    image = spec.wire_schema
    return T.StructType(
        [
            T.StructField("before", image),
            T.StructField("after", image),
            T.StructField("op", T.StringType()),
            T.StructField("ts_ms", T.LongType()),
            T.StructField(_CORRUPT, T.StringType()),
        ]
    )


def image_column(spec: TableSpec) -> str:
    """Name of the column holding a table's decoded row image (wire types)."""
    return f"image_{spec.name}"


def lake_candidates(objects: DataFrame, tables: tuple[str, ...] = TABLE_NAMES) -> DataFrame:
    """Non-blank trimmed lines of the objects of `tables` (the prefix filter reaches the Parquet scan)."""
    wanted = reduce(lambda a, b: a | b, [F.col("object_name").startswith(f"raw/{t}/") for t in tables])
    lines = object_lines(objects.where(wanted))
    lines = lines.withColumn("text", strip_ws("raw_line")).where(F.length("text") > 0)
    return lines.select(
        "table_name",
        F.lit(LAKE).alias("origin"),
        "object_name",
        "line_no",
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        "text",
    )


def broker_candidates(messages: DataFrame, dedupe: bool = True, tables: tuple[str, ...] = TABLE_NAMES,
                      keep_arrival: bool = False) -> DataFrame:
    """Trimmed non-blank values of the tables' own topics; `dedupe` keeps one row per message id.

    `keep_arrival` adds the broker's arrival `timestamp` (it then passes through parsing).
    """
    kept = shop_messages(messages, dedupe=dedupe, tables=tables).withColumn("text", strip_ws("value"))
    kept = kept.where(F.length("text") > 0)
    return kept.select(
        "table_name",
        F.lit(BROKER).alias("origin"),
        F.lit(None).cast("string").alias("object_name"),
        F.lit(None).cast("bigint").alias("line_no"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        "text",
        *(["timestamp"] if keep_arrival else []),
    )


def change_candidates(objects: DataFrame | None, messages: DataFrame | None,
                      tables: tuple[str, ...] = TABLE_NAMES, dedupe: bool = True) -> DataFrame:
    """Candidates of `tables` from lake objects and/or broker messages, in the common layout."""
    parts = []
    if objects is not None:
        parts.append(lake_candidates(objects, tables))
    if messages is not None:
        parts.append(broker_candidates(messages, dedupe=dedupe, tables=tables))
    if not parts:
        raise ValueError("need lake objects or broker messages")
    return reduce(DataFrame.unionByName, parts)


def arrival_key() -> Column:
    """Arrival order inside one table as one sortable value: lake before broker, then
    object name and line, or partition and offset."""
    return F.struct(
        F.when(F.col("origin") == LAKE, 0).otherwise(1).alias("origin_rank"),
        F.col("object_name"),
        F.col("line_no"),
        F.col("partition"),
        F.col("offset"),
    )


def parse_candidates(candidates: DataFrame, specs: tuple[TableSpec, ...] = SHOP_TABLES,
                     both_images: bool = False) -> DataFrame:
    """Parse every candidate; adds op, ts_ms, is_record, reason, row_key and one image column per table.

    `both_images` also adds `before_<table>` and `after_<table>`, the old and the new row as sent.
    """

    def _per_table(expr_for) -> list[Column]:
        return [expr_for(spec) for spec in specs]

    envs = {
        spec.name: F.when(
            F.col("table_name") == spec.name,
            F.from_json("text", envelope_schema(spec), {"columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}),
        )
        for spec in specs
    }
    # The parsed envelopes go through a one-row generator: filters on the result
    # then stay above it instead of being pushed down with a copy of each parse.
    parsed = candidates.select(
        *candidates.columns, F.inline(F.array(F.struct(*[envs[n].alias(f"_env_{n}") for n in envs])))
    )

    def env(spec: TableSpec, field: str) -> Column:
        return F.col(f"_env_{spec.name}").getField(field)

    images = {
        spec.name: F.coalesce(env(spec, "after"), env(spec, "before")).alias(image_column(spec))
        for spec in specs
    }
    corrupt = F.coalesce(*_per_table(lambda s: env(s, _CORRUPT)))
    # As an element of an array, text after the object or a second object shows. Text with a bracket may close
    # the array itself; then one more element behind it is missing. What the typed parser rejects may
    # still be an object with a field of another type, but strict JSON.
    elements = lambda end: F.json_array_length(F.concat(F.lit("["), "text", F.lit(end)))
    alone = F.coalesce((elements("]") == 1) & (~F.contains("text", F.lit("]")) | (elements(",0]") == 2)), F.lit(False))
    is_object = alone & F.when(corrupt.isNull(), F.lit(True)).otherwise(
        F.json_object_keys("text").isNotNull() & F.try_parse_json("text").isNotNull()
    )
    has_image = reduce(lambda a, b: a | b, _per_table(lambda s: F.coalesce(env(s, "after"), env(s, "before")).isNotNull()))
    op = F.coalesce(*_per_table(lambda s: env(s, "op")))
    return parsed.select(
        *candidates.columns,
        op.alias("op"),
        F.coalesce(*_per_table(lambda s: env(s, "ts_ms"))).alias("ts_ms"),
        F.coalesce(op == "d", F.lit(False)).alias("is_deleted"),
        (is_object & has_image).alias("is_record"),
        F.when(~is_object, F.lit("not_json")).when(~has_image, F.lit("no_image")).alias("reason"),
        F.coalesce(
            *_per_table(lambda s: F.coalesce(env(s, "after"), env(s, "before")).getField(s.key))
        ).alias("row_key"),
        *images.values(),
        *[env(s, side).alias(f"{side}_{s.name}") for s in specs for side in ("before", "after") if both_images],
    )


def decoded_records(objects: DataFrame | None, messages: DataFrame | None,
                    tables: tuple[str, ...] = TABLE_NAMES, dedupe: bool = True,
                    both_images: bool = False) -> DataFrame:
    """Records (parsed candidates that carry a row image) of `tables` with their images."""
    candidates = change_candidates(objects, messages, tables, dedupe)
    return parse_candidates(candidates, tuple(spec_for(t) for t in tables), both_images).where("is_record")


def cdc_decode(objects: DataFrame | None, messages: DataFrame | None) -> DataFrame:
    """One decoded change record per loadable candidate.

    Columns: table_name, origin, object_name, line_no, partition, offset, op,
    ts_ms, is_deleted, row_key.
    """
    return decoded_records(objects, messages).select(
        *POSITION_COLUMNS, "op", "ts_ms", "is_deleted", "row_key"
    )


def bad_change_lines(objects: DataFrame | None, messages: DataFrame | None) -> DataFrame:
    """Candidates that cannot be loaded, with reason 'not_json' or 'no_image' and the trimmed text."""
    parsed = parse_candidates(change_candidates(objects, messages))
    return parsed.where(~F.col("is_record")).select(*POSITION_COLUMNS, "reason", F.col("text").alias("raw_text"))
