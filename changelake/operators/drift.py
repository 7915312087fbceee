"""Which fields the source really sends, against the columns that the change logs have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.specs import SHOP_TABLES


def schema_drift(records: DataFrame) -> DataFrame:
    """Per table and row field: how often it is sent, missing or null, with which JSON types, since when.

    `records` are decoded records with their `text`. Columns of a change log that no record carries
    are listed with zero counts.
    """
    envelope = F.try_parse_json("text")
    after, before = (F.variant_get(envelope, f"$.{side}", "variant") for side in ("after", "before"))
    sent = records.select("table_name", "ts_ms", F.when(F.is_variant_null(after), before).otherwise(F.coalesce(after, before)).alias("_image"))
    kind = F.schema_of_variant(F.col("_value"))
    json_type = (
        F.when(kind == "VOID", None).when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number")
    )
    image_fields = records.sparkSession.tvf.variant_explode(F.col("_image").outer()).select(
        F.col("key").alias("field_name"), F.col("value").alias("_value")
    )
    found = (
        sent.lateralJoin(image_fields).select("table_name", "field_name", "ts_ms", json_type.alias("_type"))
        .groupBy("table_name", "field_name")
        .agg(F.count(F.lit(1)).alias("record_count"), F.count_if(F.col("_type").isNull()).alias("null_count"),
             F.array_sort(F.collect_set("_type")).alias("json_types"),
             F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"))
    )
    totals = records.groupBy("table_name").agg(F.count(F.lit(1)).alias("_records"))
    columns = records.sparkSession.createDataFrame(
        [(s.name, c, True) for s in SHOP_TABLES for c in s.columns], "table_name string, field_name string, in_schema boolean"
    )
    count = F.coalesce("record_count", F.lit(0))
    return found.join(columns, ["table_name", "field_name"], "full").join(totals, "table_name", "left").select(
        "table_name", "field_name",
        F.coalesce("in_schema", F.lit(False)).alias("in_schema"),
        count.alias("record_count"),
        (F.coalesce("_records", F.lit(0)) - count).alias("missing_count"),
        F.coalesce("null_count", F.lit(0)).alias("null_count"),
        F.coalesce("json_types", F.array().cast("array<string>")).alias("json_types"),
        "first_ts_ms", "last_ts_ms",
    )
