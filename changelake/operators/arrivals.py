"""How changes arrive: redelivered broker copies and changes that arrive late.

Both are plain aggregations over the broker's messages (partial aggregation
on the map side), so they scale with the message table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.time import micros_to_ts
from changelake.operators.decode import BROKER, LAKE, broker_candidates, lake_candidates, parse_candidates
from changelake.sources.broker import MESSAGE_ID
from changelake.specs import TABLE_NAMES


def redelivery_stats(messages: DataFrame) -> DataFrame:
    """Per topic and partition: messages received, distinct message ids and redelivered copies."""
    per_id = messages.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("_copies"))
    return per_id.groupBy("topic", "partition").agg(
        F.sum("_copies").alias("messages"),
        F.count(F.lit(1)).alias("distinct_messages"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("redelivered"),
    )


def late_changes(messages: DataFrame, limit_seconds: float = 600.0) -> DataFrame:
    """Per table and UTC day of arrival: broker changes with a change time, how many arrived more than
    `limit_seconds` after it, and the largest delay in seconds."""
    records = parse_candidates(broker_candidates(messages, keep_arrival=True))
    joined = records.where(F.col("is_record") & F.col("ts_ms").isNotNull()).select(
        "table_name", "ts_ms", F.unix_micros("timestamp").alias("_arrived_us")
    )
    delay = (F.col("_arrived_us") - F.col("ts_ms") * 1000) / F.lit(1_000_000.0)
    day = F.date_from_unix_date(F.floor(F.col("_arrived_us") / F.lit(86_400_000_000)).cast("int"))
    return joined.groupBy("table_name", day.alias("arrival_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("changes"),
        F.count_if(delay > F.lit(limit_seconds)).cast("bigint").alias("late_changes"),
        F.max(delay).cast("double").alias("max_delay_seconds"),
    )


def lake_broker_overlap(objects: DataFrame, messages: DataFrame) -> DataFrame:
    """Per shop table: changes that arrived both in lake files and from the broker, and when.

    Texts are compared by their SHA-256 digest, so no text is shuffled. Tables without overlap have
    zero counts.
    """
    candidates = lake_candidates(objects).withColumn("timestamp", F.lit(None).cast("timestamp")).unionByName(
        broker_candidates(messages, dedupe=False, keep_arrival=True)
    )
    # Redelivered copies are identical, so the narrow rows drop them.
    arrived = parse_candidates(candidates).where("is_record").select(
        "table_name", "origin", "object_name", "line_no", "partition", "offset",
        F.sha2("text", 256).alias("_digest"), F.unix_micros("timestamp").alias("_arrived_us"),
    ).distinct()
    both = arrived.groupBy("table_name", "_digest").agg(
        F.count_if(F.col("origin") == LAKE).alias("_lake"), F.count_if(F.col("origin") == BROKER).alias("_broker"),
        F.min("_arrived_us").alias("_first"), F.max("_arrived_us").alias("_last"),
    ).where((F.col("_lake") > 0) & (F.col("_broker") > 0))
    per_table = both.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("changes"), F.sum("_lake").alias("lake_records"), F.sum("_broker").alias("broker_records"),
        micros_to_ts(F.min("_first")).alias("first_arrival"), micros_to_ts(F.max("_last")).alias("last_arrival"),
    )
    tables = objects.sparkSession.createDataFrame([(t,) for t in TABLE_NAMES], "table_name string")
    return tables.join(per_table, "table_name", "left").fillna(0, ["changes", "lake_records", "broker_records"])
