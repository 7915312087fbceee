"""Broker messages: Kafka-shaped rows (topic, partition, offset, key, value, timestamp).

Works on a batch or a streaming DataFrame with the Kafka source's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.functions.text import table_from_topic
from changelake.specs import SHOP_TABLES

# Topics the lake writer subscribes to.
SHOP_TOPIC_PATTERN = r"^shop\..*"

MESSAGE_ID = ("topic", "partition", "offset")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies are identical, so any copy will do."""
    return messages.dropDuplicates(list(MESSAGE_ID))


def route_topics(messages: DataFrame, pattern: str = SHOP_TOPIC_PATTERN, dedupe: bool = True) -> DataFrame:
    """Messages to land in the lake: topic matches `pattern`, value not null.

    Columns: topic, table_name (text after the topic's last dot), partition,
    offset, value (UTF-8 text, unchanged).
    """
    kept = messages.where(F.col("topic").rlike(pattern) & F.col("value").isNotNull())
    if dedupe:
        kept = distinct_messages(kept)
    return kept.select(
        "topic",
        table_from_topic("topic").alias("table_name"),
        "partition",
        "offset",
        F.col("value").cast("string").alias("value"),
    )


def shop_messages(messages: DataFrame, dedupe: bool = True, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Messages of the shop tables' own topics (`shop.public.<table>`) with a value.

    Columns: table_name, partition, offset, value (text), timestamp. `tables`
    limits the topics (all five by default); the topic filter reaches the scan.
    """
    specs = [s for s in SHOP_TABLES if tables is None or s.name in tables]
    topic_to_table = F.create_map(*[x for s in specs for x in (F.lit(s.topic), F.lit(s.name))])
    kept = messages.where(F.col("topic").isin(*[s.topic for s in specs]) & F.col("value").isNotNull())
    if dedupe:
        kept = distinct_messages(kept)
    return kept.select(
        topic_to_table[F.col("topic")].alias("table_name"),
        "partition",
        "offset",
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )
