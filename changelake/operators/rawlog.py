"""Typed, append-only change logs.

A raw change log of table T holds one row per decoded record of T: the row
image's columns (epoch-microsecond fields as UTC timestamps) followed by
``__op``, ``__ts_ms``, ``__seq`` and ``__deleted``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.time import micros_to_ts
from changelake.operators.decode import decoded_records, image_column
from changelake.operators.sequence import with_rising_seq
from changelake.specs import TableSpec


def sequenced_records(objects: DataFrame | None, messages: DataFrame | None, base_seq=0) -> DataFrame:
    """Decoded records of all five tables with `__seq` rising in arrival order from `base_seq`."""
    return with_rising_seq(decoded_records(objects, messages), "__seq", base_seq)


def typed_row(spec: TableSpec, image: str | None = None) -> list:
    """Columns of `spec` taken from a wire-typed image struct column."""
    img = F.col(image or image_column(spec))
    out = []
    for field in spec.schema.fields:
        value = img.getField(field.name)
        if isinstance(field.dataType, T.TimestampNTZType):
            value = micros_to_ts(value)
        out.append(value.cast(field.dataType).alias(field.name))
    return out


def raw_log(records: DataFrame, spec: TableSpec) -> DataFrame:
    """The typed change log of `spec` from sequenced records."""
    return records.where(F.col("table_name") == spec.name).select(
        *typed_row(spec),
        F.col("op").alias("__op"),
        F.col("ts_ms").alias("__ts_ms"),
        F.col("__seq").cast("bigint").alias("__seq"),
        F.col("is_deleted").alias("__deleted"),
    )
