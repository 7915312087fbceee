"""Epoch conversions that do not depend on the session time zone.

Source timestamps travel as epoch microseconds and change times as epoch
milliseconds, both UTC. Warehouse timestamps are zone-less (TIMESTAMP_NTZ)
holding UTC wall time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def micros_to_ts(col: Column | str) -> Column:
    """Epoch microseconds -> UTC TIMESTAMP_NTZ; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MICROSECOND", c, _epoch())


def ts_to_micros(col: Column | str) -> Column:
    """UTC TIMESTAMP_NTZ -> epoch microseconds."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_diff("MICROSECOND", _epoch(), c)


def ts_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal (UTC wall time); built from text so no time zone applies."""
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_millis(value: dt.datetime) -> int:
    """Epoch milliseconds of a naive-UTC or aware datetime."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp() * 1000)
