"""changelake: change-data-capture analytics on Spark.

Turns database change events (JSON envelopes with before/after row images) for
a small shop's five keyed tables into typed append-only change logs, the
current state of each table, sales marts, data-quality checks, latency
monitoring and CSV exports. Every step is a Spark DataFrame plan.
"""

from changelake.specs import SHOP_TABLES, TableSpec, spec_for

__all__ = ["SHOP_TABLES", "TableSpec", "spec_for"]
