"""The physical plans keep the properties large inputs depend on."""

from changelake.plans import marts
from changelake.plans.shop import ShopData


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_state_limits_per_key_before_the_shuffle_and_reads_one_table(spark, data_root):
    plan = _plan(ShopData(spark, f"{data_root}/sf0.001").staged("inventory"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    lines = plan.splitlines()
    partial = next(i for i, l in enumerate(lines) if "WindowGroupLimit" in l and "Partial" in l)
    final = next(i for i, l in enumerate(lines) if "WindowGroupLimit" in l and "Final" in l)
    exchange = next(i for i, l in enumerate(lines) if i > final and "Exchange hashpartitioning" in l)
    assert final < exchange < partial  # printed top-down: final, shuffle, then partial below it
    assert "StartsWith(object_name,raw/inventory/)" in plan.replace(" ", "")
    assert "EqualTo(topic,shop.public.inventory)" in plan.replace(" ", "")
    assert "rangepartitioning" not in plan


def test_scans_read_only_needed_columns(spark, data_root):
    plan = _plan(marts.fct_daily_sales(spark, f"{data_root}/sf0.001"))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "ReadSchema" in line:
            schema = line.split("ReadSchema:")[1]
            assert "size_bytes" not in schema and "uploaded_at" not in schema and "key:" not in schema


def test_marts_aggregate_partially_before_shuffling(spark, data_root):
    plan = _plan(marts.fct_product_sales(spark, f"{data_root}/sf0.001"))
    assert "partial_sum" in plan and "partial_count" in plan
