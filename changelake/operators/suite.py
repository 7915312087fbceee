"""The project's data-test suite: which tests run on which models, and their summary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.operators import checks
from changelake.specs import ORDER_STATUSES

# (model, column) pairs that must be unique and not null.
KEYED_MODELS = (
    ("stg_users", "user_id"),
    ("stg_products", "product_id"),
    ("stg_inventory", "product_id"),
    ("stg_orders", "order_id"),
    ("stg_order_items", "order_item_id"),
    ("fct_daily_sales", "order_date"),
    ("fct_product_sales", "product_id"),
    ("mart_user_purchase_summary", "user_id"),
)
FAILING = ("fail", "error")


def data_tests(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The 21 data tests as violation DataFrames, by test name.

    `models` maps model names (stg_users ... mart_user_purchase_summary) to DataFrames.
    """
    tests: dict[str, DataFrame] = {}
    for model, column in KEYED_MODELS:
        tests[f"unique_{model}_{column}"] = checks.check_unique(models[model], column)
        tests[f"not_null_{model}_{column}"] = checks.check_not_null(models[model], column)
    tests["accepted_values_stg_orders_status"] = checks.check_accepted_values(
        models["stg_orders"], "status", ORDER_STATUSES
    )
    stg = {name.removeprefix("stg_"): df for name, df in models.items() if name.startswith("stg_")}
    rel = checks.shop_relationships(stg)
    tests["relationships_stg_orders_user_id"] = rel["orders.user_id->users"]
    tests["relationships_stg_order_items_order_id"] = rel["order_items.order_id->orders"]
    tests["relationships_stg_order_items_product_id"] = rel["order_items.product_id->products"]
    tests["assert_order_total_matches_items"] = checks.check_order_totals(
        models["stg_orders"], models["stg_order_items"]
    )
    return tests


def test_results(tests: dict[str, DataFrame]) -> DataFrame:
    """One row per test: test_name, failures (violation rows), status 'pass' or 'fail'."""
    counts = [
        violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
            F.lit(name).alias("test_name"), "failures"
        )
        for name, violations in tests.items()
    ]
    results = reduce(DataFrame.unionByName, counts)
    return results.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


def keyed_results(model: DataFrame, name: str, column: str) -> DataFrame:
    """Results of a model's unique and not-null tests from one pass: its rows are counted by value."""
    counts = model.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("value").isNull()
    both = counts.agg(
        F.count_if(~missing & (F.col("n") > 1)).alias("unique"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0).cast("bigint")).alias("not_null"),
    )
    rows = [F.struct(F.lit(f"{test}_{name}_{column}").alias("test_name"), F.col(test).alias("failures")) for test in ("unique", "not_null")]
    return both.select(F.inline(F.array(*rows)))


def suite_results(models: dict[str, DataFrame]) -> DataFrame:
    """`test_results` of all data tests, reading every keyed model once for both of its tests."""
    keyed = {f"{test}_{name}_{column}" for name, column in KEYED_MODELS for test in ("unique", "not_null")}
    others = test_results({name: violations for name, violations in data_tests(models).items() if name not in keyed})
    passes = [keyed_results(models[name], name, column) for name, column in KEYED_MODELS]
    counted = reduce(DataFrame.unionByName, passes)
    return counted.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail")).unionByName(others)


def suite_summary(results: DataFrame) -> DataFrame:
    """One verdict row: ok, failed_tests (sorted), detail. No results at all is not ok.

    The suite has one row per test, so collecting failed names is bounded by the test count.
    """
    failed = F.col("status").isin(*FAILING)
    summary = results.agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.when(failed, F.col("test_name")))).alias("failed_tests"),
    )
    ok = (F.col("_n") > 0) & (F.size("failed_tests") == 0)
    detail = (
        F.when(F.col("_n") == 0, F.lit("no test results"))
        .when(ok, F.format_string("all %d tests passed", F.col("_n")))
        .otherwise(F.concat(F.lit("failed tests: "), F.array_join("failed_tests", ", ")))
    )
    return summary.select(ok.alias("ok"), "failed_tests", detail.alias("detail"))
