"""Data-test jobs over the staged tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from changelake.operators import checks, constraints, suite
from changelake.plans.concurrent import run_all
from changelake.plans.marts import build_marts
from changelake.plans.shop import ShopData
from changelake.specs import ORDER_STATUSES, SHOP_TABLES
from changelake.workspace import new_work_dir


def models(data: ShopData) -> dict[str, DataFrame]:
    """Staging models and marts by model name."""
    out = {f"stg_{name}": df for name, df in data.all_staged().items()}
    out.update(build_marts(data))
    return out


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged user e-mails used by more than one row."""
    return checks.check_unique(ShopData(spark, base_dir).staged("users"), "email")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged orders without a user."""
    return checks.check_not_null(ShopData(spark, base_dir).staged("orders"), "user_id", "order_id")


def check_accepted_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged order statuses outside the five lifecycle states."""
    return checks.check_accepted_values(ShopData(spark, base_dir).staged("orders"), "status", ORDER_STATUSES)


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orphaned references: orders to users, order lines to orders and to products."""
    return checks.check_relationships(ShopData(spark, base_dir).all_staged())


def check_order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged orders whose total differs from their lines by more than 0.01."""
    data = ShopData(spark, base_dir)
    return checks.check_order_totals(data.staged("orders"), data.staged("order_items"))


def data_test_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 21 data tests' failure counts and statuses."""
    data = ShopData(spark, base_dir, materialize=True)
    data.prepare("staged")
    return suite.suite_results(models(data))


def check_suite_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One verdict over this run's data tests."""
    return suite.suite_summary(data_test_results(spark, base_dir))


def check_source_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Not-null, unique and foreign-key constraints on the live tables."""
    data = ShopData(spark, base_dir, materialize=True)
    data.prepare("live")
    return constraints.source_constraints({s.name: data.live(s.name) for s in SHOP_TABLES})


def write_failures(tests: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each test's violations to `<folder>/<test_name>`; returns test_name, failing_rows, location.

    Row counts are observed while writing, so nothing is read back.
    """
    spark = next(iter(tests.values())).sparkSession

    def store(name: str, violations: DataFrame):
        def run() -> int:
            seen = Observation(f"failures_{name}")
            violations.observe(seen, F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/{name}")
            return int(seen.get["n"])

        return run

    counts = run_all({name: store(name, df) for name, df in tests.items()})
    return spark.createDataFrame(
        [(name, counts[name], f"{folder}/{name}") for name in tests],
        "test_name string, failing_rows bigint, location string",
    )


def store_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Persist each data test's failing rows as its own table; returns test_name, failing_rows, location."""
    data = ShopData(spark, base_dir, materialize=True)
    return write_failures(suite.data_tests(models(data)), new_work_dir(spark, "test-failures"))
