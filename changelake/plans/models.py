"""Building the staging views and marts, then running the data tests, as one job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators import suite
from changelake.plans.concurrent import run_all
from changelake.plans.marts import build_marts
from changelake.plans.quality import write_failures
from changelake.plans.shop import ShopData
from changelake.specs import SHOP_TABLES
from changelake.workspace import new_work_dir


class DataTestsFailed(RuntimeError):
    """Raised by a strict model build when some data test failed."""


@dataclass
class ModelBuild:
    """Outcome of one build: models, test results and where the tables went."""

    models: DataFrame  # model_name, materialized, row_count
    test_results: DataFrame  # test_name, failures, status
    marts: dict[str, DataFrame]  # marts read back from their written tables
    ok: bool
    folder: str


def build_models(data: ShopData, folder: str, strict: bool = False) -> ModelBuild:
    """Register the staging views, write the marts as new tables under `folder`, run the 21 tests.

    Failing tests do not stop the others; every test's failing rows are stored
    under `folder/failures/<test>`. With `strict`, a failed test raises
    `DataTestsFailed` after everything is written.
    """
    spark = data.spark
    data.prepare("staged")
    staged = {f"stg_{s.name}": data.staged(s.name) for s in SHOP_TABLES}
    for name, df in staged.items():
        df.createOrReplaceTempView(name)
    built = build_marts(data)
    run_all({name: (lambda name=name: built[name].write.parquet(f"{folder}/marts/{name}")) for name in built})
    marts = {name: spark.read.parquet(f"{folder}/marts/{name}") for name in built}
    models = {**staged, **marts}
    tests = suite.data_tests(models)
    stored = write_failures(tests, f"{folder}/failures")
    results = stored.select(
        "test_name",
        F.col("failing_rows").alias("failures"),
        F.when(F.col("failing_rows") == 0, "pass").otherwise("fail").alias("status"),
    )
    counts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(name).alias("model_name"),
            F.lit("view" if name.startswith("stg_") else "table").alias("materialized"),
            "row_count",
        )
        for name, df in models.items()
    ]
    summary = counts[0]
    for c in counts[1:]:
        summary = summary.unionByName(c)
    ok = results.where(F.col("status") != "pass").isEmpty()
    build = ModelBuild(summary, results, marts, ok, folder)
    if strict and not ok:
        raise DataTestsFailed("data tests failed; failing rows are stored under " + f"{folder}/failures")
    return build


def materialize_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the five staging views and three mart tables, then run the data tests."""
    data = ShopData(spark, base_dir, materialize=True)
    return build_models(data, new_work_dir(spark, "models")).models
