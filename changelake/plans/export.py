"""CSV export of the marts for a spreadsheet-fed dashboard, and reading an export back.

Each mart becomes one UTF-8 CSV file with a header: fields with commas, quotes
or line breaks are quoted with doubled quotes, null is an empty field,
booleans are True/False and timestamps are ``YYYY-MM-DD HH:MM:SS`` with
``.ffffff`` only when the fraction is not zero. A single file needs a single
writer, so each mart is written by one task; marts are aggregates sized for a
dashboard. The part file is then renamed into place; no data passes through
the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.commits import hadoop_path
from changelake.functions.time import ts_to_micros
from changelake.plans.concurrent import run_all
from changelake.plans.marts import build_marts, user_summary
from changelake.plans.shop import ShopData
from changelake.workspace import new_work_dir

MART_SCHEMAS = {
    "fct_daily_sales": "order_date timestamp_ntz, order_count bigint, revenue double, avg_order_value double",
    "fct_product_sales": "product_id bigint, sku string, product_name string, category string, "
    "order_count bigint, units_sold bigint, revenue double, current_stock bigint",
    "mart_user_purchase_summary": "user_id bigint, full_name string, email string, total_orders bigint, "
    "lifetime_value double, first_order_at timestamp_ntz, last_order_at timestamp_ntz, is_repeat_customer boolean",
}
_CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "",
                "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_text(df: DataFrame) -> DataFrame:
    """Every column rendered as the CSV text the dashboard expects."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            # The cast keeps the wall clock in every session time zone, but drops closing zeros.
            text = c.cast("string")
            c = F.when(F.pmod(ts_to_micros(c), F.lit(1_000_000)) == 0, text).otherwise(F.rpad(text, 26, "0"))
        elif isinstance(f.dataType, T.DoubleType):
            # Money with two decimals: plain decimal text, never scientific notation.
            c = c.cast("decimal(38,2)").cast("string")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _replace(spark: SparkSession, source, target) -> None:
    """Rename the file `source` to `target`, taking the place of an earlier export in one step."""
    jvm = spark.sparkContext._jvm
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    options[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), conf)
    files.rename(source, target, options)


def write_single_csv(df: DataFrame, target: str, scratch: str) -> None:
    """Write `df` as exactly one CSV file at `target` (via a part file in the new folder `scratch`)."""
    spark = df.sparkSession
    # Repartitioned, not coalesced: the mart's joins and aggregates keep their own tasks, and the writer holds no more than rows in passing.
    csv_text(df).repartition(1).write.options(**_CSV_OPTIONS).csv(scratch)
    fs, folder = hadoop_path(spark, scratch)
    parts = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {scratch}, found {len(parts)}")
    _, dest = hadoop_path(spark, target)
    fs.mkdirs(dest.getParent())
    _replace(spark, parts[0], fs.makeQualified(dest))
    fs.delete(folder, True)  # the scratch folder made above, in this run


def read_mart_csv(spark: SparkSession, path: str, mart: str) -> DataFrame:
    """Read an exported mart with its fixed schema (never inferred)."""
    return (
        spark.read.schema(MART_SCHEMAS[mart])
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def export_marts(marts: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each mart to `<folder>/<mart>.csv` (side by side); returns file_name, row_count, header."""
    spark = next(iter(marts.values())).sparkSession

    def export(name: str):
        def run() -> tuple[str, str, str]:
            columns = spark.createDataFrame([], MART_SCHEMAS[name]).columns
            target = f"{folder}/{name}.csv"
            write_single_csv(marts[name].select(*columns), target, f"{folder}/_scratch-{name}-{uuid.uuid4().hex[:8]}")
            return f"{name}.csv", target, ",".join(columns)

        return run

    written = run_all({name: export(name) for name in marts})
    parts = [
        read_mart_csv(spark, target, name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(file_name).alias("file_name"), "row_count", F.lit(header).alias("header"))
        for name, (file_name, target, header) in written.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the three marts as CSV files into a new export folder."""
    data = ShopData(spark, base_dir, materialize=True)
    data.prepare("staged")
    return export_marts(build_marts(data), new_work_dir(spark, "export"))


def mart_csv_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exported customer mart read back with its fixed schema."""
    mart = user_summary(ShopData(spark, base_dir))
    folder = new_work_dir(spark, "export")
    export_marts({"mart_user_purchase_summary": mart}, folder)
    return read_mart_csv(spark, f"{folder}/mart_user_purchase_summary.csv", "mart_user_purchase_summary")
