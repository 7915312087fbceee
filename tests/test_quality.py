import datetime as dt

import pytest
from pyspark.sql import functions as F

from changelake.operators import checks, latency, suite
from changelake.plans.gate import QualityGateFailed, run_quality_gate

LOG = "run_ts timestamp_ntz, table_name string, event_count bigint, avg_latency_seconds double, " \
      "max_latency_seconds double, p95_latency_seconds double"


def test_project_p95_is_the_value_at_floor_095n(spark):
    values = spark.createDataFrame([("t", float(v)) for v in range(1, 21)], "table_name string, latency_seconds double")
    row = latency.latency_stats(values, dt.datetime(2026, 4, 16)).first()
    assert (row.event_count, row.max_latency_seconds, row.p95_latency_seconds) == (20, 20.0, 20.0)


@pytest.mark.parametrize("n", [1, 2, 7, 19, 20, 21, 99, 100, 101, 1234])
def test_exact_p95_matches_sorting_with_ties(spark, n):
    # Values repeat so ties cross the band edges.
    vals = [float((i * 7919) % (n // 3 + 1)) for i in range(n)]
    df = spark.createDataFrame([("t", v) for v in vals], "g string, v double")
    got = latency.exact_p95(df, "g", "v").first()
    expected = sorted(vals)[min(n - 1, int(n * 0.95))]
    assert (got.n, got.p95) == (n, expected)


def test_approx_p95_rank_within_one_percent(spark):
    n = 5000
    vals = [float((i * 104729) % 100003) for i in range(n)]
    df = spark.createDataFrame([("t", v) for v in vals], "table_name string, latency_seconds double")
    got = latency.approx_latency_p95(df).first().p95_latency_seconds
    ranks = [i for i, v in enumerate(sorted(vals)) if v == got]
    assert any(max(0, int(0.94 * n)) <= r <= min(n - 1, int(0.96 * n)) for r in ranks)


def test_latency_sla_edges(spark):
    def judge(rows):
        return latency.latency_sla(spark.createDataFrame(rows, LOG)).first()

    t0, t1 = dt.datetime(2026, 4, 10), dt.datetime(2026, 4, 11)
    assert judge([(t1, "orders", 1, 1.0, 600.0, 1.0)]).status == "PASS"
    failed = judge([(t0, "users", 1, 1.0, 9000.0, 1.0), (t1, "orders", 1, 1.0, 601.0, 1.0),
                    (t1, "users", 1, 1.0, 5.0, 1.0)])
    assert (failed.status, failed.breached_tables, failed.worst_latency_seconds) == ("FAIL", ["orders"], 601.0)
    empty = judge([])
    assert (empty.run_ts, empty.status, empty.breached_tables, empty.worst_latency_seconds) == (None, "PASS", [], None)


def test_order_total_reconciliation_edges(spark):
    orders = spark.createDataFrame(
        [(1, 10.01), (2, 10.02), (3, 5.0), (4, None), (5, 0.1)], "order_id bigint, total_amount double"
    )
    items = spark.createDataFrame(
        [(1, 1, 10.0), (2, 1, 10.0), (4, 1, 3.0), (5, 3, 0.1), (9, 1, 1.0)],
        "order_id bigint, quantity bigint, unit_price double",
    )
    bad = checks.check_order_totals(orders, items).collect()
    assert [(r.order_id, r.order_total, r.items_total) for r in bad] == [(2, 10.02, 10.0), (5, 0.1, 0.3)]


def test_generic_checks_on_planted_faults(spark):
    users = spark.createDataFrame([(1, "Kim@x"), (2, "kim@x"), (3, "a@x"), (4, "a@x"), (5, None), (6, None)],
                                  "user_id bigint, email string")
    assert {(r.value, r.n) for r in checks.check_unique(users, "email").collect()} == {("a@x", 2)}
    orders = spark.createDataFrame([(1, 1, "Paid"), (2, None, "REFUNDED"), (3, 9, None), (4, 2, "PAID")],
                                   "order_id bigint, user_id bigint, status string")
    assert [r.order_id for r in checks.check_not_null(orders, "user_id", "order_id").collect()] == [2]
    bad = {(r.value, r.n) for r in checks.check_accepted_values(orders, "status", ["PAID"]).collect()}
    assert bad == {("Paid", 1), ("REFUNDED", 1)}
    orphans = checks.check_relationship(orders, "order_id", "user_id", users, "user_id", "r").collect()
    assert [(r.child_key, r.missing_value) for r in orphans] == [(3, 9)]


def test_suite_summary_counts_missing_results_as_failure(spark):
    empty = spark.createDataFrame([], "test_name string, failures bigint, status string")
    row = suite.suite_summary(empty).first()
    assert (row.ok, row.failed_tests) == (False, [])
    mixed = spark.createDataFrame([("b", 1, "fail"), ("a", 0, "error"), ("c", 0, "pass")],
                                  "test_name string, failures bigint, status string")
    row = suite.suite_summary(mixed).first()
    assert (row.ok, row.failed_tests) == (False, ["a", "b"])


def test_gate_logs_both_rows_then_raises(spark, scratch):
    log = spark.createDataFrame([(dt.datetime(2026, 4, 11), "orders", 1, 1.0, 601.0, 1.0)], LOG)
    results = spark.createDataFrame([("t", 0, "pass")], "test_name string, failures bigint, status string")
    with pytest.raises(QualityGateFailed) as failure:
        run_quality_gate(log, results, f"{scratch}/checks", dt.datetime(2026, 4, 16, 0, 10))
    stored = spark.read.parquet(f"{scratch}/checks")
    assert {(r.check_name, r.status) for r in stored.collect()} == {("latency_sla", "FAIL"), ("data_tests", "PASS")}
    assert failure.value.rows.count() == 2
    ok_log = spark.createDataFrame([(dt.datetime(2026, 4, 11), "orders", 1, 1.0, 600.0, 1.0)], LOG)
    rows = run_quality_gate(ok_log, results, f"{scratch}/checks2", dt.datetime(2026, 4, 16, 0, 10))
    assert rows.where(F.col("status") == "PASS").count() == 2


def test_source_constraints_catch_planted_faults(spark):
    from changelake.operators.constraints import source_constraints
    from changelake.specs import SHOP_TABLES

    ts = dt.datetime(2026, 4, 20)
    rows = {
        "users": [(1, "a@x", "A", ts, ts), (2, "a@x", None, ts, ts), (3, None, "C", ts, ts)],
        "products": [(1, "s1", "n", "c", 1.0, ts, ts), (2, "s1", "n", "c", 1.0, ts, ts)],
        "inventory": [(1, 5, ts), (9, 5, ts)],
        "orders": [(1, 1, "PAID", 1.0, ts, ts), (2, 7, "PAID", 1.0, ts, ts), (3, None, "PAID", 1.0, ts, ts)],
        "order_items": [(1, 1, 1, 1, 1.0, ts), (2, 5, 8, 1, 1.0, ts)],
    }
    state = {s.name: spark.createDataFrame(rows[s.name], s.schema) for s in SHOP_TABLES}
    got = {r.constraint_name: (r.violations, r.status) for r in source_constraints(state).collect()}
    assert len(got) == 33
    assert got["users_email_not_null"] == (1, "FAIL") and got["users_full_name_not_null"] == (1, "FAIL")
    assert got["users_email_unique"] == (1, "FAIL") and got["products_sku_unique"] == (1, "FAIL")
    assert got["inventory_product_id_fk"] == (1, "FAIL") and got["orders_user_id_fk"] == (1, "FAIL")
    assert got["orders_user_id_not_null"] == (1, "FAIL")
    assert got["order_items_order_id_fk"] == (1, "FAIL") and got["order_items_product_id_fk"] == (1, "FAIL")
    assert got["products_price_not_null"] == (0, "PASS")


def test_exact_p95_when_the_sketch_is_approximate(spark):
    # More values than the sketch's accuracy, so only the band makes the answer exact.
    n = 300_000
    df = spark.range(n).select(
        F.when(F.col("id") % 2 == 0, F.lit("a")).otherwise(F.lit("b")).alias("g"),
        ((F.col("id") * 7919) % 50021).cast("double").alias("v"),
    )
    got = {r.g: (r.n, r.p95) for r in latency.exact_p95(df, "g", "v").collect()}
    for g, parity in (("a", 0), ("b", 1)):
        vals = sorted(float((i * 7919) % 50021) for i in range(parity, n, 2))
        m = len(vals)
        assert got[g] == (m, vals[min(m - 1, int(m * 0.95))])


def test_equal_latencies_are_counted_before_any_sort(spark):
    df = spark.range(100_000).selectExpr("id % 2 as g", "if(id % 2 = 0, 7.5, cast(id % 3 as double)) as v")
    found = latency.exact_p95(df, "g", "v")
    assert {r.g: (r.n, r.p95) for r in found.collect()} == {0: (50_000, 7.5), 1: (50_000, 2.0)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    sorted_rows = plan[plan.index("Window") :]
    assert "HashAggregate(keys=[g" in sorted_rows  # the window reads counts, not values


def test_one_pass_over_a_model_equals_its_two_tests(spark):
    model = spark.createDataFrame([(1,), (1,), (2,), (3,), (3,), (3,), (None,), (None,)], "k int")
    for rows in (model, model.where("k = 2"), model.limit(0)):
        found = {r.test_name: r.failures for r in suite.keyed_results(rows, "m", "k").collect()}
        assert found == {"unique_m_k": checks.check_unique(rows, "k").count(), "not_null_m_k": checks.check_not_null(rows, "k").count()}
