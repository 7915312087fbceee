from changelake.operators.rawlog import raw_log, sequenced_records
from changelake.operators.state import live, newest_per_key, staged
from changelake.specs import ORDERS
from tests.helpers import envelope, objects, order


def _state(spark, lines):
    lake = objects(spark, {"raw/orders/dt=2026-04-12/000010_000000.jsonl": lines})
    raw = raw_log(sequenced_records(lake, None), ORDERS)
    return (
        {r.order_id: r for r in staged(raw, ORDERS).collect()},
        {r.order_id: r for r in live(raw, ORDERS).collect()},
    )


def test_same_millisecond_update_wins_by_arrival(spark):
    stg, _ = _state(spark, [
        envelope(order(48, total=0.0), op="c", ts_ms=1782979007761),
        envelope(order(48, total=33962.3), before=order(48), op="u", ts_ms=1782979007761),
    ])
    assert stg[48].total_amount == 33962.3


def test_late_older_change_does_not_win(spark):
    stg, lv = _state(spark, [
        envelope(order(1, status="PAID"), op="u", ts_ms=200),
        envelope(order(1, status="CREATED"), op="c", ts_ms=100),
    ])
    assert stg[1].status == "PAID" and lv[1].status == "PAID"


def test_delete_ignored_in_staging_and_applied_in_live(spark):
    stg, lv = _state(spark, [
        envelope(order(2, status="CREATED"), op="c", ts_ms=100),
        envelope(None, before=order(2, status="CREATED"), op="d", ts_ms=200),
        envelope(order(3), op="c", ts_ms=100),
        envelope(None, before=order(3), op="d", ts_ms=200),
        envelope(order(3, status="PAID"), op="u", ts_ms=300),
        envelope(order(4), op="c", ts_ms=300),
        envelope(None, before=order(4), op="d", ts_ms=400),
        envelope(order(4, status="PAID"), op="u", ts_ms=350),
    ])
    assert stg[2].status == "CREATED" and 2 not in lv
    assert lv[3].status == "PAID"
    assert 4 not in lv and stg[4].status == "PAID"


def test_null_change_time_ranks_lowest_and_repeats_change_nothing(spark):
    line = envelope(order(5, status="SHIPPED"), op="u", ts_ms=10)
    stg, _ = _state(spark, [line, envelope(order(5, status="PAID"), op="u", drop_ts=True), line])
    assert stg[5].status == "SHIPPED"


def test_changes_are_spread_before_they_are_sorted(spark, capsys):
    """One large input file must not become one large sort."""
    log = spark.range(100).selectExpr("id % 3 as k", "id as __ts_ms", "id as __seq")
    newest = newest_per_key(log, "k")
    newest.explain()
    plan = capsys.readouterr().out  # the first steps come last
    assert plan.rindex("Exchange") > plan.rindex("Sort [")
    assert sorted(r["__seq"] for r in newest.collect()) == [97, 98, 99]
