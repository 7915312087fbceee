"""Property tests on random change logs: state equals a plain-Python replay, whatever the batching."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changelake.operators.state import live, staged
from changelake.specs import ORDERS

# Random logs: few keys (so keys repeat), few change times (so ties happen), null times, deletes.
change = st.tuples(
    st.integers(min_value=1, max_value=4),  # order_id
    st.sampled_from(["c", "u", "d", None]),  # op
    st.one_of(st.none(), st.integers(min_value=1, max_value=4)),  # ts_ms
    st.sampled_from(["CREATED", "PAID", "SHIPPED", "Paid"]),  # status
)
logs = st.lists(change, min_size=1, max_size=25)

RAW = ("order_id bigint, user_id bigint, status string, total_amount double, created_at timestamp_ntz, "
       "updated_at timestamp_ntz, __op string, __ts_ms bigint, __seq bigint, __deleted boolean")
TS = dt.datetime(2026, 4, 20)


def replay(log, honor_deletes):
    """Newest change per key by (ts, arrival); null ts lowest."""
    best = {}
    for seq, (key, op, ts, status) in enumerate(log):
        if not honor_deletes and op == "d":
            continue
        rank = (ts is not None, ts or 0, seq)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, op, status)
    return sorted((k, s) for k, (_, op, s) in best.items() if not (honor_deletes and op == "d"))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=logs)
def test_state_matches_replay(spark, log):
    rows = [(k, 1, s, 1.0, TS, TS, op, ts, seq, op == "d") for seq, (k, op, ts, s) in enumerate(log)]
    raw = spark.createDataFrame(rows, RAW)
    assert sorted((r.order_id, r.status) for r in staged(raw, ORDERS).collect()) == replay(log, False)
    assert sorted((r.order_id, r.status) for r in live(raw, ORDERS).collect()) == replay(log, True)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=logs, cuts=st.lists(st.integers(min_value=1, max_value=24), max_size=3))
def test_stream_state_is_independent_of_batching(spark, tmp_path_factory, log, cuts):
    from changelake.streaming import latest_state
    from changelake.streaming.sources import stream_table
    from tests.helpers import envelope, messages, order

    # Offsets rise with the log position inside one partition, as the broker assigns them.
    items = [("shop.public.orders", 0, i, envelope(order(k, status=s) if op != "d" else None,
                                                   before=order(k, status=s) if op == "d" else None,
                                                   op=op, ts_ms=ts, drop_ts=ts is None))
             for i, (k, op, ts, s) in enumerate(log)]
    folder = tmp_path_factory.mktemp("broker")
    bounds = sorted({c for c in cuts if c < len(items)} | {0, len(items)})
    for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
        messages(spark, items[a:b]).coalesce(1).write.parquet(f"{folder}/part={n:03d}")
    out = tmp_path_factory.mktemp("state")
    q = latest_state.start_latest_state(stream_table(spark, str(folder), max_files_per_trigger=1), ORDERS,
                                        f"{out}/state", f"{out}/ckpt", trigger={"availableNow": True})
    q.awaitTermination()
    got = sorted((r.order_id, r.status) for r in latest_state.current_state(spark, f"{out}/state", ORDERS).collect())
    assert got == replay(log, True)
