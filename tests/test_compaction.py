"""Merging lake files: no line lost, loaded and pending kept apart, one version in use at any time."""

import datetime as dt

import pytest

from changelake.plans.compaction import compact_lake
from changelake.plans.ingest import ingest_new_files
from changelake.plans.warehouse import Warehouse
from changelake.sources.lake import lake_scan
from tests.helpers import envelope, objects, order

NOW = dt.datetime(2026, 4, 16)


def _line(i):
    return envelope(order(i), ts_ms=i)


@pytest.fixture()
def lake(spark):
    """Small files of two days and tables; some blank or broken (made up), one of another prefix."""
    day = "raw/orders/dt=2026-04-1"
    return objects(spark, {
        f"{day}0/000001_000000.jsonl": [_line(1), "", " " + _line(2)],
        f"{day}0/000002_000000.jsonl": [_line(1), "{broken"],
        f"{day}0/000003_000000.jsonl": [_line(3)],
        f"{day}0/000004_000000.jsonl": ["", " "],
        f"{day}1/000001_000000.jsonl": [_line(4)],
        f"{day}1/000002_000000.jsonl": ["", ""],
        "raw/users/dt=2026-04-10/000001_000000.jsonl": [""],
        "raw/audit_log/dt=2026-04-10/000001_000000.jsonl": ["{}"],
    })


def _loaded(spark, scratch, lake, names):
    wh = Warehouse(spark, scratch)
    wh.seed_ledger(lake.where(lake.object_name.isin(names)).selectExpr("object_name", "uploaded_at as loaded_at"))
    return wh


def _lines(df):
    return [(r["table_name"], str(r["dt"]), r["line"]) for r in lake_scan(df).orderBy("object_name", "line_no").collect()]


def test_lines_stay_and_pending_lines_stay_pending(spark, scratch, lake):
    first_two = [f"raw/orders/dt=2026-04-10/00000{i}_000000.jsonl" for i in (1, 2)]
    wh = _loaded(spark, scratch, lake, first_two)
    found = {(r["table_name"], str(r["dt"]), r["loaded"]): tuple(r)[3:] for r in compact_lake(wh, lake, NOW).collect()}
    size = len(_line(1))
    assert found == {
        ("orders", "2026-04-10", True): (2, 4, 3 * size + len("{broken")),
        ("orders", "2026-04-10", False): (2, 1, size),
        ("orders", "2026-04-11", False): (2, 1, size),
    }
    merged = wh.lake(lake)
    assert _lines(merged) == _lines(lake)
    assert merged.count() == 4 and merged.where("object_name like 'raw/audit_log/%'").count() == 1
    # Merging again, also into parts of one source each, changes no line.
    compact_lake(wh, lake, NOW, max_file_bytes=1)
    assert _lines(wh.lake(lake)) == _lines(lake)
    loads = ingest_new_files(wh, lake, NOW).collect()
    assert [(r["table_name"], r["files_loaded"], r["events_loaded"], r["lines_rejected"]) for r in loads] == [("orders", 2, 2, 0)]
    assert ingest_new_files(wh, lake, NOW).count() == 0


@pytest.mark.parametrize("write", range(4))
def test_a_crash_between_any_two_writes_leaves_the_old_files(spark, scratch, lake, monkeypatch, write):
    wh = _loaded(spark, scratch, lake, ["raw/orders/dt=2026-04-10/000001_000000.jsonl"])
    steps = []

    def dies(real):
        def step(*args, **kwargs):
            steps.append(real)
            if len(steps) > write:
                raise OSError("made-up crash")
            return real(*args, **kwargs)

        return step

    with monkeypatch.context() as patch:
        patch.setattr(wh, "_append", dies(wh._append))
        patch.setattr(wh, "_publish", dies(wh._publish))
        with pytest.raises(OSError):
            compact_lake(wh, lake, NOW)
    assert wh.lake(lake).count() == lake.count() and wh.ledger().count() == 1
    compact_lake(wh, lake, NOW)
    assert _lines(wh.lake(lake)) == _lines(lake)


def test_a_load_that_finishes_meanwhile_stops_the_merge(spark, scratch, lake, monkeypatch):
    wh = _loaded(spark, scratch, lake, [])
    stage = wh.stage_lake_files

    def loads_first(*args):
        ingest_new_files(wh, lake, NOW)
        return stage(*args)

    monkeypatch.setattr(wh, "stage_lake_files", loads_first)
    with pytest.raises(RuntimeError):
        compact_lake(wh, lake, NOW)
    assert wh.lake(lake).count() == lake.count() and ingest_new_files(wh, lake, NOW).count() == 0
