"""The incremental order store, fed in any order and by several streams."""

from __future__ import annotations

import datetime as dt

import pytest

from ordermart.operators.cleaning import apply_rules, rules_from_config
from ordermart.plans.defaults import DEFAULT_RULES
from ordermart.schemas import ORDER_LINES
from ordermart.streaming import survivors
from ordermart.streaming.order_stream import daily_totals, revenue_by_day, revenue_by_day_stream
from ordermart.streaming.survivors import current_table, load_partitioned_batches, merge_batch

RULES = rules_from_config(DEFAULT_RULES["orders"])


def _line(order: str, day: int, quantity: int = 1, price: float = 10.0) -> tuple:
    """An order line made up for the test."""
    landed = dt.datetime(2024, 3, day, 12)
    return (order, "CUST-1", "PROD-1", f"2024-03-{day:02d}", quantity, price, 0.0, 0.1, landed)


@pytest.fixture(scope="module")
def days(spark):
    """Four landing days; order B is sent again with another quantity, C is invalid at first."""
    rows = {
        4: [_line("A", 4), _line("B", 4, 3)],
        5: [_line("B", 5, 1), _line("C", 5, -1), _line("late", 5)],
        6: [_line("C", 6, 2), _line("D", 6)],
        7: [_line("E", 7), _line("A", 7)],
    }
    return {f"2024-03-{d:02d}": spark.createDataFrame(lines, ORDER_LINES) for d, lines in rows.items()}


def _whole(spark, days) -> list:
    every = spark.createDataFrame([r for df in days.values() for r in df.collect()], ORDER_LINES)
    return sorted(apply_rules(every, RULES).collect())


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (0, 2, 1, 3), (3, 2, 1, 0)])
def test_days_may_land_in_any_order(spark, days, tmp_path, order):
    names = list(days)
    for i in order:
        assert merge_batch(spark, str(tmp_path), names[i], days[names[i]], RULES)
    assert not merge_batch(spark, str(tmp_path), names[1], days[names[1]], RULES)
    found = current_table(spark, str(tmp_path), RULES).select(*ORDER_LINES.fieldNames()).collect()
    assert sorted(found) == _whole(spark, days)


def test_a_day_that_lands_late_is_loaded_by_the_next_run(spark, days, tmp_path):
    names = list(days)
    for known in ([0, 2], [0, 1, 2], [0, 1, 2, 3]):
        landing = None
        for i in known:
            part = days[names[i]].selectExpr("*", f"'{names[i]}' as landing_day")
            landing = part if landing is None else landing.union(part)
        load_partitioned_batches(spark, landing, "landing_day", str(tmp_path), RULES)
    found = current_table(spark, str(tmp_path), RULES).select(*ORDER_LINES.fieldNames()).collect()
    assert sorted(found) == _whole(spark, days)


def test_a_new_stream_adds_to_an_old_store(spark, days, tmp_path):
    """Batch numbers start at zero again with a new checkpoint, yet nothing is skipped."""
    for i, df in enumerate(days.values()):
        df.coalesce(1).write.parquet(str(tmp_path / f"landing-{i}"))
        for _ in range(2):  # the second start finds nothing new
            revenue_by_day_stream(spark, str(tmp_path / f"landing-{i}"), ORDER_LINES, str(tmp_path / "store"), str(tmp_path / f"checkpoint-{i}"), RULES)
    found = current_table(spark, str(tmp_path / "store"), RULES).select(*ORDER_LINES.fieldNames()).collect()
    assert sorted(found) == _whole(spark, days)
    expected = daily_totals(spark.createDataFrame(found, ORDER_LINES)).select("order_day", "lines", "revenue")
    got = {r.order_day: (r.lines, round(r.revenue, 6)) for r in revenue_by_day(spark, str(tmp_path / "store")).collect()}
    assert got == {r.order_day: (r.lines, round(r.revenue, 6)) for r in expected.collect()}


def test_runs_are_compacted_and_old_ones_never_rewritten(spark, days, tmp_path, monkeypatch):
    monkeypatch.setattr(survivors, "FAN_IN", 2)
    levels = []
    for name, df in days.items():
        merge_batch(spark, str(tmp_path), name, df, RULES, totals=daily_totals)
        levels.append(sorted(run.level for run in survivors.last_commit(spark, str(tmp_path)).runs))
    assert levels == [[0], [1], [0, 1], [2]]
    found = current_table(spark, str(tmp_path), RULES).select(*ORDER_LINES.fieldNames()).collect()
    assert sorted(found) == _whole(spark, days)
    assert revenue_by_day(spark, str(tmp_path)).agg({"lines": "sum"}).first()[0] == len(found)


def test_a_batch_without_its_commit_record_is_not_seen(spark, days, tmp_path, monkeypatch):
    """A stop after the rows are written, before the record: the rerun loads the batch once."""
    names = list(days)
    merge_batch(spark, str(tmp_path), names[0], days[names[0]], RULES)
    before = sorted(current_table(spark, str(tmp_path), RULES).collect())

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(survivors, "_changed_totals", stopped)
        with pytest.raises(KeyboardInterrupt):
            merge_batch(spark, str(tmp_path), names[1], days[names[1]], RULES, totals=daily_totals)
    assert sorted(current_table(spark, str(tmp_path), RULES).collect()) == before
    assert merge_batch(spark, str(tmp_path), names[1], days[names[1]], RULES)
