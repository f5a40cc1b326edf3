"""The KPI suite, which stages the fact once, against each KPI run alone."""

from __future__ import annotations

import pytest

from ordermart import jobs
from ordermart.operators.kpis import kpi_suite
from ordermart.plans import warehouse_job

FACT = (
    "order_id string, customer_key bigint, product_key bigint, date_key bigint, quantity int, "
    "total_amount double, discount_amount double, net_amount double"
)
#: Made up for the test: unknown keys, an order without an id, a repeated row, rows without amounts.
ODD_LINES = [
    ("A", 1, 1, 1, 2, 20.0, 2.0, 18.0),
    ("A", 1, 1, 1, 2, 20.0, 2.0, 18.0),
    ("A", None, 2, 2, 1, 0.0, 0.0, 0.0),
    ("B", 1, None, None, None, None, None, None),
    ("C", None, 2, 100, 3, 30.0, 15.0, 15.0),
    (None, 2, 1, 100, 1, 10.0, 0.0, 10.0),
]


def _warehouse(spark, lines, folder) -> dict:
    """Warehouse tables with the given fact, which is read from ``folder``."""
    spark.createDataFrame(lines, FACT).write.parquet(f"{folder}/fact_orders")
    return {
        "fact_orders": spark.read.parquet(f"{folder}/fact_orders"),
        "dim_date": spark.range(1, 101)
        .selectExpr("id as date_key", "date_add(date'2023-12-31', cast(id as int)) as full_date")
        .selectExpr(
            "*", "year(full_date) as year", "month(full_date) as month", "date_format(full_date, 'MMMM') as month_name"
        ),
        "dim_customer": spark.createDataFrame(
            [(1, "c1", "Retail"), (2, "c2", None)], "customer_key bigint, customer_id string, segment string"
        ).selectExpr("*", "date'2024-01-01' as signup_date"),
        "dim_product": spark.createDataFrame(
            [(1, "p1", "pen", "Office", 2.0, 1.0), (2, "p2", "cup", None, 4.0, 1.0)],
            "product_key bigint, product_id string, product_name string, category string, unit_price double, cost_price double",
        ),
    }


def test_suite_sizes_match_each_kpi_alone(spark, small_dir):
    sizes = {r.kpi_name: r.row_count for r in jobs.run_kpi_suite(spark, small_dir).collect()}
    alone = kpi_suite(jobs.warehouse_tables(spark, small_dir))
    assert set(sizes) == set(alone) and len(sizes) == 16
    for name, df in alone.items():
        assert sizes[name] == df.count(), name


def test_suite_reads_the_staged_fact(spark, small_dir):
    staged = jobs.kpi_tables(spark, small_dir, shared_fact=True)
    alone = kpi_suite(jobs.warehouse_tables(spark, small_dir))
    for name in ("kpi_total_revenue", "kpi_revenue_by_category", "kpi_customer_lifetime_value"):
        got, want = _rows(staged[name]), _rows(alone[name])
        assert len(got) == len(want), name
        for g, w in zip(got, want):
            assert [k for k, _ in g] == [k for k, _ in w], name
            assert [v for _, v in g] == pytest.approx([v for _, v in w], rel=1e-9), name


def test_kpis_written_together_share_what_they_read(spark, tmp_path):
    suite = kpi_suite(_warehouse(spark, ODD_LINES, tmp_path), together=True)
    reads_fact = {name for name, df in suite.items() if any("/fact_orders/" in f for f in df.inputFiles())}
    assert reads_fact == {"kpi_revenue_by_category", "kpi_revenue_by_segment", "kpi_churn_rate"}


def test_warehouse_job_adds_up_the_fact_once_for_all_kpis(spark, small_dir, monkeypatch):
    written, write = {}, warehouse_job.write_kpis
    monkeypatch.setattr(warehouse_job, "write_kpis", lambda kpis, *a: written.update(kpis) or write(kpis, *a))
    assert jobs.run_warehouse_job(spark, small_dir).count() == 22
    reads_fact = {name for name, df in written.items() if any("/fact_orders/" in f for f in df.inputFiles())}
    assert reads_fact == {"kpi_revenue_by_category", "kpi_revenue_by_segment", "kpi_churn_rate"}


@pytest.mark.parametrize("together", [False, True])
def test_rows_with_unknown_keys_and_amounts_count(spark, tmp_path, together):
    found = {n: [tuple(r) for r in df.collect()] for n, df in kpi_suite(_warehouse(spark, ODD_LINES, tmp_path), together=together).items()}
    assert found["kpi_total_revenue"] == [(61.0, 5, 3)]
    assert found["kpi_aov"] == [(pytest.approx(61 / 3), 10.0, 36.0)]
    assert found["kpi_revenue_by_month"] == [
        (None, None, None, None, 1, None), (2024, 1, "January", 36.0, 1, 12.0), (2024, 4, "April", 25.0, 1, 12.5)
    ]
    assert [r[3:] for r in found["kpi_revenue_growth"]] == [(None, None), (36.0, None), (25.0, pytest.approx(-1100 / 36))]
    assert set(found["kpi_customer_lifetime_value"]) == {
        (1, "c1", "Retail", 36.0, 2, 18.0), (2, "c2", None, 10.0, 0, 10.0), (None, None, None, 15.0, 2, 7.5)
    }
    assert found["kpi_repeat_purchase_rate"] == [(3, 2, 66.67)]
    assert found["kpi_avg_orders_per_customer"] == [(pytest.approx(4 / 3), 0, 2)]
    assert found["kpi_top_products_by_revenue"] == [("p1", "pen", "Office", 46.0), ("p2", "cup", None, 15.0), (None, None, None, None)]
    assert found["kpi_top_products_by_quantity"] == [("p1", "pen", "Office", 5), ("p2", "cup", None, 4), (None, None, None, None)]
    assert found["kpi_category_contribution"] == [("Office", 46.0, 75.41), (None, 15.0, 24.59)]
    assert found["kpi_avg_discount_by_category"] == [(None, 16.67), ("Office", 6.67)]


@pytest.mark.parametrize("together", [False, True])
def test_kpis_of_an_empty_fact(spark, tmp_path, together):
    found = {n: [tuple(r) for r in df.collect()] for n, df in kpi_suite(_warehouse(spark, [], tmp_path), together=together).items()}
    assert found["kpi_total_revenue"] == [(None, 0, 0)]
    assert found["kpi_aov"] == [(None, None, None)]
    assert found["kpi_repeat_purchase_rate"] == [(0, 0, 0.0)]
    assert found["kpi_avg_orders_per_customer"] == [(None, None, None)]
    assert found["kpi_customer_lifetime_value"] == found["kpi_category_contribution"] == []


def _rows(df):
    """Rows split into their exact fields and their float fields, sorted by
    the exact fields with NULLs first."""
    out = []
    for r in df.collect():
        exact = tuple((v is None, v) for v in r if not isinstance(v, float))
        floats = [v for v in r if isinstance(v, float)]
        out.append(list(zip([exact] * len(floats), floats)) or [(exact, 0.0)])
    return sorted(out, key=lambda row: row[0][0])
