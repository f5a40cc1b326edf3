"""File round trips, source ingest and the whole warehouse job."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ordermart import jobs
from ordermart.plans import warehouse_job as wj
from ordermart.plans import warehouse_job_sql as W
from ordermart.schemas import ORDER_LINES, SHOPPERS
from ordermart.sources import files
from tests.sqlcheck import assert_same_rows, duck_connection


@pytest.fixture(scope="module")
def duck(small_dir):
    return duck_connection(small_dir)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.run_read_csv, W.READ_CSV_SQL),
        (jobs.run_read_json, W.READ_JSON_SQL),
        (jobs.run_read_parquet, W.READ_PARQUET_SQL),
        (jobs.run_ingest_sources, W.INGEST_SOURCES_SQL),
        (jobs.run_write_warehouse, W.WRITE_WAREHOUSE_SQL),
        (jobs.run_write_kpis, W.WRITE_KPIS_SQL),
        (jobs.run_warehouse_job, W.RUN_WAREHOUSE_JOB_SQL),
    ],
    ids=["read_csv", "read_json", "read_parquet", "ingest_sources", "write_warehouse", "write_kpis", "job"],
)
def test_file_jobs_match_sql(spark, small_dir, duck, job, sql):
    assert_same_rows(job(spark, small_dir), duck, sql)


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_odd_values_survive_round_trip(spark, tmp_path, fmt):
    # Made-up rows with values that text formats tend to damage.
    rows = [
        ("ORD-000000000001", " CUST-0000000001", "PROD-0000001", "2024-01-01T10:00:00", 3, 1.1 + 2.2,
         float("nan"), 0.05, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        (None, "", 'a"b', "x,y", None, None, None, -0.0, dt.datetime(2024, 1, 2, 3, 4, 5)),
        ("ORD-000000000002", "  both  ", "é漢字", "", 0, 1e-300, 1.7976931348623157e308, float("inf"),
         dt.datetime(2023, 1, 1)),
    ]
    df = spark.createDataFrame(rows, ORDER_LINES)
    path = str(tmp_path / fmt)
    files.write_table(df, path, fmt)
    back = files.read_back(spark, path, fmt, ORDER_LINES)
    assert back.columns == df.columns
    assert sorted(map(_norm, back.collect()), key=repr) == sorted(map(_norm, df.collect()), key=repr)


def test_exported_text_is_compressed_in_files_of_bounded_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "COMPRESSED_ROWS", 10)
    landed = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    rows = [(f"O{i}", "C1", "P1", "2024-01-01", i, 1.5, 0.1, 0.05, landed) for i in range(25)]
    df = spark.createDataFrame(rows, ORDER_LINES).coalesce(1)
    sources = wj.export_sources({"orders": df}, str(tmp_path))
    written = [path.name for path in (tmp_path / "orders").glob("part-*")]
    assert len(written) == 3 and all(name.endswith(".csv.gz") for name in written)
    assert sorted(map(tuple, wj.ingest_sources(spark, sources)["orders"].collect())) == sorted(rows)


def test_json_selects_columns_by_name(spark, tmp_path):
    path = tmp_path / "shoppers.json"
    # Made-up customer record with keys in another order and one key left out.
    path.write_text('{"segment": "Enterprise", "customer_id": "CUST-0000000007", "email": null}\n')
    row = files.read_json(spark, str(path), SHOPPERS).collect()[0]
    assert row.customer_id == "CUST-0000000007" and row.segment == "Enterprise" and row.first_name is None


def test_malformed_json_line_is_reported(spark, tmp_path):
    path = tmp_path / "bad.json"
    path.write_text('{"customer_id": "CUST-0000000001"}\n{not json\n')
    with pytest.raises(Exception):
        files.read_json(spark, str(path), SHOPPERS).collect()
    bad = files.malformed_json_lines(spark, str(path)).collect()
    assert [r[0] for r in bad] == ["{not json"]


def test_unknown_format_is_rejected(spark):
    with pytest.raises(ValueError, match="avro"):
        wj.ingest_sources(spark, {"orders": {"path": "/nowhere", "format": "avro"}})


def test_a_stopped_job_leaves_the_previous_run_whole(spark, small_dir, tmp_path, monkeypatch):
    raw = jobs.raw_sources(spark, small_dir)
    output = {"warehouse_path": str(tmp_path / "tables"), "kpi_path": str(tmp_path / "kpis")}
    job = {"sources": wj.export_sources(raw, str(tmp_path / "first")), "output": output, "as_of": "2025-01-01"}
    assert wj.finished_tables(spark, output) == {}
    wj.run_warehouse_job(spark, job)
    first = wj.finished_tables(spark, output)
    sizes = {name: spark.read.parquet(path).count() for name, path in first.items()}
    assert len(first) == 22

    # what lies on disk is masked
    customers = spark.read.parquet(first["dim_customer"])
    assert customers.join(raw["customers"].select("email"), "email").count() == 0
    assert [r.address for r in customers.select("address").distinct().collect() if r.address] == ["[REDACTED]"]
    cards = spark.read.parquet(first["dim_payment"])
    assert cards.join(raw["payments"].select("card_number"), "card_number").count() == 0

    # the second run sees half of the orders and stops before its KPIs
    halved = {**raw, "orders": raw["orders"].where("hash(order_id) % 2 = 0")}
    job = {**job, "sources": wj.export_sources(halved, str(tmp_path / "second"))}

    def stopped(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(wj, "write_kpis", stopped)
        with pytest.raises(KeyboardInterrupt):
            wj.run_warehouse_job(spark, job)
    assert wj.finished_tables(spark, output) == first
    assert {name: spark.read.parquet(path).count() for name, path in first.items()} == sizes

    manifest = {r.table_name: r.row_count for r in wj.run_warehouse_job(spark, job).collect()}
    second = wj.finished_tables(spark, output)
    assert set(second) == set(first) and not set(second.values()) & set(first.values())
    assert {name: spark.read.parquet(path).count() for name, path in second.items()} == manifest
    assert manifest["fact_orders"] < sizes["fact_orders"]
