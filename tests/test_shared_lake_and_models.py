"""Keys, loads, a lake shared by streams and batch jobs, and published models (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from freight_signals import schemas
from freight_signals.functions.ranking import number_members
from freight_signals.plans import from_tables, jobs, reports
from freight_signals.plans.reconcile import reconcile_lake
from freight_signals.plans.warehouse import MODELS, Warehouse
from freight_signals.sources import lake
from freight_signals.streaming import port_ingest
from tests.tables import port_row, warehouse

D = dt.date
NOW = dt.datetime(2025, 12, 1, 6, 0)


def response(rid, source, day, key, body, status=200):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, source, day, key, dt.datetime.combine(day, dt.time(8)) + dt.timedelta(minutes=rid), status, text)


def landing(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_RESPONSES)


def test_numbers_stay_unique_in_a_union_of_numbered_tables(spark, scratch):
    n = 120_000
    tables = [number_members(spark.range(first, first + n, numPartitions=7).select(F.sha2(F.col("id").cast("string"), 256).alias("m")),
                             [F.col("m").asc()], "key").withColumn("of", F.lit(first)) for first in (0, n)]
    tables[0].unionByName(tables[1]).write.parquet(f"{scratch}/both")
    found = spark.read.parquet(f"{scratch}/both").groupBy("of").agg(F.countDistinct("key"), F.min("key"), F.max("key")).collect()
    assert sorted(tuple(r) for r in found) == [(0, n, 1, n), (n, n, 1, n)]


TRADE = [{"refYear": 2025, "refMonth": 10, "reporterISO": "USA", "partnerISO": "DEU", "cmdCode": "01", "flowCode": "M", "primaryValue": 5},
         {"refYear": 10**17, "refMonth": 10, "reporterISO": "USA", "partnerISO": "DEU", "cmdCode": "01", "flowCode": "M", "primaryValue": 7}]


def test_trade_load_drops_junk_years_and_stores_nine_columns(spark, scratch):
    rows = landing(spark, [response(1, "comtrade", D(2025, 10, 1), "reporter=842&flow=M", {"data": TRADE}),
                           response(2, "comtrade", D(2025, 10, 1), "reporter=842&flow=X", "busy", 503)])
    first = jobs.ingest_trade(spark, rows, scratch, D(2025, 10, 1), now=NOW)
    assert [(r.period, r.trade_value_usd) for r in first.rows.collect()] == [(202510, 5.0)]
    manifest = first.manifest.first()
    assert (manifest.status, manifest.last_partition_loaded, manifest.rows_loaded, manifest.error_count) == ("warn", "2025-10", 1, 1)
    stored = spark.read.parquet(f"{scratch}/trade_records/month=2025-10")
    assert stored.columns == schemas.TRADE_RECORDS.fieldNames()
    assert jobs.ingest_trade(spark, rows, scratch, D(2025, 10, 1), now=NOW).rows_loaded == 0


def weather(rid, day, station, wind):
    return response(rid, "noaa", day, f"station_id={station}", {"results": [
        {"date": day.isoformat(), "datatype": "AWND", "station": station, "value": wind}]})


def test_weather_load_and_its_second_run(spark, scratch):
    rows = landing(spark, [weather(1, D(2025, 11, 1), "WS:1", 20.0), weather(2, D(2025, 11, 2), "WS:1", 3.0),
                           response(3, "noaa", D(2025, 11, 2), "station_id=WS:2", "[]")])
    first = jobs.ingest_weather(spark, rows, scratch, D(2025, 11, 1), D(2025, 11, 2), now=NOW)
    assert sorted((r.date, r.station_id, r.storm_flag) for r in first.rows.collect()) == [
        (D(2025, 11, 1), "WS:1", True), (D(2025, 11, 2), "WS:1", False)]
    assert (first.failed, first.total, first.manifest.first().status) == (1, 3, "warn")
    assert jobs.ingest_weather(spark, rows, scratch, D(2025, 11, 1), D(2025, 11, 2), now=NOW).rows_loaded == 0


def test_daily_and_monthly_refresh_load_their_unit_only(spark, scratch):
    rows = landing(spark, [response(1, "port_ops", D(2025, 11, 1), "port_id=A", {"port_name": "A"}),
                           response(2, "port_ops", D(2025, 11, 2), "port_id=A", [{"port_name": "A"}, {"port_name": "B"}]),
                           weather(3, D(2025, 11, 2), "WS:1", 1.0),
                           response(4, "comtrade", D(2025, 10, 1), "reporter=842&flow=M", {"data": TRADE[:1]})])
    lines = spark.createDataFrame([], schemas.EXPORT_LINES)
    built = {r.model_name: r.row_count for r in jobs.daily_refresh(spark, rows, lines, f"{scratch}/lake", f"{scratch}/wh", D(2025, 11, 2), NOW).collect()}
    assert (built["fct_port_ops_daily"], built["fct_weather_daily"], built["fct_trade_monthly"]) == (2, 1, 0)
    built = {r.model_name: r.row_count for r in jobs.monthly_refresh(spark, rows, f"{scratch}/lake", f"{scratch}/wh", D(2025, 10, 1), NOW).collect()}
    assert (built["fct_port_ops_daily"], built["fct_trade_monthly"], built["mart_load_health"]) == (2, 1, 4)


def test_stream_and_batch_loads_share_one_lake(spark, scratch):
    landed, root, failed, ckpt = (f"{scratch}/{n}" for n in ("landed", "lake", "failed", "checkpoint"))
    landing(spark, [response(1, "port_ops", D(2025, 11, 1), "port_id=A", {"port_name": "A"})]).write.parquet(landed)
    port_ingest.start_port_stream(spark, landed, f"{root}/port_ops", failed, ckpt).await_done()
    batch = landing(spark, [response(2, "port_ops", D(2025, 11, 2), "port_id=B", {"port_name": "B"})])
    jobs.ingest_port_ops(spark, batch, root, D(2025, 11, 2), now=NOW)
    landing(spark, [response(3, "port_ops", D(2025, 11, 1), "port_id=C", {"port_name": "C"})]).write.mode("append").parquet(landed)
    port_ingest.start_port_stream(spark, landed, f"{root}/port_ops", failed, ckpt).await_done()
    assert sorted(r.port_name for r in lake.read_table(spark, root, "port_ops").collect()) == ["A", "B", "C"]


def test_second_build_replaces_the_first_for_sql_users(spark, scratch):
    rows = [port_row(D(2025, 11, 1), "A", teu=1.0)]
    for ports in (rows, [*rows, port_row(D(2025, 11, 2), "B", teu=1.0)]):
        found = {r.model_name: (r.kind, r.row_count) for r in warehouse(spark, port_ops=ports).publish_sql(scratch).collect()}
        assert set(found) == set(MODELS)
        assert found["stg_port_ops_daily"] == ("view", len(ports))
        assert found["dim_port"] == ("table", len(ports))
        assert found["dim_date"] == ("table", 4018)
    assert spark.sql("SELECT port_name FROM mart_port_strain_daily JOIN dim_port USING (port_key) ORDER BY 1").collect() == [("A",), ("B",)]


def test_a_failed_build_leaves_the_last_one_readable(spark, scratch, monkeypatch):
    warehouse(spark, port_ops=[port_row(D(2025, 11, 1), "A")]).publish_sql(scratch)
    broken = warehouse(spark, port_ops=[port_row(D(2025, 11, 1), "A"), port_row(D(2025, 11, 1), "B")])
    monkeypatch.setattr(Warehouse, "_build_mart_load_health", lambda self: self.spark.range(1).select(F.raise_error(F.lit("broken"))))
    with pytest.raises(Exception, match="broken"):
        broken.publish_sql(scratch)
    assert spark.table("dim_port").count() == 1


def test_weeks_run_across_the_year_end(spark):
    mart = spark.createDataFrame([(20241230, 1, 2.0, "medium"), (20250105, 1, 9.0, "critical"), (20250102, 1, 4.0, "high"),
                                  (20250106, 1, float("nan"), "critical"), (20250106, 2, None, None)],
                                 "date_key int, port_key long, strain_index double, strain_bucket string")
    ports = spark.createDataFrame([(1, "A"), (2, None)], "port_key long, port_name string")
    found = {(r.iso_year, r.iso_week, r.port_name): (r.port_days, str(r.avg_strain_index), round(r.critical_share, 6))
             for r in reports.port_strain_rollup(mart, ports).collect()}
    assert found == {(2025, 1, "A"): (3, "5.0", 0.333333), (2025, 2, "A"): (1, "nan", 1.0), (2025, 2, None): (1, "None", 0.0)}


@pytest.mark.parametrize(("report", "table", "bound"), [
    ("bucket_distribution", "port_ops", "GreaterThanOrEqual(date,2025-11-01)"), ("strain_series", "port_ops", "In(port_name,"),
    ("strain_components", "port_ops", "In(port_name,"), ("weather_vs_strain", "port_ops", "In(port_name,")])
def test_report_limits_reach_the_scan(spark, sf0001, report, table, bound):
    plan = getattr(from_tables, report)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]
    assert scans
    assert all(bound.split("(")[0] in line for line in scans)


def test_failures_are_counted_with_the_records(spark, scratch):
    landing(spark, [response(1, "port_ops", D(2025, 11, 1), "port_id=A", {"port_name": "A"}), response(2, "port_ops", D(2025, 11, 1), "port_id=A", "{"),
                    response(3, "port_ops", D(2025, 11, 2), "port_id=A", None, None), response(4, "noaa", D(2025, 11, 2), "station_id=W", "[]"),
                    response(5, "comtrade", D(2025, 10, 1), "reporter=842&flow=M", "x", 500)]).write.parquet(f"{scratch}/landed_responses")
    frame_lines = [("a.export", D(2025, 11, 1), 1, "\t" * 43), ("b.export", D(2025, 11, 1), 1, "\t" * 57)]
    spark.createDataFrame(frame_lines, schemas.EXPORT_LINES).write.parquet(f"{scratch}/export_lines")
    assert from_tables.read_port_payloads(spark, scratch).count() == 1
    assert from_tables.read_weather_payloads(spark, scratch).count() == 0
    assert from_tables.read_trade_payloads(spark, scratch).count() == 0
    assert from_tables.read_event_export(spark, scratch).count() == 1
    assert sorted(tuple(r) for r in spark.table("failed_port_responses").collect()) == [(D(2025, 11, 1), 1), (D(2025, 11, 2), 1)]
    assert [tuple(r) for r in spark.table("failed_weather_responses").collect()] == [(D(2025, 11, 2), 1)]
    assert [tuple(r) for r in spark.table("failed_trade_responses").collect()] == [(D(2025, 10, 1), 1)]
    assert [tuple(r) for r in spark.table("rejected_export_files").collect()] == [("a.export", D(2025, 11, 1), 44)]


def test_empty_port_lake(spark, scratch):
    assert port_ingest.read_port_lake(spark, f"{scratch}/none/port_ops").count() == 0


def test_reconciliation_before_and_after_a_load(spark, scratch):
    rows = landing(spark, [response(1, "port_ops", D(2025, 11, 1), "port_id=A", [{"port_name": "A"}] * 3), response(2, "port_ops", D(2025, 11, 2), "port_id=A", "{"),
                           weather(3, D(2025, 11, 1), "WS:1", 20.0), response(4, "comtrade", D(2025, 10, 1), "reporter=842&flow=M", {"data": TRADE}),
                           response(5, "comtrade", D(2025, 10, 1), "reporter=842&flow=X", None, 500)])
    fields = ["1", *[""] * 25, "18", *[""] * 7, "2.5", *[""] * 18, "USA", *[""] * 4]
    lines = spark.createDataFrame([("a", D(2025, 11, 1), 1, "\t".join(fields)), ("b", D(2025, 11, 1), 1, "\t")], schemas.EXPORT_LINES)

    def found() -> set[tuple]:
        tables = [lake.read_table(spark, scratch, name) for name in ("port_ops", "weather_daily", "event_daily", "trade_records")]
        return {tuple(r) for r in reconcile_lake(rows, lines, *tables).collect()}

    one = [row for row in jobs.normalize.normalize_port_ops(jobs.landed.port_records(rows)).collect()][:1]
    spark.createDataFrame(one, schemas.PORT_OPS).write.parquet(f"{scratch}/port_ops/dt=2025-11-01")
    assert found() == {("port_ops", "2025-11-01", 3, 1, 0, 2), ("port_ops", "2025-11-02", 0, 0, 1, 0), ("noaa", "2025-11-01", 1, 0, 0, 1),
                       ("gdelt", "2025-11-01", 1, 0, 1, 1), ("comtrade", "2025-10", 1, 0, 1, 1)}
    jobs.ingest_trade(spark, rows, scratch, D(2025, 10, 1), now=NOW)
    jobs.ingest_weather(spark, rows, scratch, D(2025, 11, 1), now=NOW)
    assert {r for r in found() if r[0] in ("noaa", "comtrade")} == {("noaa", "2025-11-01", 1, 1, 0, 0), ("comtrade", "2025-10", 1, 1, 1, 0)}
