"""Load jobs, sinks and the manifest on small lakes built in the tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from freight_signals import schemas
from freight_signals.functions.keys import day_partition
from freight_signals.plans import jobs
from freight_signals.sources import landed, lake, sinks
from tests.tables import frame, port_row

D = dt.date
NOW = dt.datetime(2025, 12, 1, 6, 0)


def _port_response(rid, day, port, body, status=200, fetched=None):
    fetched = fetched or dt.datetime.combine(day, dt.time(8)) + dt.timedelta(minutes=rid)
    return (rid, "port_ops", day, f"port_id={port}", fetched, status, body)


def _landed(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_RESPONSES)


def _port_rows(spark, path):
    return lake.read_table(spark, path.rsplit("/", 1)[0], "port_ops")


def test_write_partitions_is_write_once(spark, scratch):
    path = f"{scratch}/port_ops"
    old = frame(spark, "port_ops", [port_row(D(2025, 10, 1), "A", teu=1.0), port_row(D(2025, 10, 2), "A", teu=2.0)])
    first = sinks.write_partitions(old, path, day_partition(F.col("date")))
    assert first.count == 2 and first.latest_partition == "2025-10-02"
    batch = frame(spark, "port_ops", [port_row(D(2025, 10, 2), "B", teu=9.0), port_row(D(2025, 10, 3), "B", teu=3.0),
                                      port_row(D(2025, 10, 3), "B", teu=3.0)])
    second = sinks.write_partitions(batch, path, day_partition(F.col("date")))
    assert second.count == 2 and second.latest_partition == "2025-10-03"
    rows = sorted((r.date, r.port_name, r.teu_total) for r in _port_rows(spark, path).collect())
    # The day already present keeps its old row; repeated rows of a new day both stay.
    assert rows == [(D(2025, 10, 1), "A", 1.0), (D(2025, 10, 2), "A", 2.0), (D(2025, 10, 3), "B", 3.0),
                    (D(2025, 10, 3), "B", 3.0)]
    again = sinks.write_partitions(batch, path, day_partition(F.col("date")))
    assert again.count == 0 and again.latest_partition is None
    assert _port_rows(spark, path).count() == 4


def test_write_partitions_overwrite_replaces_only_batch_days(spark, scratch):
    path = f"{scratch}/port_ops"
    old = frame(spark, "port_ops", [port_row(D(2025, 10, 1), "A", teu=1.0), port_row(D(2025, 10, 2), "A", teu=2.0)])
    sinks.write_partitions(old, path, day_partition(F.col("date")))
    batch = frame(spark, "port_ops", [port_row(D(2025, 10, 2), "B", teu=9.0)])
    sinks.write_partitions(batch, path, day_partition(F.col("date")), overwrite=True)
    sinks.write_partitions(batch, path, day_partition(F.col("date")), overwrite=True)
    rows = sorted((r.date, r.port_name, r.teu_total) for r in _port_rows(spark, path).collect())
    assert rows == [(D(2025, 10, 1), "A", 1.0), (D(2025, 10, 2), "B", 9.0)]


def test_empty_batch_creates_nothing(spark, scratch):
    path = f"{scratch}/port_ops"
    result = sinks.write_partitions(frame(spark, "port_ops", []), path, day_partition(F.col("date")))
    assert result.count == 0
    assert not lake.path_exists(spark, path)


def test_write_manifest_replaces_the_day_entry_of_the_source(spark, scratch):
    path = f"{scratch}/load_manifests"
    existing = frame(spark, "load_manifests", [
        (D(2025, 12, 1), "port_ops", "ok", "2025-11-30", 5, 0, 0.0),
        (D(2025, 12, 1), "noaa", "ok", "2025-11-30", 3, 0, 0.0),
        (D(2025, 11, 30), "port_ops", "ok", "2025-11-29", 4, 0, 0.0),
        (D(2025, 11, 30), "port_ops", "ok", "2025-11-29", 4, 0, 0.0),
    ])
    existing.write.partitionBy("run_date", "source_name").parquet(path)
    sinks.write_manifest(spark, path, "port_ops", "warn", "2025-12-01", 7, 2,
                         started_at=dt.datetime(2025, 12, 1, 4, 30), now=NOW)
    rows = sorted(tuple(r) for r in lake.read_table(spark, scratch, "load_manifests").collect())
    assert rows == [
        (D(2025, 11, 30), "port_ops", "ok", "2025-11-29", 4, 0, 0.0),
        (D(2025, 11, 30), "port_ops", "ok", "2025-11-29", 4, 0, 0.0),
        (D(2025, 12, 1), "noaa", "ok", "2025-11-30", 3, 0, 0.0),
        (D(2025, 12, 1), "port_ops", "warn", "2025-12-01", 7, 2, 1.5),
    ]


def test_load_status():
    assert sinks.load_status(0, 4) == "ok"
    assert sinks.load_status(1, 4) == "warn"
    assert sinks.load_status(4, 4) == "fail"
    assert sinks.load_status(0, 0) == "ok"


def _port_landing(spark):
    day1, day2 = D(2025, 11, 1), D(2025, 11, 2)
    return _landed(spark, [
        _port_response(1, day1, "AAA", json.dumps([{"port_name": "A", "teu_total": 10}, {"port": "B"}])),
        _port_response(2, day1, "AAA", "<html>busy</html>", status=503),
        _port_response(3, day2, "AAA", json.dumps({"port_name": "A", "teu_total": "12.5"})),
        _port_response(4, day2, "AAA", '{"port_name": "A", "teu_total": 1', status=200),
    ])


def test_ingest_port_ops_twice_writes_once(spark, scratch):
    landed = _port_landing(spark)
    first = jobs.ingest_port_ops(spark, landed, scratch, D(2025, 11, 1), D(2025, 11, 2), now=NOW)
    assert first.rows_loaded == 3 and first.failed == 2 and first.total == 4
    manifest = first.manifest.first()
    assert (manifest.status, manifest.last_partition_loaded, manifest.rows_loaded, manifest.error_count) == (
        "warn", "2025-11-02", 3, 2)
    second = jobs.ingest_port_ops(spark, landed, scratch, D(2025, 11, 1), D(2025, 11, 2), now=NOW)
    assert second.rows_loaded == 0 and second.rows.count() == 0
    assert second.manifest.first().last_partition_loaded is None
    assert lake.read_table(spark, scratch, "port_ops").count() == 3
    # One manifest entry per (run day, source): the second run replaced the first.
    assert lake.read_table(spark, scratch, "load_manifests").count() == 1


def test_ingest_port_ops_only_reads_its_days(spark, scratch):
    result = jobs.ingest_port_ops(spark, _port_landing(spark), scratch, D(2025, 11, 2), now=NOW)
    assert result.rows_loaded == 1 and result.failed == 1
    assert [r.date for r in lake.read_table(spark, scratch, "port_ops").collect()] == [D(2025, 11, 2)]


def test_all_failed_is_fail(spark, scratch):
    landed = _landed(spark, [_port_response(1, D(2025, 11, 1), "AAA", None, status=None)])
    result = jobs.ingest_port_ops(spark, landed, scratch, D(2025, 11, 1), now=NOW)
    assert (result.rows_loaded, result.failed, result.manifest.first().status) == (0, 1, "fail")


def _export_line(code, country, tone, width=58):
    fields = [""] * width
    fields[0], fields[1] = "1", "20251101"
    for pos, value in ((26, code), (34, tone), (53, country)):
        if pos < width:
            fields[pos] = value
    return "\t".join(fields)


def test_ingest_events_rejects_narrow_files(spark, scratch):
    lines = spark.createDataFrame([
        ("20251101.a.export.CSV.zip", D(2025, 11, 1), 1, _export_line("18", "USA", "-2")),
        ("20251101.a.export.CSV.zip", D(2025, 11, 1), 2, _export_line("18", "USA", "-4")),
        ("20251101.a.export.CSV.zip", D(2025, 11, 1), 3, _export_line("18", "USA", "nan")),
        ("20251101.b.export.CSV.zip", D(2025, 11, 1), 1, _export_line("18", "USA", "1", width=44)),
    ], schemas.EXPORT_LINES)
    result = jobs.ingest_events(spark, lines, scratch, D(2025, 11, 1), now=NOW)
    rows = [tuple(r) for r in result.rows.collect()]
    assert rows == [(D(2025, 11, 1), "USA", "18", 3, -3.0)]
    assert (result.failed, result.total, result.manifest.first().status) == (1, 2, "warn")


def test_backfill_reversed_range_loads_nothing(spark, scratch):
    result, built = jobs.backfill(spark, _port_landing(spark), spark.createDataFrame([], schemas.EXPORT_LINES),
                                  f"{scratch}/lake", f"{scratch}/warehouse", "port_ops", D(2025, 11, 2),
                                  D(2025, 11, 1), now=NOW)
    assert result is None
    assert not lake.path_exists(spark, f"{scratch}/lake/port_ops")
    assert "mart_port_strain_daily" in {r.model_name for r in built.collect()}


def test_backfill_equals_one_load_of_the_range(spark, scratch):
    result, built = jobs.backfill(spark, _port_landing(spark), spark.createDataFrame([], schemas.EXPORT_LINES),
                                  f"{scratch}/lake", f"{scratch}/warehouse", "port_ops", D(2025, 11, 1),
                                  D(2025, 11, 2), now=NOW)
    assert result.rows_loaded == 3
    counts = {r.model_name: r.row_count for r in built.collect()}
    assert counts["fct_port_ops_daily"] == 3  # (day 1, A), (day 1, B), (day 2, A)


def test_range_load_equals_single_day_loads(spark, sf001, scratch):
    lines = lake.read_table(spark, sf001, "export_lines")
    days = [r.file_date for r in lines.select("file_date").distinct().orderBy("file_date").limit(3).collect()]
    whole = jobs.ingest_events(spark, lines, f"{scratch}/whole", days[0], days[-1], now=NOW)
    singles = [jobs.ingest_events(spark, lines, f"{scratch}/single", day, now=NOW) for day in days]
    assert whole.rows_loaded == sum(s.rows_loaded for s in singles)
    assert sorted(tuple(r) for r in lake.read_table(spark, f"{scratch}/whole", "event_daily").collect()) == sorted(
        tuple(r) for r in lake.read_table(spark, f"{scratch}/single", "event_daily").collect())


def test_port_selection(spark, scratch):
    landed_rows = _landed(spark, [
        _port_response(1, D(2025, 11, 1), "AAA", json.dumps({"port_name": "A"})),
        (2, "port_ops", D(2025, 11, 1), "port_id=BBB", dt.datetime(2025, 11, 1, 9), 500, "error"),
    ])
    assert [r.port_id for r in landed.read_port_payloads(landed_rows, ["AAA"]).collect()] == ["AAA"]
    result = jobs.ingest_port_ops(spark, landed_rows, scratch, D(2025, 11, 1), now=NOW, port_ids=["AAA"])
    assert (result.rows_loaded, result.failed, result.total, result.manifest.first().status) == (1, 0, 1, "ok")
