"""Incremental refreshes of the strain mart against full rebuilds (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from freight_signals.config import StrainConfig
from freight_signals.functions.keys import day_partition
from freight_signals.plans import jobs, strain_refresh
from freight_signals.plans.warehouse import Warehouse, latest_build
from freight_signals.sources.sinks import write_partitions
from tests.tables import frame, port_row

D = dt.date


def load(spark, root, name, rows, overwrite=False):
    write_partitions(frame(spark, name, rows), f"{root}/{name}", day_partition(F.col("date")), overwrite=overwrite)


def port_days(mart, ports) -> dict:
    return {(r.date_key, r.port_name): (repr(r.strain_index), r.strain_bucket, r.disruption_score_14d, r.weather_anomaly_7d)
            for r in mart.join(ports, "port_key").collect()}


def assert_equals_rebuild(spark, lake, mart, cfg) -> dict:
    wh, published = Warehouse.from_lake(spark, lake, cfg), strain_refresh.PublishedStrain(spark, mart)
    found = port_days(published.mart(), published.part("ports"))
    assert found == port_days(wh.mart_port_strain_daily, wh.dim_port)
    return found


@pytest.mark.parametrize("mode", ["key", "calendar"])
def test_refresh_equals_full_rebuild(spark, scratch, mode):
    lake, mart, cfg = f"{scratch}/lake", f"{scratch}/mart", StrainConfig(window_mode=mode)
    rng, first = random.Random(1), D(2025, 1, 10)
    days = [first + dt.timedelta(days=n) for n in range(40)]
    load(spark, lake, "port_ops", [port_row(day, name, teu=float(rng.randrange(50))) for day in days for name in ("B", "D", None)])
    load(spark, lake, "event_daily", [(day, "USA", "18", rng.randrange(9), 0.0) for day in days[::9]])
    load(spark, lake, "weather_daily", [(day, station, "x", 0.0, 0.0, wind, False) for day, station, wind in
                                        [(day, "V", 1.0) for day in days[::7]] + [(day, "W", 20.0) for day in days[25::7]]])
    assert {r.change for r in strain_refresh.refresh_strain_mart(spark, lake, mart, cfg).collect()} == {"added"}
    before = assert_equals_rebuild(spark, lake, mart, cfg)
    assert strain_refresh.refresh_strain_mart(spark, lake, mart, cfg).collect() == []

    # A new port sorted between the others, a replaced day, late events, and a station that gets a second name.
    load(spark, lake, "port_ops", [port_row(D(2025, 3, 1), "C", teu=float("nan")), port_row(D(2025, 3, 1), "B")])
    load(spark, lake, "port_ops", [port_row(days[3], "B", dwell=4.0)], overwrite=True)
    load(spark, lake, "event_daily", [(D(2025, 1, 30), "USA", "01", 7, 0.0)])
    load(spark, lake, "weather_daily", [(D(2025, 2, 27), "W", "y", 0.0, 0.0, 0.0, True)])
    changes = {(r.date_key, r.port_name): r for r in strain_refresh.refresh_strain_mart(spark, lake, mart, cfg).collect()}
    after = assert_equals_rebuild(spark, lake, mart, cfg)
    assert changes.keys() == {key for key, values in after.items() if before.get(key, (None,))[0] != values[0]}
    assert {key for key, row in changes.items() if row.change == "added"} == after.keys() - before.keys()
    assert all(repr(row.old_strain_index) == before[key][0] for key, row in changes.items() if row.change == "changed")
    # Days that nothing new reaches keep their first build.
    builds = {r.date_key: r.build for r in strain_refresh.PublishedStrain(spark, mart).part("index").collect()}
    assert builds[20250111] == 1 and builds[20250113] == 2 and builds[20250130] == 2
    assert strain_refresh.refresh_strain_mart(spark, lake, mart, cfg).collect() == []


def test_a_failed_refresh_changes_nothing(spark, scratch, monkeypatch):
    lake, mart = f"{scratch}/lake", f"{scratch}/mart"
    load(spark, lake, "port_ops", [port_row(D(2025, 1, 1), "A", dwell=1.0)])
    strain_refresh.refresh_strain_mart(spark, lake, mart)
    load(spark, lake, "port_ops", [port_row(D(2025, 1, 2), "A", dwell=2.0)])
    with monkeypatch.context() as broken:
        broken.setattr(strain_refresh, "_changes", lambda *tables: spark.range(1).select(F.raise_error(F.lit("broken"))))
        with pytest.raises(Exception, match="broken"):
            strain_refresh.refresh_strain_mart(spark, lake, mart)
    assert strain_refresh.PublishedStrain(spark, mart).mart().count() == 1
    assert [r.date_key for r in strain_refresh.refresh_strain_mart(spark, lake, mart).collect()] == [20250102]


def test_readers_see_whole_builds(spark, scratch, monkeypatch):
    lake, root = f"{scratch}/lake", f"{scratch}/warehouse"
    assert latest_build(spark, root) == {}
    load(spark, lake, "port_ops", [port_row(D(2025, 1, 1), "A")])
    built = {r.model_name: r.row_count for r in jobs.refresh_warehouse(spark, lake, root).collect()}
    assert (len(built), built["stg_port_ops_daily"], spark.table("stg_port_ops_daily").count()) == (18, 1, 1)
    load(spark, lake, "port_ops", [port_row(D(2025, 1, 1), "B"), port_row(D(2025, 1, 2), "B")])
    monkeypatch.setattr(Warehouse, "_build_mart_load_health", lambda self: self.spark.range(1).select(F.raise_error(F.lit("broken"))))
    with pytest.raises(Exception, match="broken"):
        jobs.refresh_warehouse(spark, lake, root)
    tables = latest_build(spark, root)
    assert (tables["dim_port"].count(), tables["fct_port_ops_daily"].count()) == (1, 1)
