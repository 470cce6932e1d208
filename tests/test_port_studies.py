"""Studies of ports, events and trade against plain computations (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import io
import itertools
import math
import random
import zipfile

import numpy as np
import pytest

from freight_signals import schemas
from freight_signals.plans import port_series
from freight_signals.plans.port_diversion import port_diversion_options
from freight_signals.plans.port_names import fold_name, resolve_port_names
from freight_signals.sources import export
from tests.tables import frame, port_row, warehouse

D = dt.date


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, start=1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_port_names_against_all_pairs(spark):
    rng = random.Random(2)

    def slip(name: str) -> str:
        letters = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randrange(2)] = rng.choice(["", "o", "🚢", " "])
        return "".join(letters)

    ports = ["Ashby Harbour", "Ashby Harbor", "Ébony Bay", "Tor", "Tosport", "x", "Längö Quay " * 12, "  ", "Port of"]
    listed = [(i, f"C{i}", name, others, "USA", 1.0, None, "Etc/GMT") for i, (name, others) in enumerate(
        [(name, None) for name in ports] + [("Ashby Harbour", []), ("Nowhere", ["Ebony Bai", None, ""]), ("Elsewhere", ["TOR"])])]
    names = {slip(name) for name in ports * 12} | {"PORT OF Ashby Harbor ", "port of port of tor", "", " ", "EBONY  BAY", "unheard of"}
    feed = frame(spark, "port_ops", [port_row(D(2025, 1, 1), name) for name in [*names, None, "unheard of"]])
    found = {r.port_name: r for r in resolve_port_names(feed, frame(spark, "port_list", listed)).collect()}
    assert found.keys() == names
    for name, row in found.items():
        distance = {}
        for entry, _, first, others, *_ in listed:
            folded = [fold_name(n) for n in [first, *(others or [])] if n and fold_name(n)]
            distance[entry] = min((edits(fold_name(name), n) for n in folded), default=9) if fold_name(name) else 9
        nearest = [entry for entry, d in distance.items() if d == min(distance.values()) <= 2]
        assert (row.distance, row.candidates) == ((distance[nearest[0]], len(nearest)) if nearest else (None, 0)), name
        assert row.port_code == (f"C{nearest[0]}" if len(nearest) == 1 else None)


def test_diversions_against_all_pairs(spark):
    rng = random.Random(4)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)] + [(rng.uniform(50, 55), rng.uniform(0, 9)) for _ in range(25)]
    # Both sides of the date line, both sides of a pole, two ports in one place, and places that are none.
    places += [(10.0, 179.5), (10.0, -179.5), (10.2, 180.0), (89.0, 10.0), (88.5, -170.0), (-90.0, 0.0), (-89.0, 77.0), (10.0, 179.5),
               (91.0, 0.0), (None, 3.0), (52.0, float("nan"))]
    listed = [(i, f"C{i:03}", f"Port {i}", None, "USA", *place, None) for i, place in enumerate(places)]
    names = [(f"{name}{other}", code) for _, code, name, *_ in listed for other in ("", " Old")] + [("Nowhere", None)]
    strain = [(day, name, rng.choice([3.0, 6.0, rng.uniform(4, 9)])) for day in (20250101, 20250102) for name, _ in names if rng.random() < 0.9]
    strain += [(20250101, "Port 1", float("nan")), (20250101, "Port 2", float("inf")), (20250101, "Port 3", None), (20250101, None, 9.0)]

    def distance(a, b) -> float:
        (x, y), (u, v) = (map(math.radians, place) for place in (a, b))
        return 6371 * 2 * math.asin(min(1, math.sqrt(math.sin((u - x) / 2) ** 2 + math.cos(x) * math.cos(u) * math.sin((v - y) / 2) ** 2)))

    valid = {f"C{i:03}": place for i, place in enumerate(places[:-3])}
    table, port_list = spark.createDataFrame(strain, "date_key int, port_name string, strain_index double"), frame(spark, "port_list", listed)
    for max_km in (500.0, 3000.0, 30_000.0):
        expected = {}
        for day in (20250101, 20250102):
            indexes = {}
            for on, name, index in strain:
                code = dict(names).get(name)
                if on == day and code in valid and index is not None and math.isfinite(index):
                    indexes.setdefault(code, []).append(index)
            mean = {code: sum(values) / len(values) for code, values in indexes.items()}
            for port in mean:
                near = sorted((distance(valid[port], valid[other]), other) for other in mean if other != port and mean[other] < mean[port] and mean[port] >= 6)
                expected |= {(day, port, n): (other, km) for n, (km, other) in enumerate([x for x in near if x[0] <= max_km][:3], start=1)}
        rows = port_diversion_options(table, spark.createDataFrame(names, "port_name string, port_code string"), port_list, max_km).collect()
        found = {(r.date_key, r.port_code, r.option_rank): (r.option_port_code, r.distance_km) for r in rows}
        assert len(rows) == len(found) and found.keys() == expected.keys() and len(found) > 10
        for key, (code, km) in found.items():
            assert code == expected[key][0] and km == pytest.approx(expected[key][1], abs=1e-6)


def rows_made(plan) -> list[int]:
    """The number of rows that each step of a finished plan made."""
    inner = "executedPlan" if plan.nodeName() == "AdaptiveSparkPlan" else "plan" if plan.nodeName().endswith("QueryStage") else None
    steps = [getattr(plan, inner)()] if inner else [plan.children().apply(i) for i in range(plan.children().size())]
    made = plan.metrics().get("numOutputRows")
    return ([made.get().value()] if made.isDefined() else []) + [n for step in steps for n in rows_made(step)]


def test_diversions_keep_pairs_of_ports_off_the_days(spark):
    ports, days = range(60), [20241201 + n for n in range(25)] + [20250101 + n for n in range(25)]
    listed = frame(spark, "port_list", [(i, f"C{i:02}", f"Port {i}", None, "USA", 50 + i / 100, 1.0, None) for i in ports])
    strain = spark.createDataFrame([(day, f"Port {i}", 7.0 + (i * 7 + day) % 60) for day in days for i in ports], "date_key int, port_name string, strain_index double")
    options = port_diversion_options(strain, spark.createDataFrame([(f"Port {i}", f"C{i:02}") for i in ports], "port_name string, port_code string"), listed)
    # On each day one port has no less strained one, one has a single one and one has two.
    assert len(options.collect()) == len(days) * (3 * len(ports) - 6)
    made = rows_made(options._jdf.queryExecution().executedPlan())
    assert len(made) > 5 and max(made) <= 3 * len(days) * len(ports)


def cut_cost(x: np.ndarray, begins: tuple[int, ...]) -> float:
    penalty = 1.5 * np.mean(np.diff(x) ** 2) * np.log(len(x))
    return sum(((part - part.mean()) ** 2).sum() + penalty for part in np.split(x, begins[1:]))


@pytest.mark.parametrize("seed", range(6))
def test_best_cut_against_all_cuts(seed):
    rng = np.random.default_rng(seed)
    x = np.repeat(rng.normal(size=4) * 3, rng.integers(1, 7, 4)) + rng.normal(size=1) * 1e3
    x = x + rng.normal(size=len(x)) * 0.3
    cuts = [(0, *more) for k in range(len(x) // 2) for more in itertools.combinations(range(1, len(x)), k)
            if all(b - a >= 2 for a, b in itertools.pairwise((0, *more, len(x))))]
    found = port_series.best_cut(x, shortest=2)
    assert cut_cost(x, tuple(found)) == pytest.approx(min(cut_cost(x, cut) for cut in cuts), abs=1e-9)


def test_ties_and_short_series():
    assert port_series.best_cut(np.full(100, 0.1)) == [0]
    assert port_series.best_cut(np.array([5.0])) == [0]
    assert port_series.best_cut(np.array([0.0] * 13 + [99.0] * 14)) == [0]
    assert port_series.best_cut(np.array([0.0] * 14 + [99.0] * 14)) == [0, 14]


def test_forecast_and_backtest(spark):
    last = D(2025, 6, 30)
    rng = random.Random(4)
    days = [last - dt.timedelta(days=n) for n in range(200)]
    level = {day: 100 + 20 * (day.weekday() == 2) + rng.gauss(0, 10) for day in days}
    rows = [port_row(day, "A", teu=value) for day, value in level.items()] + [port_row(last, "new", teu=-5.0), port_row(last, "none"), port_row(last, None, teu=1.0)]
    series = port_series.throughput(warehouse(spark, port_ops=rows).port_day_groups)
    found = port_series.forecast_port_teu(series, last).collect()
    by_port = {name: [r for r in found if r.port_name == name] for name in ("A", "new")}
    assert len(found) == 56 and sorted(r.date for r in by_port["A"]) == [last + dt.timedelta(days=n) for n in range(1, 29)]
    first = by_port["A"][0]
    past = {day: value for day, value in level.items() if day <= last - dt.timedelta(days=28)}
    naive = [abs(level[day] - next(past[d] for d in sorted(past, reverse=True) if d.weekday() == day.weekday())) for day in days[:28]]
    assert (first.test_days, first.naive_error) == (28, pytest.approx(np.mean(naive))) and first.model_error < first.naive_error
    assert {(r.test_days, r.model_error, r.naive_error, r.forecast_teu) for r in by_port["new"]} == {(0, None, None, 0.0)}
    # Later values don't reach the backtest's forecasts.
    errors = {r.model_error for r in port_series.forecast_port_teu(series.where("date <= '2025-06-02'"), last).collect() if r.port_name == "A"}
    assert errors == {None}


def test_landed_archives(spark):
    def packed(*files: bytes) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for i, content in enumerate(files):
                archive.writestr(f"{i}.CSV", content)
        return buffer.getvalue()

    good = packed("a\tß\r\n\nb\x0bc\rd\n".encode() + b"x" * 70_000)
    damaged = bytearray(packed(bytes(random.Random(1).randbytes(900)).hex().encode()))
    damaged[400] ^= 255
    contents = [good, good, None, b"", b"<html>", good[:-40], good[:60], bytes(damaged), packed(), packed(b"a", b"b"), packed(b""), packed(b"fine\n\xff\n")]
    table = spark.createDataFrame([(i, "f", D(2025, 1, 1), None, bytes(c) if c is not None else None) for i, c in enumerate(contents)], schemas.EXPORT_ARCHIVES)
    lines = sorted(tuple(r)[0::3] + (r.line,) for r in export.unpack_archives(table, lines_per_batch=2).collect())
    assert lines == [(i, no, line) for i in (0, 1) for no, line in ((1, "a\tß"), (3, "b\x0bc\rd"), (4, "x" * 70_000))]
    assert {r.archive_id for r in export.unreadable_archives(table).collect() if r.reason} == {2, 3, 4, 5, 6, 7, 8, 9, 11}
