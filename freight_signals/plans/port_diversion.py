"""Ports that ships bound for a congested port could be diverted to.

Ports near each other are found on a grid: positions become points in space, cut
into cubes as wide as the farthest diversion, so two ports in reach lie in the same
cube or in adjacent ones.  That holds at the poles and across the date line too.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.config import DEFAULT_BUCKET_BOUNDS

EARTH_RADIUS_KM = 6371.0
MAX_KM = 500.0
OPTIONS = 3
# Width of a region in farthest diversions: wider ones hold more ports, narrower ones get more series from outside.
REGION_WIDTH = 4
DIVERSIONS = ("date_key int, port_code string, option_rank int, option_port_code string, distance_km double, strain_index double, "
              "option_strain_index double")


def _distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two (latitude, longitude) structs of degrees."""
    lat_a, lat_b = F.radians(f"{a}.latitude"), F.radians(f"{b}.latitude")
    half_lat, half_lon = (lat_b - lat_a) / 2, (F.radians(f"{b}.longitude") - F.radians(f"{a}.longitude")) / 2
    chord = F.sin(half_lat) * F.sin(half_lat) + F.cos(lat_a) * F.cos(lat_b) * F.sin(half_lon) * F.sin(half_lon)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _cube_width(max_km: float) -> float:
    """The width of cubes, on a sphere of radius 1, in which places this near are in the same or adjacent ones."""
    # The straight line between two points is shorter than the way over the sphere; a little more allows for rounding.
    return 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) * (1 + 1e-9) + 1e-9


def _cube(width: float) -> list[Column]:
    """The cube of this width that holds ``place``, as its number along each axis."""
    lat, lon = F.radians("place.latitude"), F.radians("place.longitude")
    return [F.floor(axis / width) for axis in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def ports_in_reach(ports: DataFrame, max_km: float = MAX_KM) -> DataFrame:
    """Every ordered pair of different ports at most ``max_km`` apart: port_code, option_port_code and distance_km.

    ``ports`` has port_code and place, a struct of latitude and longitude in degrees; one row per port.
    """
    placed = ports.select("port_code", "place", *(number.alias(name) for number, name in zip(_cube(_cube_width(max_km)), "xyz", strict=True)))
    options = placed.select(F.col("port_code").alias("option_port_code"), F.col("place").alias("option_place"), "x", "y", "z")
    for name in "xyz":
        options = options.withColumn(name, F.explode(F.array(*(F.col(name) + step for step in (-1, 0, 1)))))
    near = placed.join(options, ["x", "y", "z"]).where("port_code <> option_port_code")
    return near.select("port_code", "option_port_code", _distance_km("place", "option_place").alias("distance_km")).where(
        F.col("distance_km") <= max_km)


def _options_by_region(ports: DataFrame, max_km: float) -> DataFrame:
    """The ports whose strain each region needs: region, port_code and near.

    ``near`` lists the ports in reach, nearest first, for the region's own ports;
    it is null for ports outside that are only options.
    """
    regions = ports.select("port_code", F.concat_ws(" ", *_cube(REGION_WIDTH * _cube_width(max_km))).alias("region"))
    pairs = ports_in_reach(ports, max_km).join(regions, "port_code")
    own = pairs.groupBy("region", "port_code").agg(F.array_sort(F.collect_list(F.struct("distance_km", "option_port_code"))).alias("near"))
    return pairs.select("region", F.col("option_port_code").alias("port_code")).distinct().join(own, ["region", "port_code"], "full")


def _pick_options(ports: pd.DataFrame, critical: float) -> pd.DataFrame:
    """The nearest less strained ports on each critical day of a region's ports, from one series a port."""
    dates = np.unique(np.concatenate(ports["date_keys"].to_list()))
    strain = np.full((len(ports), len(dates)), np.nan)
    for row, (on, values) in enumerate(zip(ports["date_keys"], ports["strain"], strict=True)):
        strain[row, np.searchsorted(dates, on)] = values
    rows = {code: row for row, code in enumerate(ports["port_code"])}
    codes = ports["port_code"].to_numpy()
    picked = []
    for row, (near, distances) in enumerate(zip(ports["near"], ports["distances"], strict=True)):
        days = np.flatnonzero(strain[row] >= critical)
        if near is None or not len(days):
            continue
        options = np.array([rows.get(code, -1) for code in near])
        options, distances = options[options >= 0], distances[options >= 0]
        lower = strain[np.ix_(options, days)] < strain[row, days]
        rank = lower.cumsum(axis=0)
        option, day = np.nonzero(lower & (rank <= OPTIONS))
        picked.append(pd.DataFrame({
            "date_key": dates[days[day]], "port_code": codes[row], "option_rank": rank[option, day], "option_port_code": codes[options[option]],
            "distance_km": distances[option], "strain_index": strain[row, days[day]], "option_strain_index": strain[options[option], days[day]]}))
    return pd.concat(picked) if picked else pd.DataFrame()


def port_diversion_options(strain: DataFrame, names: DataFrame, port_list: DataFrame, max_km: float = MAX_KM,
                           critical: float = DEFAULT_BUCKET_BOUNDS[2]) -> DataFrame:
    """The nearest less strained ports for every port day with critical strain, nearest first.

    ``strain`` has date_key, port_name and strain_index; ``names`` is the result
    of ``resolve_port_names``.  A port's strain is the mean over all spellings of
    its name; rows without a finite index are left out, as are ports without a
    valid position.  Of several listed entries with one port code, the first with
    a valid position places the port.  Equally near ports follow by code.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    ports = port_list.where(valid & F.col("port_code").isNotNull()).groupBy("port_code").agg(
        F.min_by(F.struct("latitude", "longitude"), "entry_id").alias("place"))
    codes = names.where("port_code IS NOT NULL").select("port_name", "port_code")
    finite = ~F.isnan("strain_index") & (F.abs("strain_index") < float("inf"))
    days = strain.where(finite).join(codes, "port_name").groupBy("date_key", "port_code").agg(F.avg("strain_index").alias("strain_index"))
    series = days.groupBy("port_code", F.floor(F.col("date_key") / 10_000).alias("year")).agg(
        F.collect_list(F.struct("date_key", "strain_index")).alias("days"))
    needed = _options_by_region(ports.join(codes, "port_code", "left_semi"), max_km)

    def pick(ports_of_region: pd.DataFrame) -> pd.DataFrame:
        return _pick_options(ports_of_region, critical)

    return series.join(needed, "port_code").select(
        "region", "year", "port_code", F.col("days.date_key").alias("date_keys"), F.col("days.strain_index").alias("strain"),
        F.col("near.option_port_code").alias("near"), F.col("near.distance_km").alias("distances"),
    ).groupBy("region", "year").applyInPandas(pick, DIVERSIONS)
