"""The listed port behind each spelling of a port name.

Names are compared after folding case, accents, spacing and a leading "port of".
Two names at most two edits apart share one of three equal parts of either name,
moved by at most two places.  So listed names are looked up by their parts, and
only names that share one are compared in full.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FARTHEST = 2
_PARTS = FARTHEST + 1


def fold_name(name: str | None) -> str | None:
    """The name without accents, in lower case and single spaces, and without one leading "port of"."""
    if name is None:
        return None
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return " ".join(plain.lower().split()).removeprefix("port of ")


def _folded(name: str) -> Column:
    def fold(names: pd.Series) -> pd.Series:
        return names.map(fold_name)

    return F.pandas_udf(fold, T.StringType())(name)


def _bound(length: Column, part: Column) -> Column:
    """Where a part of a name of this length begins, from 0."""
    return F.floor(length * part / _PARTS).cast("int")


def _own_parts(name: Column) -> Column:
    """The parts of a listed name with its length and the part's number."""
    n = F.char_length(name)
    return F.transform(F.sequence(F.lit(0), F.lit(FARTHEST)), lambda i: F.struct(
        n.alias("length"), i.alias("part"), F.substring(name, _bound(n, i) + 1, _bound(n, i + 1) - _bound(n, i)).alias("piece")))


def _possible_parts(name: Column) -> Column:
    """Every part that a name at most FARTHEST edits away can share with this one."""
    n, near = F.char_length(name), F.sequence(F.lit(-FARTHEST), F.lit(FARTHEST))
    lengths = F.filter(F.transform(near, lambda step: n + step), lambda length: length > 0)
    return F.array_distinct(F.flatten(F.transform(lengths, lambda length: F.flatten(F.transform(F.sequence(F.lit(0), F.lit(FARTHEST)), lambda i: F.transform(
        F.filter(near, lambda step: _bound(length, i) + step >= 0), lambda step: F.struct(length.alias("length"), i.alias("part"), F.substring(
            name, _bound(length, i) + step + 1, _bound(length, i + 1) - _bound(length, i)).alias("piece"))))))))


def resolve_port_names(port_ops: DataFrame, port_list: DataFrame) -> DataFrame:
    """Every port name of the feed with the distance to the nearest listed ports, their number, and the port if it is the only one."""
    names = port_ops.where("port_name IS NOT NULL").select("port_name").distinct().withColumn("folded", _folded("port_name"))
    listed = port_list.select("entry_id", F.explode(F.concat(F.array("port_name"), F.coalesce("other_names", F.array().cast("array<string>")))).alias("name"))
    entries = listed.where("name IS NOT NULL").select("entry_id", _folded("name").alias("entry_name")).where("entry_name <> ''").distinct()
    sought = names.where("folded <> ''").select("folded").distinct().select("folded", F.explode(_possible_parts(F.col("folded"))).alias("key"))
    offered = entries.select("entry_id", "entry_name", F.explode(_own_parts(F.col("entry_name"))).alias("key"))
    distance = F.levenshtein("folded", "entry_name", FARTHEST)
    near = sought.join(offered, (sought["key"] == offered["key"]) & (distance >= 0)).groupBy("folded", "entry_id").agg(F.min(distance).alias("distance"))
    # Of the ports at each distance their number and one of them, and then the nearest.
    found = near.groupBy("folded", "distance").agg(F.count(F.lit(1)).alias("candidates"), F.min("entry_id").alias("entry_id")).groupBy("folded").agg(
        F.min(F.struct("distance", "candidates", "entry_id")).alias("best")).select("folded", "best.*")
    place = ("port_code", "country_iso3", "latitude", "longitude", "timezone")
    only = found.withColumn("entry_id", F.when(F.col("candidates") == 1, F.col("entry_id")))
    return names.join(only, "folded", "left").join(port_list.select("entry_id", *place).dropDuplicates(["entry_id"]), "entry_id", "left").select(
        "port_name", "distance", F.coalesce("candidates", F.lit(0)).alias("candidates"), *place)
