"""Integer day and month keys and partition values derived from dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date: Column) -> Column:
    """YYYYMMDD as an int."""
    return (F.year(date) * 10000 + F.month(date) * 100 + F.dayofmonth(date)).cast("int")


def month_key(date: Column) -> Column:
    """YYYYMM as an int."""
    return (F.year(date) * 100 + F.month(date)).cast("int")


def day_partition(date: Column) -> Column:
    """Partition value 'YYYY-MM-DD'."""
    return F.date_format(date, "yyyy-MM-dd")


def month_partition(date: Column) -> Column:
    """Partition value 'YYYY-MM'."""
    return F.date_format(date, "yyyy-MM")


def key_to_date(key: Column) -> Column:
    """The date of a YYYYMMDD key; NULL when the key is not a real date."""
    return F.call_function("try_to_date", key.cast("string"), F.lit("yyyyMMdd"))


def month_ordinal(month: Column) -> Column:
    """Months since year 0 of a YYYYMM key, so that calendar months are consecutive integers."""
    return (F.floor(month / 100) * 12 + month % 100).cast("int")
