"""Landed HTTP responses of the port, trade and weather feeds.

Each landed response is one row holding the request context and the raw body
text.  Bodies are parsed once with ``try_parse_json`` into a VARIANT (strict
JSON: a cut-off body or a bare NaN token does not parse) and unnested with
``posexplode``, so a response of any size is split into records by the
executors that read it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.functions.coerce import as_text

# ISO3 reporter codes and the numeric M49 codes the trade API expects for them.
REPORTER_M49 = {"USA": 842, "CHN": 156, "DEU": 276, "JPN": 392, "KOR": 410, "GBR": 826, "NLD": 528, "SGP": 702}
TRADE_FLOWS = ("M", "X")


def _request_param(request_key: Column, name: str) -> Column:
    """The value of ``name=...`` in an ``a=1&b=2`` request key; NULL when absent."""
    value = F.regexp_extract(request_key, f"(^|&){name}=([^&]*)", 2)
    return F.when(request_key.rlike(f"(^|&){name}="), value)


def select_requests(landed: DataFrame, param: str, values: Sequence[str] | None) -> DataFrame:
    """Responses whose request key has ``param`` set to one of ``values``; all responses when None."""
    if values is None:
        return landed
    return landed.where(_request_param(F.col("request_key"), param).isin(*values))


def parsed(landed: DataFrame, source: str) -> DataFrame:
    """Responses of one source with the parsed body ``v`` and an ``ok`` flag (200 and strict JSON)."""
    rows = landed.where(F.col("source") == source).withColumn("v", F.try_parse_json("body"))
    return rows.withColumn("ok", F.coalesce((F.col("http_status") == 200) & F.col("v").isNotNull(), F.lit(False)))


def _elements(container: Column) -> Column:
    """Array elements of a variant array; a lone object as a one-element array; else empty."""
    as_array = F.try_variant_get(container, "$", "array<variant>")
    is_object = F.schema_of_variant(container).startswith("OBJECT")
    return F.coalesce(as_array, F.when(is_object, F.array(container)), F.array().cast("array<variant>"))


def _explode_objects(rows: DataFrame, container: Column, keep: Sequence[str]) -> DataFrame:
    exploded = rows.select(*keep, F.posexplode(_elements(container)).alias("position", "record_v"))
    return (exploded.where(F.schema_of_variant("record_v").startswith("OBJECT"))
            .withColumn("position", F.col("position").cast("int"))
            .withColumn("record", F.to_json("record_v")))


def port_records(landed: DataFrame) -> DataFrame:
    """Port records with their request context and the parsed record ``record_v``."""
    rows = parsed(landed, "port_ops").where("ok")
    rows = rows.withColumn("port_id", _request_param(F.col("request_key"), "port_id"))
    return _explode_objects(rows, F.col("v"), ["response_id", "request_date", "port_id", "fetched_at"])


def read_port_payloads(landed: DataFrame, port_ids: Sequence[str] | None = None) -> DataFrame:
    """One row per port record: response_id, request_date, port_id, position, record (JSON text).

    ``port_ids`` keeps only the responses requested for those ports (default all).
    """
    rows = port_records(select_requests(landed, "port_id", port_ids))
    return rows.select("response_id", "request_date", "port_id", "position", "record")


def failed_responses(landed: DataFrame, source: str, must_be_object: bool = False) -> DataFrame:
    """Responses of a source that failed (not 200, no body) or whose body is unreadable."""
    rows = parsed(landed, source)
    bad = ~F.col("ok")
    if must_be_object:
        bad = bad | ~F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    return rows.where(bad).select("response_id", "source", "request_date", "request_key", "http_status")


def failed_counts_by_day(landed: DataFrame, source: str, must_be_object: bool = False) -> DataFrame:
    """Failed or unreadable responses per request_date."""
    return failed_responses(landed, source, must_be_object).groupBy("request_date").agg(
        F.count(F.lit(1)).alias("failed_responses"))


def selected_trade_responses(landed: DataFrame, first_month: dt.date, last_month: dt.date,
                    reporters: Sequence[str]) -> DataFrame:
    codes = [REPORTER_M49[r] for r in reporters if r in REPORTER_M49]
    rows = parsed(landed, "comtrade")
    month = F.trunc("request_date", "month")
    reporter = _request_param(F.col("request_key"), "reporter")
    flow = _request_param(F.col("request_key"), "flow")
    well_formed = F.col("request_key").rlike(r"^reporter=[0-9]+&flow=[^&]*$")
    return (rows.where(month.between(F.lit(first_month), F.lit(last_month)) & well_formed
                       & reporter.try_cast("int").isin(*codes) & flow.isin(*TRADE_FLOWS))
            .withColumn("reporter_m49", reporter.try_cast("int"))
            .withColumn("flow_code", flow))


def trade_records_of(landed: DataFrame, first_month: dt.date, last_month: dt.date | None = None,
                     reporters: Sequence[str] = ("USA",), hs_codes: Sequence[str] | None = None) -> DataFrame:
    """Trade records of the selected requests with the parsed record ``record_v``."""
    rows = selected_trade_responses(landed, first_month, last_month or first_month, reporters).where("ok")
    body_kind = F.schema_of_variant("v")
    container = F.when(body_kind.startswith("OBJECT"), F.try_variant_get("v", "$.data", "variant")).when(
        body_kind.startswith("ARRAY"), F.col("v"))
    data = F.try_variant_get(container, "$", "array<variant>")
    rows = rows.withColumn("_data", F.coalesce(data, F.array().cast("array<variant>")))
    exploded = rows.select("response_id", "request_date", "reporter_m49", "flow_code", "fetched_at",
                           F.posexplode("_data").alias("position", "record_v"))
    records = (exploded.where(F.schema_of_variant("record_v").startswith("OBJECT"))
               .withColumn("position", F.col("position").cast("int"))
               .withColumn("record", F.to_json("record_v")))
    if hs_codes is not None:
        records = records.where(as_text(F.try_variant_get("record_v", "$.cmdCode", "variant")).isin(*hs_codes))
    return records


def read_trade_payloads(landed: DataFrame, year: int, month: int, reporters: Sequence[str] = ("USA",),
                        hs_codes: Sequence[str] | None = None) -> DataFrame:
    """One row per trade record of one month: response_id, reporter_m49, flow_code, position, record."""
    first = dt.date(year, month, 1)
    return trade_records_of(landed, first, first, reporters, hs_codes).select(
        "response_id", "reporter_m49", "flow_code", "position", "record")


def failed_trade_responses(landed: DataFrame, first_month: dt.date, last_month: dt.date | None = None,
                           reporters: Sequence[str] = ("USA",)) -> DataFrame:
    """Selected trade responses that failed or are unreadable."""
    rows = selected_trade_responses(landed, first_month, last_month or first_month, reporters)
    return rows.where(~F.col("ok")).select("response_id", "source", "request_date", "request_key", "http_status")


def weather_observations(landed: DataFrame) -> DataFrame:
    """Weather observations with request context, fetch time and the parsed record ``record_v``."""
    rows = parsed(landed, "noaa").where(F.col("ok") & F.schema_of_variant("v").startswith("OBJECT"))
    rows = rows.withColumn("station_tag", _request_param(F.col("request_key"), "station_id"))
    results = F.coalesce(F.try_variant_get("v", "$.results", "array<variant>"), F.array().cast("array<variant>"))
    exploded = rows.select("response_id", "request_date", "station_tag", "fetched_at",
                           F.posexplode(results).alias("position", "record_v"))
    return (exploded.where(F.schema_of_variant("record_v").startswith("OBJECT"))
            .withColumn("position", F.col("position").cast("int"))
            .withColumn("record", F.to_json("record_v")))


def read_weather_payloads(landed: DataFrame, station_ids: Sequence[str] | None = None) -> DataFrame:
    """One row per weather observation: response_id, request_date, station_tag, position, record.

    ``station_ids`` keeps only the responses requested for those stations (default all).
    """
    rows = weather_observations(select_requests(landed, "station_id", station_ids))
    return rows.select("response_id", "request_date", "station_tag", "position", "record")


def landed_month_range(landed: DataFrame, source: str = "comtrade") -> tuple[dt.date, dt.date]:
    """First and last requested month of a source's landed responses (one aggregate row)."""
    row = (landed.where(F.col("source") == source)
           .agg(F.min(F.trunc("request_date", "month")).alias("lo"), F.max(F.trunc("request_date", "month")).alias("hi"))
           .first())
    if row is None or row["lo"] is None:
        today = dt.date.today().replace(day=1)
        return today, today
    return row["lo"], row["hi"]


def landed_day_range(landed: DataFrame, source: str) -> tuple[dt.date, dt.date]:
    """First and last requested day of a source's landed responses (one aggregate row)."""
    row = landed.where(F.col("source") == source).agg(
        F.min("request_date").alias("lo"), F.max("request_date").alias("hi")).first()
    if row is None or row["lo"] is None:
        today = dt.date.today()
        return today, today
    return row["lo"], row["hi"]
