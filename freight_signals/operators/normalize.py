"""Normalization of feed records into typed raw-lake rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freight_signals.functions.coerce import as_string, as_text, field, has_key, to_double, to_int, to_timestamp
from freight_signals.functions.scoring import storm_flag

DOUBLE_FIELDS = ("teu_total", "avg_vessel_wait_hours", "terminal_dwell_days", "rail_dwell_days", "truck_turn_time_min")


def conform_port_fields(record: Column) -> list[Column]:
    """The typed port measures and timestamps of a record, in lake column order (without date and name)."""
    def dbl(name: str) -> Column:
        return to_double(field(record, name)).alias(name)
    count = F.when(~has_key(record, "source_record_count"), F.lit(1)).otherwise(
        to_int(field(record, "source_record_count")))
    return [
        dbl("teu_total"),
        to_int(field(record, "vessel_calls")).alias("vessel_calls"),
        dbl("avg_vessel_wait_hours"), dbl("terminal_dwell_days"), dbl("rail_dwell_days"), dbl("truck_turn_time_min"),
        count.cast("int").alias("source_record_count"),
        to_timestamp(field(record, "source_min_ts")).alias("source_min_ts"),
        to_timestamp(field(record, "source_max_ts")).alias("source_max_ts"),
    ]


def conform_to_schema(records: DataFrame) -> DataFrame:
    """Port records coerced to the lake types; bad values become NULL, no row is dropped.

    A missing record count stays NULL here; the default of 1 belongs to
    ``normalize_port_ops``.
    """
    r = F.col("record_v")
    fields = conform_port_fields(r)
    fields[6] = to_int(field(r, "source_record_count")).alias("source_record_count")
    return records.select("response_id", "position", *fields)


def port_name(record: Column) -> Column:
    """'port_name' when the key is present (null stays NULL), else 'port', else ''."""
    return (F.when(has_key(record, "port_name"), as_text(field(record, "port_name")))
            .when(has_key(record, "port"), as_text(field(record, "port")))
            .otherwise(F.lit("")))


def normalize_port_ops(records: DataFrame) -> DataFrame:
    """Typed raw-lake port rows stamped with the requested day; one row per record."""
    r = F.col("record_v")
    return records.select(F.col("request_date").alias("date"), port_name(r).alias("port_name"),
                          *conform_port_fields(r))


def _integer_valued(value: Column) -> Column:
    """int(value) for a JSON integer, an integral number or digit text; else NULL."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    text = F.try_variant_get(value, "$", "string")
    is_num = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return (F.when(is_num & (number == F.floor(number)), number.try_cast("bigint"))
            .when((kind == "STRING") & text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("bigint")))


def normalize_trade(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed raw-lake trade rows; records without a usable period are dropped.

    period = refYear * 100 + refMonth when both are integer-valued, else the
    integer ``period`` field.  Flow 'M' is an import and anything else an
    export.  NaN, junk and missing measures are NULL; a null or missing code
    or unit is ''.  Columns named in ``keep`` are carried through.
    """
    r = F.col("record_v")
    year = _integer_valued(field(r, "refYear"))
    month = _integer_valued(field(r, "refMonth"))
    period = F.coalesce(F.try_add(F.try_multiply(year, F.lit(100)), month), _integer_valued(field(r, "period")))
    flow = as_string(field(r, "flowCode"))

    def measure(name: str) -> Column:
        v = to_double(field(r, name), nan_text=False)
        return F.when(~F.isnan(v), v)

    rows = records.select(
        period.try_cast("int").alias("period"),
        as_text(field(r, "reporterISO")).alias("reporter_iso3"),
        as_text(field(r, "partnerISO")).alias("partner_iso3"),
        F.coalesce(as_text(field(r, "cmdCode")), F.lit("")).alias("hs_code"),
        F.when(flow == "M", "import").otherwise("export").alias("trade_flow"),
        measure("primaryValue").alias("trade_value_usd"),
        measure("netWgt").alias("net_weight_kg"),
        measure("qty").alias("quantity"),
        F.coalesce(as_text(field(r, "qtyUnitAbbr")), F.lit("")).alias("quantity_unit"),
        *keep,
    )
    return rows.where(F.col("period").isNotNull())


def aggregate_events(rows: DataFrame) -> DataFrame:
    """Per (file day, country, code): line count and mean of non-NULL tones; NULL countries dropped."""
    return (rows.where(F.col("country_iso3").isNotNull())
            .groupBy(F.col("file_date").alias("date"), "country_iso3", "event_code")
            .agg(F.count(F.lit(1)).cast("int").alias("event_count"), F.avg("avg_tone").alias("avg_tone")))


def normalize_events(records: DataFrame) -> DataFrame:
    """Typed raw-lake event rows from aggregated event records."""
    country = F.col("country_iso3")
    tone = F.col("avg_tone").cast("double")
    return records.select(
        F.col("date").cast("date").alias("date"),
        country.alias("country_iso3"),
        F.coalesce(F.col("event_code"), F.lit("")).alias("event_code"),
        F.coalesce(F.col("event_count").cast("int"), F.lit(0)).alias("event_count"),
        F.when(~F.isnan(tone), tone).alias("avg_tone"),
    )


def pivot_weather(observations: DataFrame) -> DataFrame:
    """One row per (request day, station tag) with the last non-NULL value of each measure.

    Observation order is (fetched_at, response_id, position).  The station
    name comes from the first observation (its id when that observation has
    no name key).  Both are exact aggregates (``min_by`` / ``max_by`` over an
    order key), so they hold after any shuffle and take partial aggregation.
    """
    r = F.col("record_v")
    order = F.struct("fetched_at", "response_id", "position")
    kind = as_string(field(r, "datatype"))
    value = to_double(field(r, "value"))
    name = F.when(has_key(r, "station_name"), as_text(field(r, "station_name"))).otherwise(F.col("station_tag"))

    def last_of(datatype: str) -> Column:
        usable = (kind == datatype) & value.isNotNull()
        return F.max_by(F.when(usable, value), F.when(usable, order))

    grouped = observations.groupBy(F.col("request_date").alias("date"), F.col("station_tag").alias("station_id")).agg(
        F.min_by(F.struct(name.alias("n")), order).getField("n").alias("station_name"),
        last_of("TAVG").alias("temp_avg_c"),
        last_of("PRCP").alias("precipitation_mm"),
        last_of("AWND").alias("wind_avg_mps"),
    )
    return grouped.withColumn("storm_flag", storm_flag(F.col("wind_avg_mps"), F.col("precipitation_mm")))


def flag_storms(weather: DataFrame) -> DataFrame:
    """Each weather row with its storm flag recomputed from wind and precipitation."""
    return weather.select("date", "station_id", "wind_avg_mps", "precipitation_mm",
                          storm_flag(F.col("wind_avg_mps"), F.col("precipitation_mm")).alias("storm"))
