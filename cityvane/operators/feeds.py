"""Parse raw feed strings into typed columns. Unparseable values become null, and their rows are retained."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    date_sub,
    format_string,
    from_json,
    get,
    get_json_object,
    inline,
    lit,
    posexplode,
    transform,
    trim,
    try_variant_get,
    when,
    xxhash64,
)

from cityvane.functions import text
from cityvane.functions.calendar import (
    date_from_parts,
    date_from_string_parts,
    parse_date_strict,
)
from cityvane.functions.columns import evaluate_once
from cityvane.schemas import DISTRICT_VARIABLES, HOURS, NOISE_LEVELS

# The weather service publishes each day's data with a lag of this many days.
SERVICE_DELAY_DAYS = 2

_TIME_FIELD_SCHEMA = "time: array<string>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_hourly_keys(raw: DataFrame) -> DataFrame:
    """Parse the integer codes and ``measure_date`` of air or weather rows, leaving hour columns as strings."""
    integer_cols = {
        name: text.integer(name)
        for name in ("estacion", "magnitud", "ano", "mes", "dia")
    }
    return raw.withColumns(
        {**integer_cols, "measure_date": date_from_string_parts("ano", "mes", "dia")}
    )


def parse_hourly_lines(raw: DataFrame) -> DataFrame:
    """Apply `parse_hourly_keys` and parse the hour columns as decimals."""
    return parse_hourly_keys(raw).withColumns(
        {hour: text.number(hour) for hour in HOURS}
    )


def with_measure_date(df: DataFrame) -> DataFrame:
    """Add ``measure_date`` to air or weather rows whose year, month and day are integers."""
    return df.withColumn("measure_date", date_from_parts("ano", "mes", "dia"))


def parse_noise_lines(raw: DataFrame) -> DataFrame:
    """Parse noise rows into an integer ``nmt``, decimal levels and a ``measure_date``."""
    parsed_cols = {level: text.parse_comma_decimal(level) for level in NOISE_LEVELS}
    parsed_cols.update(
        nmt=text.integer("nmt"),
        measure_date=date_from_string_parts("anio", "mes", "dia"),
    )
    return raw.withColumns(parsed_cols).drop("anio", "mes", "dia")


def parse_noise_stations(catalog: DataFrame) -> DataFrame:
    """Parse the station codes and commissioning dates in the noise station catalog."""
    return catalog.select(
        text.parse_prefixed_code("nmt").alias("station_code"),
        "nombre",
        parse_date_strict("fecha_alta", "dd/MM/yyyy").alias("commissioned_on"),
        "latitud",
        "longitud",
    )


def _parse_body_with_sentinel(element_type: str) -> Column:
    """Parse the body followed by a sentinel (``seal``) as a JSON array of ``element_type``.

    Spark stops reading after one JSON value. The sentinel is the second element only if the body is exactly one value.
    """
    wrapped_body = concat(
        lit("["), "body", lit(',{"seal":'), xxhash64("body"), lit("}]")
    )
    return from_json(wrapped_body, f"array<{element_type}>", _STRICT_JSON_OPTIONS)


def _parse_hourly_object(fields: str) -> Column:
    """Parse ``fields`` from the body's ``hourly`` object, returning null if the body is not valid JSON."""
    parsed = array(
        _parse_body_with_sentinel(f"struct<hourly: struct<{fields}>, seal: long>")
    )
    return transform(
        parsed,
        lambda pair: when(get(pair, 1).seal == xxhash64("body"), get(pair, 0).hourly),
    )[0]


def parse_district_hours(responses: DataFrame) -> DataFrame:
    """Explode each response into one row per entry of its time array, with the variable values at the same index."""
    source_cols = ["file_date", "district"]
    fields = ", ".join(
        [_TIME_FIELD_SCHEMA, *(f"{name}: variant" for name in DISTRICT_VARIABLES)]
    )
    # Unpack with a generator so the body is parsed once rather than once per array.
    series = responses.select(*source_cols, inline(array(_parse_hourly_object(fields))))
    string_arrays = (
        coalesce(col(name).try_cast("array<string>"), array()).alias(name)
        for name in DISTRICT_VARIABLES
    )
    entries = F.slice(arrays_zip("time", *string_arrays), 1, array_size("time"))
    hourly = series.select("*", posexplode(entries).alias("position", "written"))

    def parse_variable(name: str) -> Column:
        entry = try_variant_get(
            name, concat(lit("$["), "position", lit("]")), "variant"
        )
        return text.parse_json_number(col("written")[name], entry).alias(name)

    return hourly.select(
        *source_cols,
        text.parse_iso_minute("written.time").alias("obs_time"),
        *map(parse_variable, DISTRICT_VARIABLES),
    )


def failed_districts(responses: DataFrame) -> DataFrame:
    """Return the responses that contain no hourly data, with the failure reason."""
    sentinel = get_json_object(get(_parse_body_with_sentinel("string"), 1), "$.seal")
    reason = (
        when(array_size(_parse_hourly_object(_TIME_FIELD_SCHEMA).time) > 0, None)
        .when(text.blank_to_null(trim("body")).isNull(), "no_body")
        .when(sentinel == xxhash64("body").cast("string"), "no_hours")
        .otherwise("invalid_json")
    )
    with_reason = responses.select(
        "file_date", "response_id", "district", evaluate_once(reason).alias("reason")
    )
    return with_reason.dropna(subset="reason")


def build_request_url(endpoint: str, run_date: Column) -> Column:
    """Build a run's weather service URL from the ``latitude`` and ``longitude`` (degrees west) columns."""
    request_date = date_sub(run_date, SERVICE_DELAY_DAYS).cast("string")
    query = (
        "?latitude=%.7f&longitude=%.7f&start_date=%s&end_date=%s&hourly="
        + ",".join(DISTRICT_VARIABLES)
    )
    coordinates = col("latitude").cast("double"), (-col("longitude")).cast("double")
    return concat(
        lit(endpoint), format_string(query, *coordinates, request_date, request_date)
    )


def build_district_requests(
    districts: DataFrame, endpoint: str, run_date: date
) -> DataFrame:
    """Build one request per distinct district and centre for the run on ``run_date``."""
    centres = districts.select("district", "latitude", "longitude").distinct()
    run_date_col = lit(run_date)
    return centres.select(
        "district",
        date_sub(run_date_col, SERVICE_DELAY_DAYS).alias("request_date"),
        build_request_url(endpoint, run_date_col).alias("url"),
    )
