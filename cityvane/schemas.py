"""Explicit schemas for the input tables, landed files and warehouse."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
CODE = IntegerType()
ID = LongType()
DAY = DateType()
TIMESTAMP = TimestampNTZType()
READING = DecimalType(18, 6)
DAILY_MEAN = DecimalType(18, 2)
MEASURE = DecimalType(10, 2)
DEGREES = DecimalType(9, 7)

HOURLY_FEEDS = ("air", "weather")
FEEDS = (*HOURLY_FEEDS, "noise", "district")

# Column names as they appear in the source feeds.
HOURS = tuple(f"h{hour:02d}" for hour in range(1, 25))
FLAGS = tuple(f"v{hour:02d}" for hour in range(1, 25))
HOURLY_KEYS = ("estacion", "magnitud", "punto_muestreo", "ano", "mes", "dia")
HOURLY_TEXT_COLUMNS = (
    *HOURLY_KEYS,
    *(name for pair in zip(HOURS, FLAGS) for name in pair),
)
NOISE_KEYS = ("nmt", "anio", "mes", "dia", "tipo")
NOISE_LEVELS = ("laeq", "las01", "las10", "las50", "las90", "las99")
DISTRICT_VARIABLES = (
    "snowfall",
    "snow_depth",
    "cloud_cover",
    "soil_temperature_0_to_7cm",
    "soil_moisture_0_to_7cm",
    "terrestrial_radiation",
)
ARTICLE_FIELDS = ("title", "link", "description", "journal")

FACT_KEY = ("metric_id", "station_id", "measure_date")


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_schema(*names: str) -> StructType:
    """Build a schema of string columns."""
    return schema(**dict.fromkeys(names, TEXT))


# The star schema. Longitudes are stored as positive degrees west.
DIM_METRIC = schema(metric_id=ID, metric_name=TEXT)
DIM_STATION = schema(
    station_id=ID,
    station_name=TEXT,
    district_name=TEXT,
    longitude=DEGREES,
    latitude=DEGREES,
)
FACT_MEASURE = schema(
    measure_id=ID, metric_id=ID, station_id=ID, measure=MEASURE, measure_date=DAY
)

# Files in the raw and rich zones. The file date is encoded in the path, not stored as a column.
LANDED_HOURLY = schema(
    estacion=CODE,
    magnitud=CODE,
    punto_muestreo=TEXT,
    ano=CODE,
    mes=CODE,
    dia=CODE,
    **dict.fromkeys(HOURS, READING),
)
LANDED_NOISE = schema(
    landed_on=DAY, nmt=CODE, tipo=TEXT, **dict.fromkeys(NOISE_LEVELS, READING)
)
LANDED_DISTRICT = schema(
    district=TEXT, obs_time=TIMESTAMP, **dict.fromkeys(DISTRICT_VARIABLES, READING)
)
LANDED_NEWS = schema(**dict.fromkeys(ARTICLE_FIELDS, TEXT), http_status=CODE)
FETCHED_PAGES = schema(
    fetch_id=ID,
    page_kind=TEXT,
    url=TEXT,
    journal=TEXT,
    attempts=CODE,
    http_status=CODE,
    html=TEXT,
)
FAILED_PAGES = schema(
    page_kind=TEXT, url=TEXT, attempts=CODE, http_status=CODE, error=TEXT
)
FAILED_DISTRICTS = schema(response_id=ID, district=TEXT, reason=TEXT)
FAILED_FRONT_PAGES = schema(fetch_id=ID, journal=TEXT, url=TEXT, http_status=CODE)
WEEKLY_FACTS = schema(
    feed=TEXT, metric_id=ID, station_id=ID, measure=DAILY_MEAN, measure_date=DAY
)
SCORED_NEWS = schema(
    **dict.fromkeys(ARTICLE_FIELDS, TEXT), news_date=DAY, sentiment=FloatType()
)

TABLES = {
    "dim_metric": schema(
        metric_id=ID,
        metric_name=TEXT,
        feed=TEXT,
        metric_code=TEXT,
        vmin=MEASURE,
        vmax=MEASURE,
    ),
    "dim_station": DIM_STATION,
    "station_codes": schema(feed=TEXT, station_code=TEXT, station_id=ID),
    "hourly_feed": schema(
        feed=TEXT, file_date=DAY, **dict.fromkeys(HOURLY_TEXT_COLUMNS, TEXT)
    ),
    "noise_feed": schema(line_no=ID, **dict.fromkeys(NOISE_KEYS + NOISE_LEVELS, TEXT)),
    "noise_catalog": schema(
        nmt=TEXT,
        nombre=TEXT,
        fecha_alta=TEXT,
        latitud=DoubleType(),
        longitud=DoubleType(),
    ),
    "district_responses": schema(
        response_id=ID,
        district=TEXT,
        latitude=DEGREES,
        longitude=DEGREES,
        file_date=DAY,
        body=TEXT,
    ),
    "fact_measure": FACT_MEASURE,
    "map_lookups": schema(
        lookup_id=ID, metric_id=ID, measure_date=DAY, lat=DoubleType(), lon=DoubleType()
    ),
    "news_pages": schema(
        fetch_id=ID,
        run_date=DAY,
        fetched_at=TIMESTAMP,
        page_kind=TEXT,
        journal=TEXT,
        url=TEXT,
        http_status=CODE,
        html=TEXT,
    ),
    "news_landed": schema(
        file_date=DAY, **dict.fromkeys(ARTICLE_FIELDS, TEXT), autor=TEXT
    ),
    "news_store": SCORED_NEWS,
}
