"""Readers for published source files. Feed values are returned as raw strings; `operators.feeds` casts them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityvane import schemas
from cityvane.sources.delimited import SOURCE_FILE, Dialect, read_by_header
from cityvane.sources.files import FileSystem
from cityvane.sources.xml import read_elements

# Delimiters, encodings and header mappings for the source files.
HOURLY_DIALECT = Dialect(separator=";")
NOISE_DIALECT = Dialect(
    separator=";",
    encoding="ISO-8859-1",
    headers={
        "NMT": "nmt",
        "Año": "anio",
        "Mes": "mes",
        "Dia": "dia",
        "Tipo": "tipo",
        "LAeq": "laeq",
        "L1": "las01",
        "L10": "las10",
        "L50": "las50",
        "L90": "las90",
        "L99": "las99",
    },
)
CATALOG_DIALECT = Dialect(
    separator=";", quoted_breaks=True, headers={"FECHA ALTA": "fecha_alta"}
)
XML_ROW_TAG = "Dato_Horario"

_HOURLY_SCHEMA = schemas.text_schema(*schemas.HOURLY_KEYS, *schemas.HOURS)
_NOISE_SCHEMA = schemas.text_schema(*schemas.NOISE_KEYS, *schemas.NOISE_LEVELS)


def _list_source_files(spark: SparkSession, source: str) -> list[str]:
    if paths := FileSystem(spark).data_files(source):
        return paths
    raise FileNotFoundError(f"No published file at {source}")


def read_hourly(
    spark: SparkSession, source: str, dialect: Dialect = HOURLY_DIALECT
) -> DataFrame:
    """Read the key and hour columns of air or weather files, plus the source file path. Validity flags are skipped."""
    return read_by_header(
        spark, _list_source_files(spark, source), _HOURLY_SCHEMA, dialect
    )


def read_hourly_xml(spark: SparkSession, source: str) -> DataFrame:
    """Read the `read_hourly` columns from the XML feed, regardless of namespace prefix or child element order.

    Child elements are read as strings so that one malformed value does not invalidate the whole record.
    """
    return read_elements(spark, source, XML_ROW_TAG, _HOURLY_SCHEMA)


def read_noise(
    spark: SparkSession, source: str, dialect: Dialect = NOISE_DIALECT
) -> DataFrame:
    """Read the cumulative noise file, mapping its headers to canonical column names."""
    return read_by_header(
        spark, _list_source_files(spark, source), _NOISE_SCHEMA, dialect
    ).drop(SOURCE_FILE)


def read_noise_catalog(
    spark: SparkSession, source: str, dialect: Dialect = CATALOG_DIALECT
) -> DataFrame:
    """Read the noise station catalog."""
    catalog_schema = schemas.TABLES["noise_catalog"]
    return read_by_header(
        spark, _list_source_files(spark, source), catalog_schema, dialect
    ).drop(SOURCE_FILE)
