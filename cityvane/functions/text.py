"""Strict parsers for string columns in the feeds. Malformed input returns null and never raises.

Spark's built-in casts are too permissive for this: they accept ``1e3``, ``+4`` and ``.5``, and its CSV
reader parses ``12,5`` as 125.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    lit,
    nullif,
    replace,
    schema_of_variant,
    substr,
    when,
)
from pyspark.sql.types import StructField, StructType

from cityvane.functions.columns import as_column
from cityvane.schemas import CODE, TIMESTAMP, READING, TEXT

INTEGER_PATTERN = r" *+[0-9]{1,9}+ *+"
NUMBER_PATTERN = r" *+-?+[0-9]{1,12}+(?:\.[0-9]{1,6}+)?+ *+"
_ISO_MINUTE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}"


def matches_pattern(text: Column | str, pattern: str) -> Column:
    """Return whether ``text`` fully matches the regex ``pattern``."""
    return as_column(text).rlike(rf"^{pattern}\z")


def all_match_patterns(
    columns: Sequence[Column | str], patterns: Sequence[str]
) -> Column:
    """Check that each column matches its pattern, using one regex for speed. Patterns must not match a semicolon."""
    return matches_pattern(
        array_join(array(*columns), ";", null_replacement=""), ";".join(patterns)
    )


def integer(text: Column | str) -> Column:
    """Parse one to nine digits as an integer, allowing surrounding spaces and leading zeros."""
    text = as_column(text)
    return when(matches_pattern(text, INTEGER_PATTERN), text.try_cast("int"))


def number(text: Column | str) -> Column:
    """Parse an exact decimal with an optional minus sign, up to twelve integer digits and up to six decimal places."""
    text = as_column(text)
    return when(
        matches_pattern(text, NUMBER_PATTERN), text.try_cast(READING.simpleString())
    )


def parse_json_number(text: Column, variant: Column) -> Column:
    """Parse a JSON number, rounded to six decimal places, or a JSON string accepted by `number`.

    Inspecting ``variant`` is expensive, so its type is checked only when its string form, ``text``, is ambiguous.
    """
    value = text.try_cast(READING.simpleString())
    return when(text.isNull() | matches_pattern(text, NUMBER_PATTERN), value).when(
        schema_of_variant(variant) != "STRING", value
    )


def sum_numeric_strings(columns: Sequence[str]) -> Column:
    """Sum string columns as decimals; return null unless every value is a valid `number`."""
    total = reduce(
        operator.add,
        (col(column).try_cast(READING.simpleString()) for column in columns),
    )
    return when(all_match_patterns(columns, [NUMBER_PATTERN] * len(columns)), total)


def parse_comma_decimal(text: Column | str) -> Column:
    """Parse a decimal like `number`, also accepting a comma as the decimal separator."""
    return number(replace(text, lit(","), lit(".")))


def parse_iso_minute(text: Column | str) -> Column:
    """Parse a valid ``YYYY-MM-DDTHH:MM`` string as a timestamp without time zone."""
    return when(
        matches_pattern(text, _ISO_MINUTE_PATTERN), as_column(text).try_cast(TIMESTAMP)
    )


def parse_prefixed_code(text: Column | str, prefix_length: int = 3) -> Column:
    """Parse the integer after a fixed-length prefix, e.g. 3 from ``SN-03``."""
    return integer(substr(text, lit(prefix_length + 1)))


def blank_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, since delimited files cannot distinguish them from missing values."""
    return nullif(text, lit(""))


def parse_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the string columns listed in ``schema`` into their declared types; other columns pass through."""
    parsers = {CODE: integer, READING: number, TEXT: blank_to_null}

    def parse_field(field: StructField) -> Column:
        parser = parsers.get(field.dataType)
        return (
            parser(field.name) if parser else col(field.name).try_cast(field.dataType)
        )

    return df.withColumns({field.name: parse_field(field) for field in schema})
