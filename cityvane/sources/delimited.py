"""Read delimited files, resolving columns by header name.

Spark applies an explicit schema to a CSV file by position, so reordered source columns would silently
swap values. To avoid this, files are grouped by header line and each group gets its own read schema.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from cityvane.schemas import TEXT
from cityvane.sources.files import FileSystem
from cityvane.sources.tables import empty_table

SOURCE_FILE = "source_file"
PART_BYTES = 16 << 20

_NONCHARACTER = "\uffff"
_PART_FILE_PATTERN = re.compile(r"/part-\d+-([0-9a-f-]{36})[^/]*$")


class MissingColumnsError(ValueError):
    """Raised when a file's header is missing required columns."""


@dataclass(frozen=True)
class Dialect:
    """Format options for a delimited file.

    ``headers`` maps source headers to column names where they differ by more than case.
    ``quoted_breaks`` allows multiline quoted values, but makes files non-splittable.
    ``keeps_empty`` reads a quoted empty value as an empty string instead of null.
    """

    separator: str = ","
    encoding: str = "UTF-8"
    quoted_breaks: bool = False
    keeps_empty: bool = False
    headers: Mapping[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str | bool]:
        """Return Spark CSV read/write options that preserve quotes and surrounding whitespace."""
        return {
            "header": True,
            "sep": self.separator,
            "encoding": self.encoding,
            "multiLine": self.quoted_breaks,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def reader_options(self) -> dict[str, str | bool]:
        """Return `options`, adding a null sentinel to preserve empty strings if ``keeps_empty`` is set."""
        return self.options() | (
            {"nullValue": _NONCHARACTER} if self.keeps_empty else {}
        )

    def split(self, header_line: str) -> list[str]:
        """Parse a header line into raw header names."""
        return next(
            csv.reader(
                [header_line.removeprefix("\N{BYTE ORDER MARK}")],
                delimiter=self.separator,
            )
        )

    def column_name(self, header: str) -> str:
        """Map a raw header to its canonical column name."""
        normalized = header.strip().lower()
        return next(
            (
                name
                for alias, name in self.headers.items()
                if alias.lower() == normalized
            ),
            normalized,
        )

    def in_parts(
        self, blocks: Iterable[bytes], part_bytes: int = PART_BYTES
    ) -> Iterator[tuple[int, bytes]]:
        """Assign line-aligned blocks to parts of about ``part_bytes``, yielding ``(part number, block)`` pairs.

        Each part repeats the header and never ends inside a quoted value, so it can be read as a standalone file.
        """
        # A quote opens a value only at the start of a field.
        delimiters = re.escape(self.separator.encode(self.encoding)[-1:]) + rb"\n"
        balanced_quotes = re.compile(
            rb'(?:[^"]++|(?<=[^%b])"|"(?:[^"]++|"")*+")*+' % delimiters
        )
        part, size, header, in_quotes = 0, 0, b"", False
        is_splittable = "\n".encode(self.encoding) == b"\n"
        for block in blocks:
            if is_splittable and header and size >= part_bytes and not in_quotes:
                part, size = part + 1, 0
                yield part, header
            header = header or next(
                (line for line in block.split(b"\n") if line.strip()), b""
            )
            in_quotes = self.quoted_breaks and not balanced_quotes.fullmatch(
                b'"' * in_quotes + block
            )
            size += len(block)
            yield part, block


def _group_files_by_header(
    fs: FileSystem, paths: Iterable[str], encoding: str
) -> dict[str, list[str]]:
    """Group paths by header line. Part files from the same Spark write share a header, so it is read only once."""
    paths_by_write = defaultdict(list)
    for path in paths:
        match = _PART_FILE_PATTERN.search(path)
        paths_by_write[match[1] if match else path].append(path)
    paths_by_header = defaultdict(list)
    for parts in paths_by_write.values():
        if header := next(
            filter(None, (fs.first_line(part, encoding) for part in parts)), None
        ):
            paths_by_header[header] += parts
    return paths_by_header


def _scan(
    spark: SparkSession,
    paths: list[str],
    headers: list[str],
    schema: StructType,
    dialect: Dialect,
) -> DataFrame:
    names = [dialect.column_name(header) for header in headers]
    if missing := [name for name in schema.names if name not in names]:
        raise MissingColumnsError(f"{paths[0]} has no column {', '.join(missing)}")
    fields, projection = [], {}
    for position, (header, name) in enumerate(zip(headers, names)):
        if name in schema.names and name not in projection:
            fields.append(StructField(header, schema[name].dataType))
            projection[name] = col(f"`{header}`").alias(name)
        else:
            fields.append(
                StructField(
                    header if name and names.count(name) == 1 else f"unused_{position}",
                    TEXT,
                )
            )
    df = (
        spark.read.schema(StructType(fields))
        .options(**dialect.reader_options())
        .csv(paths)
    )
    return df.select(
        *map(projection.get, schema.names),
        col("_metadata.file_path").alias(SOURCE_FILE),
    )


def read_by_header(
    spark: SparkSession, paths: Iterable[str], schema: StructType, dialect: Dialect
) -> DataFrame:
    """Read the ``schema`` columns from ``paths`` regardless of column order, adding a `SOURCE_FILE` column."""
    groups = _group_files_by_header(FileSystem(spark), paths, dialect.encoding)
    if not groups:
        return empty_table(spark, StructType([*schema, StructField(SOURCE_FILE, TEXT)]))
    dfs = (
        _scan(spark, group, dialect.split(line), schema, dialect)
        for line, group in groups.items()
    )
    return reduce(DataFrame.unionByName, dfs)
