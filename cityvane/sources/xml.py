"""Read XML documents of any size as one row per element.

Spark's XML reader processes each document in a single task. Documents too large for one task are therefore
read as text and split into fragments on the closing row tag, and their elements are parsed individually.
"""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    decode,
    every,
    explode,
    from_xml,
    lit,
    octet_length,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import StructType

from cityvane.functions.text import matches_pattern
from cityvane.sources.files import FileSystem

_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}
_FILE_PATH_COLUMN = "_metadata.file_path"
_NAMESPACE_PREFIX_PATTERN = r"(?:[^\s<>/:!?]++:)?"
_UNPARSED_SECTION_PATTERN = r"(?s:<!--.*?-->|<!\[CDATA\[.*?]]>|<\?.*?\?>)"
_ATTRIBUTES_PATTERN = r"""(?:[^<>"'/]++|"[^"]*+"|'[^']*+')*+"""
_DECLARED_ENCODING_PATTERN = re.compile(r"""<\?xml[^>]*\sencoding\s*=\s*["']([^"']+)""")
_SPLITTABLE_ENCODINGS = ("UTF-8", "ISO-8859-1", "US-ASCII")
_HEAD_BYTES = 1 << 18
_PIECE_BYTES = 1 << 24


def read_elements(
    spark: SparkSession, source: str, row_tag: str, schema: StructType
) -> DataFrame:
    """Read one row per ``row_tag`` element, ignoring namespace prefixes and parsing its children with ``schema``.

    Documents larger than ``spark.sql.files.maxPartitionBytes`` are split across tasks, in which case an element with
    malformed children does not affect other rows. Documents that cannot be split safely (e.g. compressed, UTF-16,
    with nested rows or with a row inside a comment) are streamed through a single task instead.
    """
    unsplit_df = (
        spark.read.schema(schema)
        .options(rowTag=row_tag, **_OPTIONS)
        .format("xml")
        .load(source)
    )
    split_dfs = []
    for (closing_tag, encoding), file_sizes in _find_large_documents(
        spark, source, row_tag
    ).items():
        fragments = _XmlFragments(spark, source, row_tag, closing_tag, encoding)
        if splittable_files := fragments.cut_cleanly(file_sizes):
            unsplit_df = unsplit_df.where(
                ~col(_FILE_PATH_COLUMN).isin(splittable_files)
            )
            split_dfs.append(fragments.rows(splittable_files, schema))
    return reduce(DataFrame.unionByName, split_dfs, unsplit_df)


def _find_large_documents(
    spark: SparkSession, source: str, row_tag: str
) -> dict[tuple[str, str], dict[str, int]]:
    """Return the text size in bytes of each file too large for one task, by first closing row tag and encoding."""
    max_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    large_files_df = (
        spark.read.format("binaryFile")
        .load(source)
        .where(col("_metadata.file_size") > max_bytes)
    )
    fs = FileSystem(spark)
    grouped_sizes = defaultdict(dict)
    for file, path, size in large_files_df.select(
        _FILE_PATH_COLUMN, "path", "length"
    ).collect():
        head = fs.head(path, _HEAD_BYTES)
        head_text = head.decode("utf-8-sig", errors="replace")
        tag_match = re.search(
            rf"</{_NAMESPACE_PREFIX_PATTERN}{re.escape(row_tag)}\s*>", head_text
        )
        encoding = (
            declared[1].upper()
            if (declared := _DECLARED_ENCODING_PATTERN.match(head_text))
            else "UTF-8"
        )
        if tag_match and encoding in _SPLITTABLE_ENCODINGS:
            grouped_sizes[tag_match[0], encoding][file] = size - len(
                BOM_UTF8
            ) * head.startswith(BOM_UTF8)
    return grouped_sizes


class _XmlFragments:
    """XML text split into fragments delimited by ``closing_tag``."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        row_tag: str,
        closing_tag: str,
        encoding: str,
    ) -> None:
        reader = spark.read.option(
            "mapreduce.input.linerecordreader.line.maxlength", _PIECE_BYTES
        )
        self._scan = reader.text(source, lineSep=closing_tag)
        self._closing = closing_tag
        self._closed = concat("value", lit(closing_tag))
        self._decoded = decode(self._closed.cast("binary"), encoding)
        tag = rf"{_NAMESPACE_PREFIX_PATTERN}{re.escape(row_tag)}(?=[\s/>])"
        self._no_row = rf"(?:[^<]++|<(?![!?]|/?{tag})|{_UNPARSED_SECTION_PATTERN})*+"
        self._next_row = rf"{self._no_row}(<{tag}{_ATTRIBUTES_PATTERN}(?:/>|>{self._no_row}</{tag}\s*>))"

    def cut_cleanly(self, file_sizes: Mapping[str, int]) -> list[str]:
        """Return the files in which every split falls on a row boundary.

        The reader skips fragments over the maximum line length, so fragment sizes must also sum to the file size.
        """
        ends_row = matches_pattern(self._closed, f"(?:{self._next_row})++")
        is_tail = when(
            ~ends_row, matches_pattern("value", f"(?:{self._next_row})*+{self._no_row}")
        )
        fragments_df = self._scan.where(
            col(_FILE_PATH_COLUMN).isin(list(file_sizes))
        ).select(
            col(_FILE_PATH_COLUMN).alias("file"),
            octet_length(self._closed).alias("size"),
            is_tail.alias("is_tail"),
        )
        totals = (
            fragments_df.groupBy("file")
            .agg(F.sum("size"), (count("is_tail") == 1) & every("is_tail"))
            .collect()
        )
        return [
            file
            for file, size, valid in totals
            if valid and size == file_sizes[file] + len(self._closing.encode())
        ]

    def rows(self, files: list[str], schema: StructType) -> DataFrame:
        """Parse the rows of files that passed the `cut_cleanly` check."""
        element_xml = explode(
            regexp_extract_all(self._decoded, lit(rf"\G{self._next_row}"))
        )
        elements_df = self._scan.where(col(_FILE_PATH_COLUMN).isin(files)).withColumn(
            "value", element_xml
        )
        parsed_df = elements_df.withColumn("value", from_xml("value", schema, _OPTIONS))
        return parsed_df.select("value.*", *parsed_df.columns[1:])
