"""Small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ke li mo nu pra sté tü vo wi xa zen qua dor fi gu".split()
_CORPUS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "turn",
    "plan",
    "address",
    "id",
    "others",
    "annotation",
    "fingerprint",
    "Score",
    "a.b",
)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(count)]


def generate_text(seed: int, num_words: int = 80) -> str:
    return " ".join(words(seed, num_words))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty and very long texts, null ids, an id with two texts and a duplicate row."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, generate_text(9004, 60_000)),
        (9005, "x" * 5000),
        (9006, "ÉLAN Élan élan \U0001f600 nul\x00byte"),
        (None, generate_text(9007)),
        (None, None),
        (9008, generate_text(9008)),
        (9008, generate_text(9008)),
        (9008, generate_text(9009)),
        (-(2**63), "one"),
    ]


def make_duplicate_heavy_rows() -> list[tuple]:
    """Return many duplicate (id, text) rows from two sources, plus a few rows that share passages with them."""
    rows_to_duplicate = [
        (5, f"{generate_text(1)} {generate_text(2)}"),
        (5, generate_text(3)),
        (None, generate_text(4)),
        (None, None),
        (None, ""),
    ]
    overlapping_rows = [
        (4, generate_text(1), "a"),
        (5, generate_text(2), "a"),
        (6, f"{generate_text(2)} {generate_text(5)}", "a"),
    ]
    return [
        (*row, source) for row in rows_to_duplicate for source in "ab" * 100
    ] + overlapping_rows


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text[, source]) rows and add the `CONFLICTING_COLUMNS`."""
    table = pa.Table.from_pylist(
        [dict(zip(_CORPUS_SCHEMA.names, row)) for row in rows], _CORPUS_SCHEMA
    )
    docs = spark.createDataFrame(table).repartition(3)
    return docs.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def id_order(doc_id: int | None) -> int:
    return 2**63 - 1 if doc_id is None else doc_id
