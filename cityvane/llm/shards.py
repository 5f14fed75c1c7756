"""Hash-partition a corpus into bounded shards for operators that compare positions across documents.

These operators emit about one record per word, too many to shuffle as individual rows with a document id. Instead,
texts are shuffled once by shard, and each position is an offset within its shard. Records sent from one shard to
another are batched into a single message row, and each step is a grouped or cogrouped Arrow function. Spark reuses
the text shuffle across all steps. Every step depends only on the set of its input rows, so failed tasks are safe
to retry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cityvane.llm.arrays import (
    groups,
    find_segment_indices,
    find_true_runs,
    merge_spans,
)
from cityvane.llm.corpus import Columns, id_order, columns_except, unique_column_name
from cityvane.llm.words import byte_strings, utf8_bytes
from cityvane.operators.joins import join_summary
from cityvane.session import materialize

# With more shards than words per shard, messages degrade to single records. Above half a terabyte, shard size therefore
# grows with the square root of the corpus size, up to the upper bound. A task needs about 30x its shard size in memory.
_SHARD_BYTES_RANGE = (4 << 20, 64 << 20)
_TEXT_BYTES_PER_MESSAGE = 32

# Per-row overhead, excluding the text.
_ROW_BYTES = 32

# Two identical rows are enough to mark their text as a duplicate; additional copies do not change the result.
_REPRESENTATIVES_PER_GROUP = 2

_MESSAGE_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "kind": pa.string(),
        "records": pa.binary(),
        "texts": pa.list_(pa.binary()),
        "sender": pa.int64(),
    }
)


class MessageType:
    """Record schema for one message type: NumPy-typed fields and an optional byte string per record."""

    def __init__(self, kind: str, **fields: str) -> None:
        self.kind = kind
        self.layout = np.dtype(list(fields.items()))

    def pack(
        self,
        addresses: np.ndarray | int,
        texts: pa.Array | None = None,
        **fields: np.ndarray,
    ) -> pa.Table:
        """Serialize the records into one message row per destination address."""
        records = np.rec.fromarrays(
            [fields[name] for name in self.layout.names], self.layout
        )
        addresses = np.broadcast_to(addresses, len(records)).astype(np.int64)
        order = np.argsort(addresses, kind="stable")
        offsets = np.append(groups(addresses[order])[0], len(records))
        packed = np.frombuffer(
            records.view(f"V{self.layout.itemsize}", np.ndarray)[order], np.uint8
        )
        num_rows = len(offsets) - 1
        columns = [
            addresses[order[offsets[:-1]]],
            pa.repeat(self.kind, num_rows),
            byte_strings(packed, offsets * self.layout.itemsize),
            (
                pa.nulls(num_rows)
                if texts is None
                else pa.ListArray.from_arrays(offsets, texts.take(order))
            ),
        ]
        return pa.table(columns, _MESSAGE_SCHEMA.remove(len(columns)))

    def among(self, messages: pa.Table) -> pa.Table:
        """Filter ``messages`` to those of this type."""
        return messages.filter(pc.equal(messages["kind"], self.kind))

    def unpack(self, messages: pa.Table) -> SimpleNamespace:
        """Deserialize the records of this type into one array per field, plus ``sender`` and ``texts``."""
        matching = self.among(messages)
        packed, offsets = utf8_bytes(matching["records"])
        records = packed.view(self.layout)
        return SimpleNamespace(
            sender=np.repeat(
                matching["sender"].to_numpy(), np.diff(offsets) // self.layout.itemsize
            ),
            texts=matching["texts"].combine_chunks().flatten(),
            **{name: records[name].copy() for name in self.layout.names},
        )


# A span to remove from the destination shard.
SPAN_MESSAGE = MessageType("span", start="u4", end="u4")


def pack_local_spans(address: int, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    """Merge a shard's local spans into a `SPAN_MESSAGE` addressed to the same shard, for use in its final step."""
    starts, ends = merge_spans(starts, ends)
    return SPAN_MESSAGE.pack(address, start=starts, end=ends)


def build_span_lists(removal_mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the maximal removed spans of each text delimited by ``offsets``, relative to the start of that text."""
    starts, ends = find_true_runs(removal_mask, offsets)
    text_starts = offsets[find_segment_indices(offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), spans)


def remove_masked_bytes(
    data: np.ndarray, offsets: np.ndarray, removal_mask: np.ndarray
) -> pa.Array:
    """Return the texts delimited by ``offsets``, without the bytes flagged in ``removal_mask``."""
    starts, ends = find_true_runs(removal_mask, offsets)
    cumulative_removed = np.append(0, np.cumsum(ends - starts))
    return byte_strings(
        data[~removal_mask],
        offsets - cumulative_removed[np.searchsorted(starts, offsets)],
    )


@dataclass(frozen=True)
class Shard:
    """One shard's documents, sorted by id, and its incoming messages."""

    address: int
    documents: pa.Table
    parcels: pa.Table

    @classmethod
    def of(cls, key: tuple, documents: pa.Table, messages: pa.Table) -> Shard:
        return cls(
            key[0].as_py(),
            documents.sort_by([("id", "ascending"), ("text", "ascending")]),
            messages,
        )

    @property
    def ids(self) -> np.ndarray:
        return self.documents["id"].to_numpy()

    @property
    def texts(self) -> pa.ChunkedArray:
        return self.documents["text"]


def _build_outgoing_messages(key: tuple, tables: Iterable[pa.Table]) -> pa.Table:
    messages = pa.concat_tables(
        table.select(_MESSAGE_SCHEMA.names[:-1]) for table in tables
    )
    return messages.append_column(
        "sender", pa.repeat(key[0], len(messages))
    ).combine_chunks()


def _document_hash() -> Column:
    return xxhash64("doc_id", "text")


class _SkewedDuplicates:
    """Prevents skew by setting aside groups of rows with the same id and text that are too large for one shard.

    ``thinned`` is ``docs`` with each such group replaced by a few representatives. ``skewed_keys`` holds the
    hashes of these groups, and ``at_most`` is an upper bound on their count.
    """

    def __init__(self, docs: DataFrame, skewed_keys: DataFrame, at_most: int) -> None:
        key = self._key = unique_column_name(docs, "crowd")
        keyed, skewed_keys = docs.withColumn(key, _document_hash()), materialize(
            skewed_keys.toDF(key)
        )
        unskewed, skewed = (
            join_summary(keyed, skewed_keys, [key], how, at_most)
            for how in ("left_anti", "left_semi")
        )
        self._members = skewed.withColumn(
            key, sha2(concat_ws(":", id_order(), "text"), 256)
        )
        representatives = self._members.dropDuplicates([key]).withColumn(
            key, explode(array_repeat(key, _REPRESENTATIVES_PER_GROUP))
        )
        self.thinned = unskewed.withColumn(key, lit(None).cast("string")).unionByName(
            materialize(representatives)
        )

    def restore(self, annotated_df: DataFrame, added_columns: list[str]) -> DataFrame:
        """Replace the representatives with the original rows, copying their ``added_columns`` to each row."""
        key = self._key
        annotated_df = materialize(annotated_df)
        results_df = (
            annotated_df.where(isnotnull(key))
            .select(key, *added_columns)
            .dropDuplicates([key])
        )
        restored_df = join_summary(
            self._members.drop(*added_columns), results_df, [key]
        )
        return annotated_df.where(isnull(key)).unionByName(restored_df).drop(key)


class ShardedCorpus:
    """Hash-partitions ``docs`` into ``count`` shards of about ``shard_bytes`` of text each.

    The default shard size is derived from the corpus size. Duplicate texts are distributed by id, and those that also
    share an id are collapsed by `_SkewedDuplicates` if they would overflow a shard. Texts are never split, so an
    oversized text produces an oversized shard.
    """

    def __init__(self, docs: DataFrame, shard_bytes: int | None = None) -> None:
        docs = docs.withColumn("text", col("text").cast("string"))
        row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
        grouped_docs = docs.groupBy(_document_hash().alias("identity"))
        sizes = grouped_docs.agg(
            F.sum(row_bytes).alias("size"), count("*").alias("rows")
        )
        group_bytes = when(col("rows") > _REPRESENTATIVES_PER_GROUP, col("size"))
        total_bytes, max_group_bytes = (
            sizes.select(F.sum("size"), F.max(group_bytes).alias("largest"))
            .fillna(0)
            .first()
        )
        shard_bytes = shard_bytes or int(
            np.clip((total_bytes * _TEXT_BYTES_PER_MESSAGE) ** 0.5, *_SHARD_BYTES_RANGE)
        )
        self.count = max(
            total_bytes // shard_bytes + 1,
            4 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        self._crowds = None
        if max_group_bytes > shard_bytes:
            self._crowds = _SkewedDuplicates(
                docs,
                sizes.where(group_bytes > shard_bytes).select("identity"),
                self.count,
            )
            docs = self._crowds.thinned
        self._schema = docs.schema
        self._documents = docs.select(
            pmod(_document_hash(), self.count).alias("address"),
            id_order().alias("id"),
            "text",
            struct(columns_except(docs, "text")).alias("others"),
        )

    def scan(self, step: Callable[[Shard], Iterable[pa.Table]]) -> DataFrame:
        """Apply ``step`` to each shard and return the messages it emits."""

        def apply(key, documents):
            return _build_outgoing_messages(
                key, step(Shard.of(key, documents, _MESSAGE_SCHEMA.empty_table()))
            )

        return self._documents.groupBy("address").applyInArrow(
            apply, from_arrow_schema(_MESSAGE_SCHEMA)
        )

    @staticmethod
    def answer(
        messages: DataFrame, step: Callable[[pa.Table], Iterable[pa.Table]]
    ) -> DataFrame:
        """Apply ``step`` to the messages for each address and return those it emits, without reading any documents."""

        def apply(key, received):
            return _build_outgoing_messages(key, step(received))

        return messages.groupBy("address").applyInArrow(
            apply, from_arrow_schema(_MESSAGE_SCHEMA)
        )

    def revisit(
        self, messages: DataFrame, step: Callable[[Shard], Iterable[pa.Table]]
    ) -> DataFrame:
        """Apply ``step`` to each shard and its incoming messages, and return the messages it emits."""

        def apply(key, documents, received):
            return _build_outgoing_messages(
                key, step(Shard.of(key, documents, received))
            )

        return self._beside(messages).applyInArrow(
            apply, from_arrow_schema(_MESSAGE_SCHEMA)
        )

    def annotate(
        self, messages: DataFrame, step: Callable[[Shard], Columns], columns_ddl: str
    ) -> DataFrame:
        """Add the columns in ``columns_ddl`` to the documents by applying ``step`` to each shard and its messages."""
        added_schema = StructType.fromDDL(columns_ddl)
        fields = {field.name.lower(): field for field in [*self._schema, *added_schema]}
        result_schema = StructType(list(fields.values()))
        arrow_schema = to_arrow_schema(result_schema)

        def apply(key, documents, received):
            shard = Shard.of(key, documents, received)
            passthrough = shard.documents["others"]
            result = {
                **dict(zip(passthrough.type.names, passthrough.flatten())),
                "text": shard.texts,
                **step(shard),
            }
            return pa.table([result[name] for name in arrow_schema.names], arrow_schema)

        annotated_df = self._beside(messages).applyInArrow(apply, result_schema)
        return (
            self._crowds.restore(annotated_df, added_schema.names)
            if self._crowds
            else annotated_df
        )

    def _beside(self, messages: DataFrame):
        # Assign new column ids to avoid ambiguous references, since the messages share lineage with the documents.
        documents = self._documents.toDF(*self._documents.columns)
        return documents.groupBy("address").cogroup(messages.groupBy("address"))
