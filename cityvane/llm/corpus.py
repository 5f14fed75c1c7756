"""Table readers and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    row_number,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cityvane.functions.columns import evaluate_once
from cityvane.llm.arrays import chunk_boundaries
from cityvane.operators.joins import join_summary
from cityvane.session import materialize

# Target bytes of text per slice; small enough for the derived arrays to fit in the CPU cache.
_SLICE_BYTES = 1 << 18

Columns = Mapping[str, np.ndarray | pa.Array | list]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def with_labels(docs_df: DataFrame, labels_df: DataFrame, label_col: str) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for documents with a non-null ``label_col``, using its maximum."""
    non_null_df = labels_df.dropna(subset=["doc_id", label_col])
    max_labels_df = non_null_df.groupBy("doc_id").agg(F.max(label_col).alias("label"))
    return join_summary(
        docs_df.select("doc_id", "text"),
        max_labels_df,
        ["doc_id"],
        "inner",
        at_most=non_null_df.count(),
    )


def id_order() -> Column:
    """Return a sort key that orders by ``doc_id`` with nulls last."""
    return coalesce(col("doc_id").cast("long"), lit(2**63 - 1))


def seeded_uniform(seed: int, key: Column | str = "doc_id") -> Column:
    """Return a uniform value in (0, 1) derived only from ``seed`` and ``key``, so retries are deterministic."""
    return (shiftrightunsigned(xxhash64(lit(seed), key), 12) + 0.5) / 2**52


def row_key() -> Column:
    """Return the sampling key: ``doc_id``, or a hash of the text if the id is null."""
    return coalesce(col("doc_id").cast("long"), xxhash64("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid a collision with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def columns_except(df: DataFrame, *excluded: str) -> list[Column]:
    """Return all columns not in ``excluded``, quoting names to handle special characters."""
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.columns
        if name.lower() not in excluded
    ]


def index_distinct_values(df: DataFrame) -> DataFrame:
    """Assign a zero-based ``number`` to each distinct value of a single-column DataFrame, ascending with nulls last.

    Values are numbered within range partitions, so only the per-partition counts are shuffled to a single task.
    """
    sort_order = asc_nulls_last("value")
    distinct_df = df.toDF("value").distinct().repartitionByRange(sort_order)
    partitioned_df = materialize(distinct_df.withColumn("range", spark_partition_id()))
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("range").count().select("range", offset.alias("before"))
    )
    global_index = (
        col("before")
        + row_number().over(Window.partitionBy("range").orderBy(sort_order))
        - 1
    )
    return (
        partitioned_df.join(offsets_df, "range")
        .select("value", global_index)
        .toDF(*df.columns, "number")
    )


def pack_rows(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``row`` struct of all columns, so ``row.*`` can restore the original rows."""
    return docs_df.select("doc_id", "text", struct("*").alias("row"))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Convert named array-likes to a record batch with the column order and types of ``schema``."""
    return pa.RecordBatch.from_arrays(
        [columns[name] for name in schema.names], schema=schema
    )


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices by byte size. A text that crosses the limit is kept whole and ends its slice."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return (
        slice(start, end)
        for start, end in pairwise(chunk_boundaries(sizes, _SLICE_BYTES))
    )


def annotate(
    docs_df: DataFrame,
    batch_fn: Callable[..., Columns],
    result_ddl: str,
    *input_cols: str,
) -> DataFrame:
    """Add the columns in ``result_ddl`` by applying ``batch_fn`` to slices of ``text`` and ``input_cols``.

    No other columns are sent to the Python workers.
    """
    result_type = StructType.fromDDL(result_ddl)
    schema = to_arrow_schema(result_type)
    temp_col = unique_column_name(docs_df, "annotation")

    @arrow_udf(result_type)
    def annotate_udf(*arrays: pa.Array) -> pa.Array:
        results = (
            batch_fn(*(column[text_slice] for column in arrays))
            for text_slice in iter_text_slices(arrays[0])
        )
        chunks = [
            to_record_batch(result, schema).to_struct_array() for result in results
        ]
        return pa.chunked_array(chunks, pa.struct(schema)).combine_chunks()

    annotated_df = docs_df.withColumn(
        temp_col, evaluate_once(annotate_udf(col("text").cast("string"), *input_cols))
    )
    return annotated_df.withColumns(
        {field: col(temp_col)[field] for field in schema.names}
    ).drop(temp_col)
