"""Five-stage pipeline that builds a training data mixture from a web crawl.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

TABLES contains ``documents``, ``labels`` and ``benchmark``. Each stage's output is written to the shared directory and
read back, so losing an executor never triggers recomputation of an earlier stage.

Every stage processes text without truncation, treats null text as empty, sorts null ids last, preserves extra columns
regardless of their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cityvane.llm.corpus import read_table
from cityvane.llm.decontamination import drop_contaminated
from cityvane.llm.mixing import mix_sources
from cityvane.llm.queries import round_robin_weights, train_toxicity_model
from cityvane.llm.simhash import drop_near_duplicates
from cityvane.llm.substring_dedup import drop_repeated_passages
from cityvane.llm.toxicity import drop_toxic
from cityvane.session import build_session, new_scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``.

    The filter depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Only one row is kept if ids tie.

    Exact duplicates belong to the same cluster, as do all texts with no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove 50-word passages that also appear in a document with a smaller id, and update ``n_chars``.

    A document is dropped only if it had words and all of them were removed. Rows with the same id are not
    deduplicated against each other.
    """
    return drop_repeated_passages(docs, window=50)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item.

    The filter depends only on the text, so duplicate rows are kept or dropped together. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document for each epoch it is sampled in, overwriting any existing ``epoch`` column.

    Null is treated as a separate source, duplicate rows are sampled equally often, and texts with no words have
    zero weight.
    """
    return mix_sources(docs, round_robin_weights(docs), max_epochs=3)


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture from the documents in ``sf_dir``. Empty input produces an empty mixture."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Make a training mixture from a crawl."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
