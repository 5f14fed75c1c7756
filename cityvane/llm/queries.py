"""Report queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    avg,
    col,
    crc32,
    ifnull,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from cityvane.llm import (
    decontamination,
    importance,
    language,
    licenses,
    mixing,
    neighbours,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from cityvane.llm.corpus import index_distinct_values, read_table, with_labels


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_toxicity_holdout() -> Column:
    return _assign_fold(3).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on two thirds of the labelled documents, holding out the rest for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, n).where(~_is_toxicity_holdout())
        for n in ("documents", "labels")
    )
    return toxicity.fit_toxicity(with_labels(docs, labels, "toxic"))


def round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2 and 3 round-robin to sources sorted by name, nulls last."""
    return index_distinct_values(docs.select("source")).select(
        "source", (col("number") % 3 + 1).alias("weight")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = simhash.near_duplicate_classes(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mixture, capped at three epochs."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mixture(docs, round_robin_weights(docs), max_epochs=3)
    sampled_words = col("size") * col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    held_out = _is_toxicity_holdout().alias("held_out")
    return scored_df.select(
        "doc_id", held_out, "score", predicted.alias("predicted"), "n_hits", "n_quoted"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(vectors).search(
        vectors.where(col("vec_id") % 20 == 0), k=20
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once and report per-document removal statistics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = col("removed_spans")
    removed_bytes = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return suffix_dedup.remove_repeated_bytes(docs, length=400).select(
        "doc_id",
        (octet_length("kept") + removed_bytes).alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality and flag the ones selected by resampling.

    The sampling fraction equals the fraction of high-quality labels.
    """
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    is_good = col("quality") == 1
    model = importance.fit_importance(
        with_labels(docs, labels.where(is_good), "quality"), docs
    )
    return importance.resample(
        docs, model, labels.select(ifnull(avg(is_good.cast("int")), lit(1))).first()[0]
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word window that occurs in an earlier document and report per-document removal statistics."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(ifnull(normalized_text, lit("")), 256).alias("kept_sha256")
    return substring_dedup.remove_repeated_passages(docs, window=50).select(
        "doc_id", "n_words", "n_removed", digest
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT doc_id, place, md5(string_agg(word, ' ') OVER ahead) AS content, count(*) OVER ahead AS length
    FROM words WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
repeats AS (
    SELECT doc_id, place, length = 50 AND doc_id > min(doc_id) OVER (PARTITION BY content) AS seen FROM windows),
marked AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM words JOIN repeats USING (doc_id, place))
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4).eqNullSafe(2)
    )
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs.where(~col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and list the matched items and positions."""
    leaks_df = decontamination.find_leaks(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return leaks_df.select("doc_id", "contaminated", "coverage", "leaks")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with match positions for the three most common licenses."""
    base_ids = array(
        *(licenses.template_id(lit(phrase.text)) for phrase in licenses.BASE_PHRASES)
    )
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = col("base")
    return scanned.withColumn(
        "base", F.filter("matches", lambda m: array_contains(base_ids, m.template_id))
    ).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        array_join(sort_array(array_distinct(base_matches.label)), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )
