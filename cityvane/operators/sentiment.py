"""Title sentiment scoring from -1 to 1 with a pluggable binary classifier."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, when

# The labels of a binary sentiment model. Any label other than NEGATIVE_LABEL is treated as positive.
NEGATIVE_LABEL = "LABEL_0"
POSITIVE_LABEL = "LABEL_1"

Classifier = Callable[[DataFrame], DataFrame]
"""Adds a predicted ``label`` and its probability as ``score`` to a DataFrame with a non-null ``text`` column."""

Predictor = Callable[[list[str]], Sequence[tuple[str, float]]]
"""An in-memory model that returns a label and its probability for each text."""

_PREDICTION_TYPE = pa.struct({"label": pa.string(), "score": pa.float64()})


def polarity(label: Column, score: Column) -> Column:
    """Return P(positive) - P(negative)."""
    return when(label == NEGATIVE_LABEL, 1 - 2 * score).otherwise(2 * score - 1)


def score_titles(articles: DataFrame, classifier: Classifier) -> DataFrame:
    """Add a ``sentiment`` score for each article's title. Null titles get a null score."""
    classified = classifier(articles.withColumn("text", coalesce("title", lit(""))))
    sentiment = when(col("title").isNotNull(), polarity(col("label"), col("score")))
    return classified.select(
        *articles.drop("sentiment").columns, sentiment.cast("float").alias("sentiment")
    )


def make_python_classifier(
    load_model: Callable[[], Predictor], batch_size: int = 64
) -> Classifier:
    """Wrap a Python model as a `Classifier`. The model is loaded once per Python worker and never serialized.

    Texts in each Arrow batch are deduplicated and grouped into mini-batches of similar length, which avoids
    repeated inference on duplicate titles and reduces padding.
    """

    def classify(df: DataFrame) -> DataFrame:
        # Workers reuse their copy of a broadcast variable across tasks, so it serves as a per-worker cache.
        model_cache = df.sparkSession.sparkContext.broadcast({})

        def predict_batch(batch: pa.Array) -> pa.Array:
            if "model" not in model_cache.value:
                model_cache.value["model"] = load_model()
            texts = batch.to_pylist()
            unique_texts = sorted(dict.fromkeys(texts), key=len)
            predictions = {}
            for start in range(0, len(unique_texts), batch_size):
                mini_batch = unique_texts[start : start + batch_size]
                predictions.update(
                    zip(mini_batch, model_cache.value["model"](mini_batch), strict=True)
                )
            return pa.array(
                [tuple(predictions[text]) for text in texts], _PREDICTION_TYPE
            )

        predict_udf = arrow_udf(
            predict_batch, "label string, score double"
        ).asNondeterministic()
        return df.withColumn("verdict", predict_udf("text")).select(
            *df.columns, "verdict.*"
        )

    return classify
