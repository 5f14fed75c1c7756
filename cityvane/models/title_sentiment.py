"""A headline classifier trained on the sentiment scores already stored in the document collection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, lower, regexp_extract_all, when

from cityvane.functions.numeric import nan_to_null
from cityvane.operators.sentiment import NEGATIVE_LABEL, POSITIVE_LABEL

# Number of feature hashing buckets, which keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 1 << 17


def _with_features(rows: DataFrame) -> DataFrame:
    tokenized = rows.withColumn(
        "words", regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    ).transform(tokenized)


@dataclass(frozen=True)
class TitleModel:
    """Bag-of-words Naive Bayes model for titles. An instance is a `Classifier` for the scoring jobs.

    Training is a single counting pass, so it is deterministic for a given set of documents.
    """

    bayes: NaiveBayesModel

    @classmethod
    def fit(cls, documents: DataFrame) -> TitleModel:
        """Train a model to predict the sign of ``sentiment`` from ``title``, ignoring null, NaN and zero scores."""
        labelled = documents.where(nan_to_null("sentiment") != 0).select(
            col("title").alias("text"),
            (col("sentiment") > 0).cast("double").alias("positive"),
        )
        # Smooth the prior with one empty document per class, so the model includes classes that have no examples.
        smoothing_rows = documents.sparkSession.range(0, 2, 1, 1).select(
            lit("").alias("text"), col("id").cast("double").alias("positive")
        )
        return cls(
            NaiveBayes(labelCol="positive").fit(
                _with_features(labelled.unionByName(smoothing_rows))
            )
        )

    @classmethod
    def load(cls, path: str) -> TitleModel:
        """Load a model written by `save`."""
        return cls(NaiveBayesModel.load(path))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.bayes.save(path)

    def __call__(self, rows: DataFrame) -> DataFrame:
        scored = self.bayes.transform(_with_features(rows)).withColumn(
            "chances", vector_to_array(col("probability"))
        )
        negative_prob = col("chances")[0]
        positive_prob = col("chances")[1]
        return scored.select(
            *rows.columns,
            when(negative_prob > 0.5, NEGATIVE_LABEL)
            .otherwise(POSITIVE_LABEL)
            .alias("label"),
            greatest(negative_prob, positive_prob, lit(0.5)).alias("score"),
        )
