"""Tests for the news collection and the weekly jobs that load it. All articles are synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from cityvane.jobs import weekly_news
from cityvane.jobs.collection import NewsCollection
from cityvane.operators import news, upsert
from cityvane.operators.sentiment import make_python_classifier
from cityvane.sources.zones import rich_files
from tests.support import assert_rows_equal

SCHEMA = "title string, news_date date, description string, sentiment float"
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))
EXISTING_ROWS = [("A", FIRST, "old", 0.25), ("B", FIRST, "kept", 0.0)]
INCOMING_ROWS = [
    ("A", SECOND, "new", 0.5),
    ("A", THIRD, None, -0.5),
    ("C", THIRD, "fresh", 1.0),
    (None, THIRD, "lost", None),
]


@pytest.fixture(params=[0, 10], ids=["folded", "patched"])
def collection(spark, tmp_path, request) -> NewsCollection:
    news_collection = NewsCollection(
        spark, str(tmp_path / "collection"), patch_share=request.param
    )
    news_collection.create(spark.createDataFrame(EXISTING_ROWS, SCHEMA))
    return news_collection


def test_upsert_keeps_latest_non_null_value_per_field(spark, collection):
    batch_df = spark.createDataFrame(INCOMING_ROWS, SCHEMA)
    changes_df = upsert.classify_changes(
        collection.documents(), batch_df.dropna(subset="title"), "title"
    )
    for _ in range(2):
        collection.upsert(batch_df, "week")
        assert_rows_equal(
            collection.documents(),
            [("A", THIRD, "new", -0.5), EXISTING_ROWS[1], INCOMING_ROWS[2]],
        )
    assert_rows_equal(changes_df, [("A", "updated"), ("B", "kept"), ("C", "inserted")])
    assert [
        json.loads(row.article)["description"]
        for row in collection.untitled().collect()
    ] == ["lost"]


def test_small_batches_defer_compaction_until_patch_reaches_threshold(spark, tmp_path):
    collection = NewsCollection(spark, str(tmp_path))
    collection.create(
        spark.createDataFrame(
            [(str(n), "old") for n in range(40)], "title string, description string"
        )
    )
    expected = {
        str(n): {"title": str(n), "description": "old", "autor": None}
        for n in range(40)
    }
    batches = [
        [("1", None, "a"), ("new", "x", None)],
        [("1", "edited", None)],
        [(n, None, "b") for n in "123"],
    ]
    for batch_id, (rows, expected_base_writes) in enumerate(
        zip([*batches, batches[0]], [1, 1, 2, 2])
    ):
        batch_df = spark.createDataFrame(
            rows, "title string, description string, autor string"
        )
        collection.upsert(batch_df, str(batch_id))
        for row in batch_df.collect():
            updates = {field: value for field, value in row.asDict().items() if value}
            expected[row.title] = expected.get(row.title, row.asDict()) | updates
        assert_rows_equal(
            collection.documents(),
            [document.values() for document in expected.values()],
        )
        assert len(list(tmp_path.glob("base/write=*"))) == expected_base_writes
    assert sorted(path.split("/")[-2] for path in collection.superseded()) == [
        "base",
        "patches",
    ]


def test_failed_upsert_leaves_collection_readable(spark, collection):
    failing_df = spark.createDataFrame(INCOMING_ROWS[:3], SCHEMA).withColumn(
        "description", raise_error("broken").cast("string")
    )
    with pytest.raises(PySparkException):
        collection.upsert(failing_df, "week")
    assert_rows_equal(collection.documents(), EXISTING_ROWS)


def test_find_accepts_filter_and_either_include_or_exclude(collection):
    docs_df = collection.documents()
    assert_rows_equal(
        news.find(docs_df, "sentiment > 0", include=["description", "_id"]), [("old",)]
    )
    assert_rows_equal(
        news.find(
            docs_df, col("title") == "B", exclude=["_id", "news_date", "sentiment"]
        ),
        [("B", "kept")],
    )
    with pytest.raises(ValueError):
        news.find(docs_df, include=["title"], exclude=["link"])


def test_weekly_jobs_support_python_model_and_schema_evolution(spark, tmp_path):
    def load_model():
        def predict(texts):
            assert len(set(texts)) == len(texts) <= 2
            return [("LABEL_0" if "bad" in text else "LABEL_1", 0.75) for text in texts]

        return predict

    titles_by_day = {
        "2023_12_31": ["earlier"],
        "2024_01_01": ["good", "bad", "bad", "", None],
        "2024_01_07": [],
        "2024_01_08": ["later"],
    }
    for day, titles in titles_by_day.items():
        (tmp_path / f"news_{day}.json").write_text(
            json.dumps([{"title": title, "autor": "N"} for title in titles])
        )
    raw_dir = str(tmp_path)
    rich_dir = str(tmp_path / "rich")
    classifier = make_python_classifier(load_model, batch_size=2)
    counts = [
        weekly_news.score_week(
            spark, raw_dir, rich_dir, date(2024, 1, day), classifier, ["autor"]
        )
        for day in (1, 8, 8)
    ]
    assert (counts, rich_files(spark, rich_dir, "scored_news").read().count()) == (
        [1, 5, 5],
        6,
    )
    with pytest.raises(FileNotFoundError):
        weekly_news.score_week(spark, raw_dir, rich_dir, date(2024, 1, 22), classifier)

    collection = NewsCollection(spark, str(tmp_path / "collection"))
    weekly_news.load_week(rich_dir, collection, date(2024, 1, 8), ["autor"])
    actual_df = collection.documents().select(
        "title", "news_date", "sentiment", "autor"
    )
    assert_rows_equal(
        actual_df,
        [("good", FIRST, 0.5, "N"), ("bad", FIRST, -0.5, "N"), ("", FIRST, 0.5, "N")],
    )
    assert "sentiment" not in json.loads(collection.untitled().first().article)
