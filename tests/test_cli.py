"""Tests for the CLI commands, run in the order a scheduler would invoke them."""

from __future__ import annotations

import pytest

from cityvane import cli
from cityvane.jobs.collection import NewsCollection
from cityvane.sources.zones import raw_files
from cityvane.streaming.news import Stories
from cityvane.streaming.readings import AlertLog, LatestReadings
from tests.support import assert_rows_equal, run_duckdb_query


@pytest.fixture
def run(spark, tmp_path, awkward_dir):
    def run_command(command: str, path_options: str, *extra_args: str) -> None:
        paths = {
            name: awkward_dir if name == "tables" else tmp_path / name
            for name in path_options.split()
        }
        cli.main(
            [
                command,
                *(f"--{name}={path}" for name, path in paths.items()),
                *extra_args,
            ]
        )

    return run_command


def test_news_is_scored_with_saved_model_and_loaded_into_collection(
    spark, tmp_path, run
):
    run("create-collection", "tables collection")
    run("train-sentiment", "collection output")
    run("land-news", "tables raw", "--run-date=2024-06-23")
    run(
        "score-news",
        "raw rich",
        "--run-date=2024-06-24",
        f"--model=saved:{tmp_path}/output",
    )
    run("load-news", "rich collection", "--run-date=2024-06-24")
    loaded_docs = (
        NewsCollection(spark, f"{tmp_path}/collection")
        .documents()
        .where("news_date = '2024-06-23'")
        .collect()
    )
    assert loaded_docs and all(
        -1 <= document.sentiment <= 1 for document in loaded_docs
    )
    run("show-news", "collection", "--day=2024-06-23", f"--output={tmp_path}/page")
    assert spark.read.parquet(f"{tmp_path}/page").count() == len(loaded_docs)


def test_fetches_custom_newspaper_using_configured_link_style(
    spark, tmp_path, run, monkeypatch
):
    # Synthetic page returned by the stub transport for every URL.
    page = (
        '<h2><a href="https://c.example/story-202406230900-nt.html">Headline</a></h2>'
    )
    monkeypatch.setattr(cli, "http_transport", lambda: lambda request: (200, page))
    (tmp_path / "front-pages").write_text("journal,url\nNEW,https://c.example/\n")
    run("fetch-news", "front-pages raw", "--run-date=2024-06-23", "--journals=NEW=slug")
    assert_rows_equal(
        raw_files(spark, f"{tmp_path}/raw", "news").read().select("journal", "title"),
        [("NEW", "Headline")],
    )


@pytest.mark.parametrize(
    ("kind", "live"),
    [("alerts", AlertLog), ("latest-readings", LatestReadings), ("stories", Stories)],
)
def test_streaming_table_is_empty_without_input(spark, tmp_path, run, kind, live):
    run("stream-table", "tables inbox table checkpoint", f"--kind={kind}")
    assert live(spark, f"{tmp_path}/table").read().count() == 0


def test_named_query_prints_or_writes_results(spark, tmp_path, run, capsys):
    run("query", "tables", "--name=news_digest")
    assert "gauge" in capsys.readouterr().out
    run("query", "tables output", "--name=noise_feed_preview")
    assert spark.read.parquet(f"{tmp_path}/output").count() == 10


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and "options" in capsys.readouterr().out
