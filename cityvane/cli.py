"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cityvane import schemas
from cityvane.functions import links
from cityvane.jobs import (
    fetching,
    landing,
    maintenance,
    serving,
    weekly_facts,
    weekly_news,
)
from cityvane.jobs.collection import NewsCollection
from cityvane.jobs.relational import RelationalWarehouse
from cityvane.jobs.warehouse import Mode, Warehouse
from cityvane.models.pretrained import onnx_classifier, transformers_classifier
from cityvane.models.title_sentiment import TitleModel
from cityvane.operators import feeds
from cityvane.operators.sentiment import Classifier
from cityvane.plans.catalog import named_queries
from cityvane.plans.defaults import get_crosswalks
from cityvane.session import build_session
from cityvane.sources.database import Database, copy_tables
from cityvane.sources.delimited import Dialect, read_by_header
from cityvane.sources.tables import Tables
from cityvane.sources.web import make_http_file_transport, http_transport
from cityvane.sources.zones import raw_files
from cityvane.streaming.districts import DistrictMeans
from cityvane.streaming.facts import sync_raw_zone, ingest_facts
from cityvane.streaming.news import Stories, upsert_articles
from cityvane.streaming.readings import AlertLog, LatestReadings, WeeklyCompleteness
from cityvane.streaming.runner import Run

_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_LINK_STYLES = {"folder": links.date_in_folder, "slug": links.date_in_slug}
_LIVE_TABLES = {
    "alerts": AlertLog,
    "completeness": WeeklyCompleteness,
    "district-means": DistrictMeans,
    "latest-readings": LatestReadings,
    "stories": Stories,
}


def _link_rules(text: str) -> links.LinkRules:
    styles = dict(entry.split("=") for entry in text.split(","))
    if unknown := set(styles.values()) - set(_LINK_STYLES):
        raise argparse.ArgumentTypeError(
            f"unknown link style {', '.join(sorted(unknown))}"
        )
    return {journal: _LINK_STYLES[style] for journal, style in styles.items()}


def _metric(text: str) -> tuple[str, str]:
    feed, code = text.split(":", 1)
    return feed, code


# Each command's options are derived from its function signature. Maps parameter names to argparse settings.
_OPTIONS = {
    "feed": {"choices": schemas.HOURLY_FEEDS},
    "source": {"help": "the published file, a folder of them or a pattern"},
    "districts": {
        "help": "a CSV file of district, latitude and longitude (degrees west)"
    },
    "endpoint": {"help": "the address of the weather service"},
    "front_pages": {"help": "a CSV file of journal and url"},
    "journals": {
        "type": _link_rules,
        "help": "where each newspaper's links hold the date, as in A=folder,B=slug",
    },
    "kind": {"choices": list(_LIVE_TABLES)},
    "table": {"help": "the live table's folder"},
    "tables": {"help": "the folder of the Parquet tables"},
    "raw": {"help": "the raw zone"},
    "rich": {"help": "the rich zone"},
    "warehouse": {"help": "the warehouse's folder"},
    "collection": {"help": "the news collection's folder"},
    "run_date": {**_DAY, "help": "the day of the run"},
    "first_week": {**_DAY, "help": "a day of the first week"},
    "last_week": {**_DAY, "help": "a day of the last week"},
    "as_of": {
        **_DAY,
        "help": "today; a week that has not ended before it is left for later",
    },
    "day": {**_DAY, "help": "the day to show"},
    "metric": {
        "type": _metric,
        "metavar": "FEED:CODE",
        "help": "the metric, as in air:3",
    },
    "station": {"help": "the exact name of a station on that day's map"},
    **{
        feed: {"metavar": "URL", "help": f"the address of the {feed} file"}
        for feed in fetching.PUBLISHED_FILES
    },
    "mode": {
        "choices": [mode.value for mode in Mode],
        "help": "what to do about bad rows",
    },
    "adopt_facts": {
        "action": "store_true",
        "help": "start from the fact_measure among the tables",
    },
    "model": {"help": "saved:FOLDER, onnx:FOLDER or transformers:CHECKPOINT"},
    "inbox": {"help": "the folder in which deliveries arrive"},
    "checkpoint": {"help": "where the stream records its progress"},
    "every": {"help": "keep watching at this interval, such as '10 minutes'"},
    "url": {"help": "the database's JDBC address"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "output": {"help": "a new folder for the result"},
}


def _load_classifier(spark: SparkSession, model: str) -> Classifier:
    loaders = {
        "saved": TitleModel.load,
        "onnx": lambda model_dir: onnx_classifier(spark, model_dir),
        "transformers": transformers_classifier,
    }
    model_type, _, location = model.partition(":")
    if model_type not in loaders:
        raise SystemExit(f"--model must be {_OPTIONS['model']['help']}")
    return loaders[model_type](location)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show()


def land_hourly(spark, feed, source, raw, run_date=None):
    """Land a published air or weather file; without a run date, infer dates from the file paths."""
    return landing.land_hourly_feed(spark, feed, source, raw, run_date)


def land_noise(spark, source, raw, run_date):
    """Incrementally land the cumulative noise file, covering the dates since the last landed one."""
    return landing.land_noise_feed(spark, source, raw, run_date)


def land_districts(spark, tables, raw, run_date=None):
    """Land hourly readings from the weather API responses."""
    return landing.land_district_weather(
        Tables(spark, tables)["district_responses"], raw, run_date
    )


def land_news(spark, raw, tables=None, run_date=None, journals=links.JOURNALS):
    """Land new headlines and their descriptions from pages in the raw zone or the news_pages table."""
    if tables:
        pages_df = Tables(spark, tables)["news_pages"]
    else:
        pages_df = raw_files(spark, raw, "pages").read(
            run_date and [run_date], required=True
        )
    return landing.land_news(pages_df, raw, run_date, journals)


def fetch_feeds(spark, raw, run_date, air=None, weather=None, noise=None):
    """Download the published air, weather and noise files and land the successful downloads."""
    urls = {
        feed: url
        for feed, url in (("air", air), ("weather", weather), ("noise", noise))
        if url
    }
    return fetching.fetch_published_feeds(
        spark, urls, make_http_file_transport(), raw, run_date
    )


def fetch_districts(spark, districts, endpoint, raw, run_date):
    """Query the weather API for each district and land the responses."""
    schema = schemas.schema(
        district=schemas.TEXT, latitude=schemas.DEGREES, longitude=schemas.DEGREES
    )
    districts_df = read_by_header(spark, [districts], schema, Dialect())
    responses_df = fetching.fetch_district_weather(
        districts_df, endpoint, run_date, http_transport()
    )
    return landing.land_district_weather(responses_df, raw, run_date)


def fetch_news(spark, front_pages, raw, run_date, journals=links.JOURNALS):
    """Fetch the front pages and the day's articles, store them and land their headlines."""
    urls_df = read_by_header(
        spark, [front_pages], schemas.text_schema("journal", "url"), Dialect()
    )
    landing.land_pages(
        fetching.fetch_news_pages(urls_df, run_date, http_transport(), journals),
        raw,
        run_date,
    )
    return landing.land_news(
        raw_files(spark, raw, "pages").read([run_date]), raw, run_date, journals
    )


def land_history(spark, tables, raw):
    """Backfill the raw zone from the historical feed tables."""
    inputs = Tables(spark, tables)
    return landing.land_history(
        inputs["hourly_feed"], inputs["noise_feed"], inputs["district_responses"], raw
    )


def create_warehouse(spark, tables, warehouse, adopt_facts=False):
    """Create the star schema, overwriting all of its tables."""
    inputs = Tables(spark, tables)
    facts_df = inputs["fact_measure"] if adopt_facts else None
    Warehouse(spark, warehouse).create(
        inputs["dim_metric"], inputs["dim_station"], facts_df
    )


def transform_week(spark, tables, raw, rich, run_date):
    """Aggregate the last seven days of all feeds into daily facts."""
    return weekly_facts.transform_week(
        spark, raw, rich, run_date, get_crosswalks(Tables(spark, tables))
    )


def load_week(spark, rich, warehouse, run_date, mode=Mode.STRICT.value):
    """Validate a transformed week and idempotently append it to the warehouse."""
    return weekly_facts.load_week(rich, Warehouse(spark, warehouse), run_date, mode)


def catch_up(spark, tables, raw, rich, warehouse, first_week, last_week, as_of):
    """Transform and load the completed weeks in a range that are missing from the warehouse."""
    crosswalks = get_crosswalks(Tables(spark, tables))
    return weekly_facts.catch_up(
        raw, rich, Warehouse(spark, warehouse), crosswalks, first_week, last_week, as_of
    )


def restate_weeks(spark, tables, raw, warehouse, first_week, last_week):
    """Rebuild loaded weeks from their raw files using the current crosswalks."""
    crosswalks = get_crosswalks(Tables(spark, tables))
    return weekly_facts.restate_weeks(
        raw, Warehouse(spark, warehouse), crosswalks, first_week, last_week
    )


def backfill_noise(spark, tables, warehouse):
    """Backfill late-arriving noise data that missed its weekly load."""
    inputs = Tables(spark, tables)
    noise_df = feeds.parse_noise_lines(inputs["noise_feed"])
    return maintenance.backfill_noise(
        noise_df, get_crosswalks(inputs), Warehouse(spark, warehouse)
    )


def compact_warehouse(spark, warehouse):
    """Deduplicate facts by metric, station and day."""
    return Warehouse(spark, warehouse).compact()


def copy_warehouse(spark, warehouse, url):
    """Copy the star schema to a relational database, replacing the rows in the three target tables."""
    source = Warehouse(spark, warehouse)
    tables = {
        "dim_metric": source.metrics(),
        "dim_station": source.stations(),
        "fact_measure": source.facts(),
    }
    copy_tables(Database(spark, url), tables)


def create_database(spark, tables, url):
    """Create the star schema with keys and constraints in a relational database, or add new stations and metrics."""
    inputs = Tables(spark, tables)
    RelationalWarehouse(Database(spark, url)).create(
        inputs["dim_metric"], inputs["dim_station"]
    )


def append_week(spark, rich, url, run_date, mode=Mode.STRICT.value):
    """Validate a transformed week and idempotently append it to the relational database."""
    return RelationalWarehouse(Database(spark, url)).append_week(rich, run_date, mode)


def train_sentiment(spark, collection, output):
    """Train a headline classifier on the collection's scores and save it."""
    TitleModel.fit(NewsCollection(spark, collection).documents()).save(output)


def create_collection(spark, tables, collection):
    """Initialize the news collection from the news_store table."""
    NewsCollection(spark, collection).create(Tables(spark, tables)["news_store"])


def score_news(spark, raw, rich, run_date, model):
    """Score the sentiment of articles from the last seven days."""
    return weekly_news.score_week(
        spark, raw, rich, run_date, _load_classifier(spark, model)
    )


def load_news(spark, rich, collection, run_date):
    """Upsert a week of scored articles into the collection."""
    weekly_news.load_week(rich, NewsCollection(spark, collection), run_date)


def stream_facts(spark, tables, raw, warehouse, checkpoint, every=None):
    """Sync the warehouse with the raw zone; re-landing a date overwrites its facts."""
    crosswalks = get_crosswalks(Tables(spark, tables))
    sync_raw_zone(
        raw, Warehouse(spark, warehouse), crosswalks, Run(checkpoint, every)
    ).awaitTermination()


def stream_deliveries(spark, tables, inbox, warehouse, checkpoint, every=None):
    """Stream incoming Parquet files into the warehouse."""
    crosswalks = get_crosswalks(Tables(spark, tables))
    ingest_facts(
        inbox, Warehouse(spark, warehouse), crosswalks, Run(checkpoint, every)
    ).awaitTermination()


def stream_news(spark, raw, collection, model, checkpoint, every=None):
    """Score and upsert articles as they land."""
    target = NewsCollection(spark, collection)
    classifier = _load_classifier(spark, model)
    upsert_articles(raw, target, classifier, Run(checkpoint, every)).awaitTermination()


def stream_table(spark, kind, tables, inbox, table, checkpoint, every=None):
    """Stream updates into one of the live tables."""
    live_table = _LIVE_TABLES[kind](spark, table)
    lookups = (
        [get_crosswalks(Tables(spark, tables))]
        if isinstance(live_table, (AlertLog, LatestReadings))
        else []
    )
    live_table.follow(inbox, *lookups, Run(checkpoint, every)).awaitTermination()


def show_map(spark, warehouse, metric, day, output=None):
    """Show each reporting station's map cell, value and colour for a given metric and day."""
    _write_or_show(
        serving.build_metric_map(Warehouse(spark, warehouse), metric, day), output
    )


def show_history(spark, warehouse, metric, day, station, output=None):
    """Show the full history of a metric for a station selected on the map, oldest first."""
    _write_or_show(
        serving.station_history(Warehouse(spark, warehouse), metric, day, station),
        output,
    )


def show_news(spark, collection, day, output=None):
    """Show the collection's articles for a given day."""
    _write_or_show(serving.news_page(NewsCollection(spark, collection), day), output)


def show_quarantine(spark, warehouse, first_week, last_week, output=None):
    """Show quarantined rows and their rejection reasons for a range of weekly loads."""
    _write_or_show(
        weekly_facts.quarantined(Warehouse(spark, warehouse), first_week, last_week),
        output,
    )


def query(spark, name, tables, output=None):
    """Run a named query and show its first rows or write the full result as Parquet."""
    _write_or_show(named_queries()[name](spark, tables), output)


COMMANDS: Sequence[Callable] = (
    *(
        land_hourly,
        land_noise,
        land_districts,
        land_news,
        fetch_feeds,
        fetch_districts,
        fetch_news,
        land_history,
    ),
    *(
        create_warehouse,
        transform_week,
        load_week,
        catch_up,
        restate_weeks,
        backfill_noise,
        compact_warehouse,
    ),
    *(copy_warehouse, create_database, append_week),
    *(create_collection, train_sentiment, score_news, load_news),
    *(stream_facts, stream_deliveries, stream_news, stream_table),
    *(show_map, show_history, show_news, show_quarantine, query),
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cityvane", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **_OPTIONS[name], **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command and print its result, if any."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    result = options.pop("command")(build_session(), **options)
    if result is not None:
        print(result)
