"""Test headline extraction against a reference HTML parser. All markup is synthetic."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cityvane.functions import markup
from cityvane.functions.links import date_in_slug
from cityvane.operators import headlines
from cityvane.plans import news
from tests import brute_news
from tests.support import assert_rows_equal, read_rows, create_table_df

DAY = date(2024, 1, 15)
HTML_FRAGMENTS = [
    *(
        "<h2>",
        "</h2>",
        "<H2 class='a>b'>",
        "</H2 >",
        "<h3>",
        "</h3>",
        "<h1 id=x>",
        "<h22>",
        "<header>",
        "<article>",
    ),
    *(
        '<a href="/x?a=1&amp;b">',
        "<A\nHREF='/y'>",
        "<a href=/z>",
        '<a name="n">',
        "<a>",
        "</a>",
        '<a hreflang="es" href="">',
    ),
    *(
        "<!-- <h2><a href=c> -->",
        "<script>'</h2><h2><a href=s>'</script>",
        "<style>h2>a{}</style>",
        '<img alt="<h2>">',
    ),
    *(
        "text",
        " ",
        "\n",
        "\xa0",
        "1 < 2",
        "3 > 2",
        "&amp;",
        "&nbsp;",
        "&#241;",
        "&euro;",
        "&unknown;",
        "🌳",
        "<br/>",
    ),
]


def _create_news_pages_df(spark, pages: list[str], journal: str = "ZQD"):
    common_fields = dict(
        run_date=DAY, page_kind="front", journal=journal, url="u", http_status=200
    )
    return create_table_df(
        spark,
        "news_pages",
        [
            common_fields | dict(fetch_id=fetch_id, html=html)
            for fetch_id, html in enumerate(pages)
        ],
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.randoms(use_true_random=True))
def test_extraction_matches_reference_parser_on_random_markup(spark, rng):
    pages = [
        "".join(rng.choices(HTML_FRAGMENTS, k=rng.randrange(60))) for _ in range(200)
    ]
    expected = []
    for fetch_id, html in enumerate(pages):
        linked_headings = [
            (text, links[0]) for text, links in brute_news.parse_headings(html) if links
        ]
        expected += [
            (fetch_id, headline_no, *headline)
            for headline_no, headline in enumerate(linked_headings, 1)
        ]
    assert_rows_equal(
        headlines.extract_headlines(_create_news_pages_df(spark, pages)).select(
            "fetch_id", "headline_no", "title", "link"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "filler", ["<b>x</b>", "<", "x ", " ", "<i a=1 b='2'>", "<!---->"]
)
def test_long_pages_and_headings_are_not_truncated(spark, filler):
    page = f"{filler * 100_000} <h2><a href=/last>start {filler * 100_000} end"
    headline = headlines.extract_headlines(_create_news_pages_df(spark, [page])).first()
    assert (headline.link, headline.title[:5], headline.title[-3:]) == (
        "/last",
        "start",
        "end",
    )


def test_query_parameter_is_not_decoded_as_html_entity(spark):
    headline = headlines.extract_headlines(
        _create_news_pages_df(
            spark, ['<h2><a href="/x?a&copy=1&amp;b&#61;2">&copy 2024</a></h2>']
        )
    ).first()
    assert (headline.link, headline.title) == ("/x?a&copy=1&b=2", "© 2024")


def test_supports_custom_tags_and_link_date_parsers(spark):
    pages_df = _create_news_pages_df(
        spark,
        ["<ul><li>one<li>two</li></ul><h2><a href=/a-20240115-b>t</a>"],
        journal="NEW",
    )
    assert pages_df.select(markup.extract_headings(col("html"), "li")).first()[0] == [
        "one",
        "two",
    ]
    assert headlines.extract_headlines(pages_df).first().link_date is None
    assert (
        headlines.extract_headlines(pages_df, {"NEW": date_in_slug}).first().link_date
        == DAY
    )


def test_headline_extraction(spark, data_dir):
    actual_df = news.headline_extraction(spark, data_dir)
    expected_headings = brute_news.extract_linked_headings(
        read_rows(data_dir, "news_pages")
    )
    assert_rows_equal(
        actual_df,
        [tuple(map(heading.get, actual_df.columns)) for heading in expected_headings],
    )


def test_daily_scrape(spark, data_dir):
    assert_rows_equal(
        news.news_daily_scrape(spark, data_dir),
        brute_news.get_expected_daily_articles(read_rows(data_dir, "news_pages")),
    )


def test_headline_lifetimes(spark, data_dir):
    headings_by_story = defaultdict(list)
    expected = []
    for heading in brute_news.extract_linked_headings(
        read_rows(data_dir, "news_pages")
    ):
        if heading["link_date"]:
            headings_by_story[heading["journal"], heading["link"]].append(heading)
    for story_key, headings in headings_by_story.items():
        run_dates, urls, titles = (
            {heading[name] for heading in headings}
            for name in ("run_date", "url", "title")
        )
        latest = max(
            headings,
            key=lambda heading: (
                heading["run_date"],
                heading["fetch_id"],
                -heading["headline_no"],
            ),
        )
        expected.append(
            (
                *story_key,
                len(headings),
                min(run_dates),
                max(run_dates),
                len(urls),
                len(titles),
                latest["title"],
            )
        )
    assert_rows_equal(news.headline_lifetimes(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("href", "inner", "link", "title"),
    [
        ("caf&eacute-x", "&not<i>in;</i>", "café-x", "¬in;"),
        (
            "?a&copy=1&notes&copy;&#241&#xF1;&eacute",
            "&am<!-- -->p; <<b>!>",
            "?a&copy=1&notes©ññé",
            "&amp; <!>",
        ),
    ],
)
def test_html_entity_boundaries_match_browser_parsing(spark, href, inner, link, title):
    actual_df = headlines.extract_headlines(
        _create_news_pages_df(spark, [f'<h2><a href="{href}">{inner}</a></h2>'])
    )
    assert_rows_equal(actual_df.select("link", "title"), [(link, title)])
