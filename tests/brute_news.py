"""Pure-Python reference implementation of the Spark news pipeline, built on the standard library's HTML parser."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date
from html.parser import HTMLParser


class _HeadingParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.found, self._open = [], None

    def handle_starttag(self, tag, attrs):
        if re.fullmatch("h[1-6]", tag):
            self._open = {"text": "", "links": []} if tag == "h2" else None
            self.found += [self._open] if self._open else []
        elif tag == "a" and self._open:
            self._open["links"].append(dict(reversed(attrs)).get("href"))

    def handle_endtag(self, tag):
        if tag == "h2":
            self._open = None

    def handle_data(self, data):
        if self._open and not self.cdata_elem:
            self._open["text"] += data


def parse_headings(html: str | None) -> list[tuple[str, list[str | None]]]:
    """Return the text and anchor hrefs of each ``h2`` heading."""
    parser = _HeadingParser()
    parser.feed(html or "")
    parser.close()
    return [(heading["text"].strip(), heading["links"]) for heading in parser.found]


def link_date(link: str | None, journal: str) -> date | None:
    patterns = {
        "EL_BRUMAL": r"(?:.*/)?(\d{4})-(\d\d)-(\d\d)/[^/]*",
        "ZQD": r"(?:.*[/-])?(\d{4})(\d\d)(\d\d)[^/-]*-[^/-]*",
    }
    match = journal in patterns and re.fullmatch(patterns[journal], link or "")
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def extract_linked_headings(pages: Iterable[dict]) -> list[dict]:
    """Return every linked heading from successfully fetched front pages, along with its page's columns."""
    rows = []
    for page in pages:
        if page["page_kind"] == "front" and page["http_status"] == 200:
            linked_headings = [
                (text, links[0])
                for text, links in parse_headings(page["html"])
                if links
            ]
            for headline_no, (title, link) in enumerate(linked_headings, 1):
                rows.append(
                    page
                    | dict(
                        headline_no=headline_no,
                        title=title,
                        link=link,
                        link_date=link_date(link, page["journal"]),
                    )
                )
    return rows


def _extract_description(page: dict | None) -> str | None:
    if page is None or page["http_status"] is None:
        return None
    if page["http_status"] != 200:
        return (
            f"Error: Unable to fetch the webpage with status code {page['http_status']}"
        )
    return next(
        (text for text, _ in parse_headings(page["html"])), "No description found."
    )


def _get_latest_fetches(pages: Iterable[dict]) -> dict[tuple, dict]:
    return {
        (page["run_date"], page["page_kind"], page["url"]): page
        for page in sorted(pages, key=lambda page: page["fetch_id"])
    }


def get_expected_daily_articles(pages: Iterable[dict]) -> list[tuple]:
    """Return (run date, title, link, description, journal, status) for each headline dated on its run date."""
    latest_fetches = _get_latest_fetches(pages)
    rows = []
    for heading in extract_linked_headings(latest_fetches.values()):
        if heading["link_date"] == heading["run_date"]:
            article = latest_fetches.get(
                (heading["run_date"], "article", heading["link"])
            )
            status = article and article["http_status"]
            rows.append(
                (
                    heading["run_date"],
                    heading["title"],
                    heading["link"],
                    _extract_description(article),
                    heading["journal"],
                    status,
                )
            )
    return rows


def get_expected_stories(pages: Iterable[dict]) -> list[tuple]:
    """Return (run date, link, journal, title, description) for each story."""
    successful_pages = sorted(
        (page for page in pages if page["http_status"] == 200),
        key=lambda page: page["fetch_id"],
    )
    latest_fetches = _get_latest_fetches(successful_pages)
    first_headlines = {}
    for heading in extract_linked_headings(successful_pages):
        if heading["link_date"] == heading["run_date"]:
            first_headlines.setdefault(
                (heading["run_date"], heading["link"]),
                (heading["journal"], heading["title"]),
            )
    return [
        (
            run_date,
            link,
            *headline,
            _extract_description(latest_fetches.get((run_date, "article", link))),
        )
        for (run_date, link), headline in first_headlines.items()
    ]
