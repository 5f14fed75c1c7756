"""Extract publication dates from article URLs. Each newspaper uses its own URL format."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    split_part,
    substring,
    substring_index,
    when,
)

from cityvane.functions.calendar import parse_date_strict

LinkRules = Mapping[str, Callable[[Column], Column]]


def _second_last_part(text: Column, separator: str) -> Column:
    return split_part(text, lit(separator), lit(-2))


def date_in_folder(link: Column) -> Column:
    """Extract the date from a URL such as ``.../2024-06-19/story.html``."""
    return parse_date_strict(_second_last_part(link, "/"), "yyyy-MM-dd")


def date_in_slug(link: Column) -> Column:
    """Extract the date from a URL such as ``.../story-20240619093000-nt.html``."""
    slug = substring_index(link, "/", -1)
    return parse_date_strict(substring(_second_last_part(slug, "-"), 1, 8), "yyyyMMdd")


JOURNALS: LinkRules = {"EL_BRUMAL": date_in_folder, "ZQD": date_in_slug}


def link_date(link: Column, journal: Column, rules: LinkRules = JOURNALS) -> Column:
    """Extract the date from ``link`` using its newspaper's rule; null for an undated link or an unknown newspaper."""
    return coalesce(
        *(when(journal == name, rule(link)) for name, rule in rules.items())
    )
