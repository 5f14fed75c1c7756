"""Extract headings from HTML pages.

Pages are scanned with Spark's regex functions, so they never leave the JVM. Only the short extracted
strings are passed to Python, to decode character entities. The patterns do not backtrack and accept
end of input in place of any closing delimiter, so malformed HTML is processed in linear time.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_TAG_REST = rf"(?:[^>=]++|=\s*+{_VALUE})*+>?+"
_TAG = rf"</?[a-z]{_TAG_REST}|<[!?/][^>]*+>?+"
_HIDDEN = "|".join(
    [
        r"<!--.*?(?:-->|\z)",
        *(
            rf"<{name}{_NAME_END}.*?(?:</{name}{_NAME_END}[^>]*+>?+|\z)"
            for name in ("script", "style")
        ),
    ]
)
_ANY_HEADING = rf"<h[1-6]{_NAME_END}"
_ANCHOR = rf"<a{_NAME_END}"
_HREF = r"href(?=[\s/>=])"
_OTHER_ATTRIBUTES = (
    rf"(?:[\s/]++|(?!{_HREF})[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?+)*+"
)

# Placeholder for stripped markup, so that no entity spans it. It is itself markup, so it cannot occur in the text.
_TEXT_SEPARATOR = "<!>"
_ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z0-9]+[;=]?))")


def _build_until_pattern(stop_pattern: str) -> str:
    """Build a regex that consumes input up to the first ``stop_pattern`` match outside tags, comments and scripts."""
    return rf"(?:[^<]++|(?!{stop_pattern})(?:{_HIDDEN}|{_TAG}|<))*+"


def _build_heading_pattern(tag: str) -> str:
    start = rf"<{tag}{_NAME_END}"
    end = rf"</?{tag}{_NAME_END}|{_ANY_HEADING}"
    return rf"(?is)\G{_build_until_pattern(start)}{start}{_TAG_REST}({_build_until_pattern(end)})"


def extract_headings(page: Column, tag: str = "h2") -> Column:
    """Extract the inner HTML of every ``tag`` element outside comments, scripts and styles, in document order.

    A heading ends at its end tag, at the start of another heading or at the end of the page.
    """
    return regexp_extract_all(page, lit(_build_heading_pattern(tag)), 1)


def extract_first_heading(page: Column, tag: str = "h2") -> Column:
    """Return the first `extract_headings` match, or null if there is none. The rest of the page is not scanned."""
    return when(
        page.rlike(_build_heading_pattern(tag)),
        regexp_extract(page, _build_heading_pattern(tag), 1),
    )


def extract_first_anchor(markup: Column) -> Column:
    """Return the start tag of the first anchor in ``markup``, or an empty string if there is none."""
    return regexp_extract(
        markup, rf"(?is)^{_build_until_pattern(_ANCHOR)}({_ANCHOR}{_TAG_REST})", 1
    )


def extract_raw_href(anchor: Column) -> Column:
    """Return the undecoded ``href`` of an anchor's start tag, or null if it has none."""
    hrefs = regexp_extract_all(
        anchor, lit(rf"(?is)^<a{_OTHER_ATTRIBUTES}{_HREF}\s*+=\s*+({_VALUE})"), 1
    )
    return regexp_replace(get(hrefs, 0), r"""(?s)^(["'])(.*)\1\z""", "$2")


def extract_raw_text(markup: Column) -> Column:
    """Replace tags, comments, scripts and styles with separators, leaving text segments for `decode_text`."""
    return regexp_replace(markup, rf"(?is){_HIDDEN}|{_TAG}", _TEXT_SEPARATOR)


def _decoded(raw: Column, decode: Callable[[str], str]) -> Column:
    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [text and decode(text) for text in batch.to_pylist()], pa.string()
        )

    # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return arrow_udf(decode_batch, StringType()).asNondeterministic()(raw)


def decode_text(raw: Column) -> Column:
    """Decode entities in `extract_raw_text` output and trim whitespace, including non-breaking spaces."""
    decoded = _decoded(
        raw, lambda text: "".join(map(html.unescape, text.split(_TEXT_SEPARATOR)))
    )
    return regexp_replace(decoded, r"(?U)^\s++|(?<!\s)\s++\z", "")


def decode_link(raw: Column) -> Column:
    """Decode entities in `extract_raw_href` output, preserving query parameters such as ``&copy=1`` or ``&notes``."""

    def decode_entity(match: re.Match) -> str:
        return html5.get(match[1], match[0]) if match[1] else html.unescape(match[0])

    return _decoded(raw, lambda link: _ENTITY.sub(decode_entity, link))
