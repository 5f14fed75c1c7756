import random
import re
import string

from cityvane.llm.licenses import BASE_PHRASES, scan_licenses, create_template_table
from tests.llm.corpora import create_corpus_df, make_edge_case_rows
from tests.support import assert_rows_equal, get_final_plan


def find_verbatim_matches(text: str | None) -> tuple[int, tuple]:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = [(phrase.text.split(), phrase.label) for phrase in BASE_PHRASES]
    matches = (
        (start, label)
        for start in range(len(tokens))
        for phrase, label in phrases
        if tokens[start : start + len(phrase)] == phrase
    )
    return len(tokens), tuple(matches)


def test_verbatim_phrases_match_brute_force_without_python_udfs(spark):
    rng = random.Random(0)
    fragments = [
        "CC BY-NC",
        "cc by",
        "nc",
        "under the",
        "MIT_License",
        "the mit",
        "Apache License,",
        "version 2.0",
        "ÉCC",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=doc_id % 40)))
        for doc_id in range(200)
    ]
    rows += [
        rows[39],
        (None, rows[38][1]),
        (500, "cc by nc " * 2000),
        (501, "cc by nc"),
        *make_edge_case_rows(),
    ]
    scanned_df = scan_licenses(
        create_corpus_df(spark, rows), create_template_table(spark, BASE_PHRASES)
    )
    assert not re.search("Python|Pandas|InArrow", get_final_plan(scanned_df))
    result = [
        (row.doc_id, row.n_words, tuple((m.start, m.label) for m in row.matches))
        for row in scanned_df.collect()
    ]
    assert_rows_equal(
        result, [(doc_id, *find_verbatim_matches(text)) for doc_id, text in rows]
    )


def test_detects_edited_notices_across_adjacent_diagonals(spark):
    # The notices are altered for this test.
    prefix = "Redistribution and use in source and binary forms,"
    suffix = "are permitted provided that the following conditions are met"
    texts = [
        f"// {prefix} with or without modification, {suffix}:",
        f"Note. {prefix} with or without any further modification, {suffix}",
        f"{prefix} {suffix}",
        f"{suffix} {prefix}",
        f"{prefix} {'filler ' * 40} {suffix}",
        "This work is licensed under the GNU General Public License, version 3. All rights reserved.",
    ]
    result = sorted(scan_licenses(create_corpus_df(spark, enumerate(texts))).collect())
    assert [row.labels for row in result] == [
        ["bsd"],
        ["bsd"],
        ["bsd"],
        [],
        [],
        ["all-rights-reserved", "gpl-3"],
    ]
    assert [row.score for row in result] == [1, 21 / 23, 17 / 21, 0, 0, 1]
    assert [(match.start, match.end) for match in result[1].matches] == [(1, 24)]


def test_empty_tables(spark):
    assert scan_licenses(create_corpus_df(spark, [])).collect() == []
    assert (
        scan_licenses(
            create_corpus_df(spark, [(1, "cc by nc")]), create_template_table(spark, [])
        )
        .first()
        .labels
        == []
    )
