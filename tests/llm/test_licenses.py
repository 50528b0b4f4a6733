"""Test license scanning against a naive word-by-word search and on synthetic license notices."""

import random
import re

from qxbook.llm import queries
from qxbook.llm.license_templates import Template
from qxbook.llm.licenses import scan_licenses
from tests.llm.support import make_documents_df, generate_text
from tests.support import get_physical_plan, collect_dicts, collect_sorted_tuples

LICENSE_MARKERS = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def search(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", lowercased)
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in LICENSE_MARKERS.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_marker_scan_matches_naive_search(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "CC",
        "cc",
        "BY",
        "by",
        "General public",
        "LICENSE",
        "LİCENSE",
        "all rights",
        "reserved",
        "é",
    ]
    separators = [" ", " ", "-", "\n", "_", "", "\xa0"]
    texts = [
        "".join(rng.choice(fragments) + rng.choice(separators) for _ in range(n % 30))
        for n in range(400)
    ]
    rows = [
        *enumerate([*texts, None, "", "!?", "by cc " * 30_000]),
        (1, texts[1]),
        (None, "cc by"),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_scan(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    expected = sorted(
        ((doc_id, *search(text)) for doc_id, text in rows),
        key=lambda row: (row[0] is not None, row[0]),
    )
    assert collect_sorted_tuples(result_df.drop("labels", "score")) == expected
    assert set(
        collect_sorted_tuples(
            result_df.selectExpr("n_base > 0", "score", "labels = base_labels")
        )
    ) == {
        (False, 0.0, True),
        (True, 1.0, True),
    }


def test_template_matching_tolerates_small_edits_but_requires_key_phrases(spark):
    mit_template = (
        "Permission is hereby granted, {}, to any {}person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software '
        "without restriction"
    )
    cases = {
        "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
        "Licensed under the Apache Software License, version 2.0": {"apache-2.0"},
        "Licensed under the Apache License, Version 1.1": set(),
        f" {generate_text(1, 9)} ".join(
            ["Apache", "licensed", "under the license", "version 2.0"]
        ): set(),
        mit_template.format("free of charge", "natural or legal "): {"mit"},
        mit_template.format("for a small charge", ""): set(),
        "under the GNU General Public License, version 3": {"gpl", "gpl-3.0"},
        "under the GNU Lesser General Public License, version 3": {"gpl", "lgpl-3.0"},
        "CC BY-NC 4.0. Parts under the MIT license": {"cc-by", "cc-by-nc-4.0", "mit"},
    }
    rows = [
        (n, f"{generate_text(n, 20)}\n{text}\n{generate_text(n, 5)}")
        for n, text in enumerate(cases)
    ]
    actual = collect_sorted_tuples(
        scan_licenses(make_documents_df(spark, rows)), "doc_id", "matches"
    )
    assert [{match["label"] for match in matches} for _, matches in actual] == list(
        cases.values()
    )
    assert actual[0][1] == [
        {"label": "apache-2.0", "is_marker": False, "start": 20, "score": 1.0}
    ]


def test_missing_common_word_is_penalized_less_than_rare_word(spark):
    rows = [
        (1, "Licensed under an Apache License, Version 2.0"),
        (2, "Issued under the Apache License, Version 2.0"),
    ]
    scanned_df = scan_licenses(
        make_documents_df(spark, [*rows, *((n, "the end") for n in range(3, 40))])
    )
    (_, [missing_common_score]), (_, [missing_rare_score]) = collect_sorted_tuples(
        scanned_df, "doc_id", "matches.score"
    )[:2]
    assert 0.7 < missing_rare_score < missing_common_score < 1


def test_only_candidate_texts_are_rescanned(spark, tmp_path):
    rows = [(n, f"{generate_text(n)} all rights by license") for n in range(50)] + [
        (50, "Under CC-BY")
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_scan(spark, str(tmp_path))
    assert not re.search(
        "documents.parquet|translate|regexp", get_physical_plan(result_df)
    )
    candidates_df = spark.read.parquet(*result_df.inputFiles()).where("folded != ''")
    assert (
        collect_sorted_tuples(candidates_df, "doc_id")
        == collect_sorted_tuples(result_df.where("n_base > 0"), "doc_id")
        == [(50,)]
    )


def test_tokenization_handles_special_characters_and_edge_case_rows(spark, tmp_path):
    characters = [*map(chr, range(256)), "\u212a", "\u2003", "😀"]
    texts = [f"{char}CC{char}{char}by{char}" for char in characters] + [None, "", "  "]
    rows = [(None, "cc by"), *sorted(2 * list(enumerate(texts)))]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.license_scan(spark, str(tmp_path))
    assert collect_sorted_tuples(result_df.drop("labels", "score")) == [
        (doc_id, *search(text)) for doc_id, text in rows
    ]


def test_key_phrases_can_be_empty_or_outside_template_text(spark):
    docs_df = make_documents_df(
        spark, enumerate(["Share Été", "share Été, only here", "share été only here"])
    )
    for key_phrases, expected_counts in {
        (): [1, 1, 0],
        ("Only here",): [0, 1, 0],
    }.items():
        scanned_df = scan_licenses(
            docs_df, [Template("own", "share Été", key_phrases)], []
        )
        assert [
            len(matches)
            for _, matches in collect_sorted_tuples(scanned_df, "doc_id", "matches")
        ] == expected_counts


def test_empty_input(spark):
    assert collect_dicts(scan_licenses(make_documents_df(spark, []))) == []
