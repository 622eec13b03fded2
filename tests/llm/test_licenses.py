"""Tests for license detection, using synthetic statements worded like real license notices."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import generate_text, table
from tests.support import values
from tillbook.llm.corpus import read_table
from tillbook.llm.jobs import license_statements
from tillbook.llm.licenses import LicenseRule, load_bundled_rules, scan_licenses

RULES = load_bundled_rules()
PLAIN_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
STATEMENTS = {
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl",
        "gpl-3.0",
    ],
    "See the GNU Lesser General Public License v2.1": ["gpl", "lgpl-2.1"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa-3.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd-4.0"],
    "Copyright (c) 2021 Nobody. ALL RIGHTS\nRESERVED. Tous droits réservés.": [
        "copyright",
        "reserved",
    ],
    "Licensed under the Frobnitz Terms.": ["other"],
    "It is not licensed under the MIT License, and not in the public domain.": [],
    "Ich fahre mit dem Zug. The author took artistic license.": [],
    "acc by, cc bye, all rights reservedé, general publİc license": [],
}


def split_words(text: str | None) -> list[str]:
    return [
        word.decode()
        for word in re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())
    ]


def brute_force_detections(text: str | None, rules: list[LicenseRule]) -> list[tuple]:
    """Try every rule at every word, without keyword prefiltering, and resolve overlaps pairwise."""
    normalized = " ".join(split_words(text))
    candidates = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(
            rf"(?<![^ ])(?=((?:{rule.pattern}))(?![^ ]))", normalized, re.ASCII
        ):
            start = normalized.count(" ", 0, match.start())
            label = re.sub(
                r"\$(\d)", lambda group_ref: match[int(group_ref[1]) + 1], rule.label
            )
            candidates.append(
                (
                    start,
                    start + match[1].count(" ") + 1,
                    rule_index,
                    label,
                    rule.priority,
                )
            )

    def suppresses(other: tuple, candidate: tuple) -> bool:
        other_span = set(range(*other[:2]))
        candidate_span = set(range(*candidate[:2]))
        if other[4] != candidate[4]:
            return other[4] > candidate[4] and bool(other_span & candidate_span)
        return other_span > candidate_span or (
            other_span == candidate_span and other[2] < candidate[2]
        )

    return [
        (*candidate[:4], any(suppresses(other, candidate) for other in candidates))
        for candidate in sorted(candidates)
    ]


def detections(row) -> list[tuple]:
    return [
        (
            detection.start,
            detection.end,
            detection.rule,
            detection.label,
            detection.suppressed,
        )
        for detection in row.detections
    ]


def test_labels_common_license_statements(spark):
    scanned_df = scan_licenses(table(spark, list(enumerate(STATEMENTS))))
    assert {row.text: row.licenses for row in scanned_df.collect()} == STATEMENTS
    scores = dict(values(scanned_df, "doc_id", "score"))
    assert [scores[doc_id] for doc_id in (5, 3, 4, 9, 10, 11)] == [
        1,
        0.95,
        0.8,
        0.4,
        0,
        0,
    ]


def test_detections_match_brute_force_on_generated_examples_of_every_rule(spark):
    texts = []
    for rule in RULES:

        @settings(max_examples=6, deadline=None, derandomize=True, database=None)
        @given(
            st.from_regex(
                re.compile(
                    rule.pattern.replace(r"\S+", "some").replace(r"\d", "[0-9]")
                ),
                fullmatch=True,
            )
        )
        def draw(example):
            assert set(example.split()) & set(rule.keywords), f"{rule} would miss it"
            texts.append(example)

        draw()
    rows = [
        (n, f"{generate_text(n, n % 3)} {', '.join(texts[n::150])}") for n in range(150)
    ]
    scanned_rows = scan_licenses(table(spark, rows)).collect()
    assert [detections(row) for row in scanned_rows] == [
        brute_force_detections(row.text, RULES) for row in scanned_rows
    ]
    assert {
        detection.rule for row in scanned_rows for detection in row.detections
    } == set(range(len(RULES))) and len(RULES) > 300


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    rule_specs = [("b c", 1), ("b c", 1), ("a b c", 1), ("x b", 2)]
    rules = [
        LicenseRule(f"r{n}", ("b",), pattern, priority, 0.5)
        for n, (pattern, priority) in enumerate(rule_specs)
    ]
    scanned_df = scan_licenses(
        table(spark, list(enumerate(["b c", "a b c", "x b c", "x b b c"]))), rules
    )
    assert [licenses for _, licenses in values(scanned_df, "doc_id", "licenses")] == [
        ["r0"],
        ["r2"],
        ["r3"],
        ["r0", "r3"],
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "cc by " * 50_000),
        (4, f"{generate_text(1, 50_000)} MIT license"),
        *[(None, "CC-BY")] * 2,
    ]
    docs = table(spark, rows).selectExpr(
        "*", "1 AS licenses", "2 AS detections", "3 AS N_WORDS"
    )
    scanned_df = scan_licenses(docs).selectExpr(
        "doc_id", "n_words", "size(detections)", "licenses", "`a.b`"
    )
    assert values(scanned_df) == [
        (1, 0, 0, [], "extra"),
        (2, 0, 0, [], "extra"),
        (3, 100_000, 50_000, ["cc-by"], "extra"),
        (4, 50_002, 1, ["mit"], "extra"),
        *[(None, 2, 1, ["cc-by"], "extra")] * 2,
    ]
    assert scan_licenses(table(spark, [])).count() == 0


def test_job_reports_every_occurrence_of_plain_phrases(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    result_rows = license_statements(spark, sample_dir).collect()
    assert len(result_rows) == len(texts) and any(row.n_base for row in result_rows)
    for row in result_rows:
        words = split_words(texts[row.doc_id])
        occurrences = [
            (start, label)
            for phrase, label in PLAIN_PHRASES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in occurrences]
        labels = {label for _, label in occurrences}
        span = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(words),
            len(occurrences),
            *span,
            ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


@pytest.mark.parametrize("unwanted", ["Python", "Arrow", "Exchange"])
def test_query_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys, unwanted):
    license_statements(spark, sample_dir).explain()
    assert unwanted not in capsys.readouterr().out
