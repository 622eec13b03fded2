"""Licence detection using ordered pattern rules, implemented entirely with Spark SQL functions.

Each text is tokenised once and prefiltered against the rules' keywords, which eliminates most texts. For the rest,
only rules with a matching keyword are evaluated. They run on a copy of the text in which each word is tagged with its
index, so every match includes its own position. Overlapping detections are then resolved by priority and containment.

All processing is row-local, so there is no shuffle and no text or phrase can become a hot key.
"""

import json
import re
from collections.abc import Sequence
from importlib.resources import files
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import split_ascii_words, bind_once, flatten_packed_rows

_RULE_SCHEMA = "keywords: array<string>, pattern: string, label: string, priority: int, confidence: double, always: boolean"
_TIER_HEADER = re.compile(r"\[(\d+) ([\d.]+)\]")


class LicenseRule(NamedTuple):
    """A detection rule; see ``license_rules.txt`` for the fields. An empty label only suppresses other detections."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float
    always: bool = False


def load_bundled_rules() -> list[LicenseRule]:
    """Load the rules bundled with the library, in file order."""
    rules = []
    for line in (
        (files(__package__) / "license_rules.txt")
        .read_text(encoding="utf-8")
        .splitlines()
    ):
        if header := _TIER_HEADER.match(line):
            tier = int(header[1]), float(header[2])
        elif line and not line.startswith("#"):
            label, keywords, pattern = line.split(maxsplit=2)
            rules.append(
                LicenseRule(
                    label.rstrip("-!"),
                    tuple(keywords.split(",")),
                    pattern,
                    *tier,
                    label.endswith("!"),
                )
            )
    return rules


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Scan the full ``text`` for licence statements and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    Each detection has a ``start`` (zero-based word index), an exclusive ``end``, its ``rule`` index, and that rule's
    ``label``, ``priority``, ``confidence`` and ``always``. A rule produces a detection at every word where it matches.
    A detection is ``suppressed`` if a higher-priority one overlaps it or an equal-priority one contains it; for
    identical spans the earlier rule takes precedence. ``licenses`` lists the sorted, distinct labels of detections that
    are unsuppressed or flagged ``always``. ``score`` is the highest unsuppressed confidence, or 0 if there is none.

    Only A-Z are lower-cased. Null and empty texts have no words. Rows are scanned independently, so duplicates are
    preserved, nulls in other columns have no effect, and empty input yields empty output. Existing columns with these
    four names are overwritten.
    """
    rules = load_bundled_rules() if rules is None else rules
    scan_expr = bind_once(
        split_ascii_words("text"),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            _detect_licenses(words, rules).alias("detections"),
        ),
    )
    # The generator acts as an optimiser barrier. Without it, downstream filters would re-evaluate the scan.
    scanned = docs.select(F.struct("*").alias("row"), F.inline(F.array(scan_expr)))
    reported_sql = "filter(detections, found -> found.label <> '' AND (found.always OR NOT found.suppressed))"
    output_fields = F.struct(
        "n_words",
        "detections",
        F.expr(f"sort_array(array_distinct({reported_sql}.label)) AS licenses"),
        F.expr(
            "coalesce(array_max(filter(detections, found -> NOT found.suppressed).confidence), 0D) AS score"
        ),
    )
    return flatten_packed_rows(scanned.select("row", output_fields.alias("added")))


def _detect_licenses(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules that have a keyword in ``words`` and return their detections with overlaps resolved."""
    rule_dicts = [
        rule._asdict() | {"pattern": _to_indexed_pattern(rule.pattern), "rule": i}
        for i, rule in enumerate(rules)
    ]
    rule_array = F.from_json(
        F.lit(json.dumps(rule_dicts)), f"array<struct<{_RULE_SCHEMA}, rule: int>>"
    )
    keywords = F.split(
        F.lit(" ".join(sorted({word for rule in rules for word in rule.keywords}))), " "
    )

    def apply_candidate_rules(matched_keywords: Column) -> Column:
        candidate_rules = F.filter(
            rule_array,
            lambda rule: F.arrays_overlap(rule["keywords"], matched_keywords),
        )
        detections = bind_once(
            _numbered(words),
            lambda text: F.flatten(
                F.transform(
                    candidate_rules, lambda rule: _find_rule_matches(text, rule)
                )
            ),
        )
        return F.when(
            F.size(matched_keywords) > 0,
            bind_once(F.sort_array(detections), _resolve_overlaps),
        ).otherwise(F.array())

    return bind_once(F.array_intersect(words, keywords), apply_candidate_rules)


def _numbered(words: Column) -> Column:
    """Join words with index tags, e.g. ``<0>all<1>rights<2>``. Words never contain angle brackets."""
    tagged_words = F.transform(
        F.array_append(words, ""),
        lambda word, i: F.concat(F.lit("<"), i, F.lit(">"), word),
    )
    return F.array_join(tagged_words, "")


def _to_indexed_pattern(pattern: str) -> str:
    """Rewrite a pattern for index-tagged text. A match spans the first word's index through the one after the last."""
    body = pattern.replace(r"\S", "[^<>]").replace(" ", r"(?:<\d+>)")
    return rf"\d+>(?:{body})<\d+"


def _find_rule_matches(indexed_text: Column, rule: Column) -> Column:
    def to_detection(match: Column) -> Column:
        return F.struct(
            F.substring_index(match, ">", 1).cast("int").alias("start"),
            F.substring_index(match, "<", -1).cast("int").alias("end"),
            rule["rule"].alias("rule"),
            F.regexp_replace(match, rule["pattern"], rule["label"]).alias("label"),
            *(rule[name].alias(name) for name in ("priority", "confidence", "always")),
        )

    # A lookahead consumes no input, so overlapping matches are all found.
    lookahead_pattern = F.concat(F.lit("<(?=("), rule["pattern"], F.lit("))"))
    return F.transform(
        F.regexp_extract_all(indexed_text, lookahead_pattern), to_detection
    )


def _resolve_overlaps(found: Column) -> Column:
    """Add a ``suppressed`` flag to each detection in ``found``, which must be sorted by ``start``.

    A rule matches at most once per word, so any overlapping detection lies within a fixed-size window of the array.
    This keeps the cost linear in the number of detections.
    """

    def suppresses(other: Column, detection: Column) -> Column:
        overlaps = (other["start"] < detection["end"]) & (
            detection["start"] < other["end"]
        )
        contains = (other["start"] <= detection["start"]) & (
            detection["end"] <= other["end"]
        )
        takes_precedence = (
            (other["start"] < detection["start"])
            | (detection["end"] < other["end"])
            | (other["rule"] < detection["rule"])
        )
        return F.when(
            other["priority"] == detection["priority"], contains & takes_precedence
        ).otherwise(overlaps & (other["priority"] > detection["priority"]))

    def resolve_within_window(radius: Column) -> Column:
        def add_suppressed_flag(detection: Column, index: Column) -> Column:
            neighbours = F.slice(
                found, F.greatest(index - radius, F.lit(0)) + 1, 2 * radius + 1
            )
            return detection.withField(
                "suppressed",
                F.exists(neighbours, lambda other: suppresses(other, detection)),
            )

        return F.transform(found, add_suppressed_flag)

    max_span_length = F.array_max(
        F.transform(found, lambda detection: detection["end"] - detection["start"])
    )
    return bind_once(
        max_span_length * F.size(F.array_distinct(found["rule"])), resolve_within_window
    )
