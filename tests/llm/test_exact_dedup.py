import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import generate_text, run_reference_sql, table
from tests.support import assert_same_rows, values
from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.jobs import exact_duplicates


def brute_force_exact_duplicates(rows: list[tuple]) -> Counter:
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[re.sub("[ \t-\r]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for normalized_text, members in groups.items():
        ids = [member[3] for member in sorted(members, key=lambda member: member[:3])]
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize(("partitions", "bits_per_round"), [(1, 3), (11, 1), (11, 3)])
def test_duplicates_match_brute_force_for_any_tree_shape(
    spark, partitions, bits_per_round
):
    rng = random.Random(0)
    long_text = generate_text(0, 50_000)
    rows = [
        (
            n,
            generate_text(rng.randrange(80), 3).replace(
                " ", rng.choice([" ", "\t\n", "\x0b"])
            ),
        )
        for n in range(300)
    ]
    rows += [(n, "a hot text") for n in range(1_000, 1_600)]
    rows += [
        (400, None),
        (401, ""),
        (402, " \r"),
        (403, "\xa0"),
        (404, "A hot text"),
        (None, "a hot text"),
    ]
    rows += [
        (405, "twice"),
        (405, "twice"),
        (None, "no id"),
        (406, long_text),
        (407, long_text + "."),
        (408, long_text + " "),
    ]
    result_df = find_exact_duplicates(
        table(spark, rows).repartition(partitions), bits_per_round, run_length=16
    )
    assert Counter(values(result_df)) == brute_force_exact_duplicates(rows)


def test_empty_table(spark):
    assert find_exact_duplicates(table(spark, [])).count() == 0


def test_job_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_duplicates(spark, sample_dir),
        run_reference_sql(sample_dir, "exact_duplicates"),
    )
