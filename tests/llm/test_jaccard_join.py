import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import replace_random_words, generate_text, table
from tests.support import values
from tillbook.llm import jaccard_join
from tillbook.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from tillbook.llm.minhash import (
    SimilarityConfig,
    prune_candidates,
    has_matching_band,
    build_shingle_sets,
    compute_signatures,
)


def get_shingles(text: str | None) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return (
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1))}
        if words
        else {text or ""}
    )


def brute_force_near_duplicates(rows: list[tuple]) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [get_shingles(text) for _, text in rows]
    adjacency = np.array(
        [[5 * len(a & b) >= 4 * len(a | b) for b in shingle_sets] for a in shingle_sets]
    )
    roots = np.arange(len(rows))
    for _ in rows:
        roots = np.where(adjacency, roots, len(rows)).min(axis=1)
    return Counter(
        (rows[n][0], rows[root][0], adjacency[n].sum() - 1, root == n)
        for n, root in enumerate(roots)
    )


@pytest.mark.parametrize("block_nodes", [256, 8])
def test_clusters_and_edge_counts_match_brute_force(spark, block_nodes):
    chain_words = generate_text(1, 400).split()
    long_text = generate_text(2, 6_000)
    rows = [
        (n, replace_random_words(generate_text(0, 120), n, n % 4)) for n in range(60)
    ]
    rows += [(100 + n, " ".join(chain_words[10 * n :][:120])) for n in range(12)]
    rows += [(200 + n, generate_text(3, 104 - n)) for n in (0, 20)] + [
        (250 + n, generate_text(4, 104 - n)) for n in (0, 21)
    ]
    rows += [
        (300 + n, f"{generate_text(5, 50)} {generate_text(50 + n, 20)}")
        for n in range(30)
    ]
    rows += [
        (400, None),
        (401, ""),
        (402, "!!"),
        (403, "??"),
        (404, "Few words."),
        (405, "few, WORDS"),
        (406, "few"),
    ]
    rows += [
        (407, long_text),
        (408, replace_random_words(long_text, 1, 30)),
        (409, long_text[:20_000] + generate_text(6, 3_000)),
    ]
    rows += [
        (410, generate_text(7, 30)),
        (410, generate_text(7, 30)),
        (None, generate_text(7, 30)),
        (None, generate_text(8, 30)),
    ]
    result_df = find_near_duplicates(
        table(spark, rows).repartition(3), block_nodes=block_nodes
    )
    assert Counter(values(result_df)) == brute_force_near_duplicates(rows)


def test_large_cluster_spanning_many_blocks_matches_brute_force(spark):
    original = generate_text(0, 120)
    rows = [
        (n, replace_random_words(original, n, n_edits))
        for n, n_edits in enumerate([4, 3, 2, 2] + [1, 2] * 250)
    ]
    rows += [rows[10], (600, rows[11][1]), (None, original)]
    result_df = find_near_duplicates(table(spark, rows), block_nodes=16)
    assert Counter(values(result_df)) == brute_force_near_duplicates(rows)


def test_near_duplicates_are_delta_encoded():
    texts = [replace_random_words(generate_text(0, 500), n, 2) for n in range(100)]
    block = pa.table(
        {"block": [0] * 100, "node": range(100), "copies": [1] * 100, "text": texts}
    )
    *delta_sizes, base_size = map(
        len, jaccard_join._delta_encode_block(block, 5)["shingles"].to_pylist()
    )
    assert base_size == 8 * 496 and max(delta_sizes) <= 8 * 2 * 2 * 5


def test_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 1, 1)),
        (3, "own text"),
        (None, other_text),
        (None, other_text),
        (4, None),
    ]
    docs = table(spark, rows + [(n, text) for n in range(10, 600)])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (2, text),
        (3, "own text"),
        (4, None),
        (None, other_text),
    ]


def test_empty_table(spark):
    assert find_near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("shared_words", "least", "most"), [(84, 300, 300), (44, 0, 0)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, least, most
):
    def make_signatures(n_words: int) -> np.ndarray:
        return compute_signatures(
            *build_shingle_sets(
                pa.array([generate_text(n, n_words) for n in range(300)]), 5
            ),
            160,
        )

    left = make_signatures(104)
    right = make_signatures(shared_words)
    assert (left == right).mean() == pytest.approx((shared_words - 4) / 100, abs=0.01)
    candidates = has_matching_band(left, right, 5)
    assert (
        candidates.any()
        and least
        <= prune_candidates(left, right, candidates, SimilarityConfig().hurdles()).sum()
        <= most
    )


def test_posterior_matches_beta_tail_probability():
    assert SimilarityConfig().posterior(0, 0) == pytest.approx(0.2)
    assert SimilarityConfig().posterior(3, 3) == pytest.approx(1 - 0.8**4)
