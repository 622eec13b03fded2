"""Test the vectorised primitives against plain Python reference implementations."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm.arrays import lengths_to_offsets, iter_text_chunks, tokenize_words
from tillbook.llm.learning import forward_backward, viterbi
from tillbook.llm.suffix_sorting import sort_suffixes


@settings(deadline=None)
@given(st.lists(st.text("abAÉé1 .\n\0", max_size=60), min_size=1, max_size=5))
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts += ["abcdefgh12345678x", "12345678abcdefghx abcdefgh12345678X abcdefgh"]
    expected = [re.findall(r"[^ .\n\0]+", text.lower()) for text in texts]
    words = tokenize_words(pa.array(texts))
    assert np.diff(words.offsets).tolist() == [len(tokens) for tokens in expected]
    all_tokens = list(itertools.chain(*expected))
    hashes = words.hashes.tolist()
    assert len(set(zip(all_tokens, hashes))) == len(set(all_tokens)) == len(set(hashes))


def test_chunking_keeps_every_text_intact():
    texts = ["x" * 700_000, None, "", "y" * 400_000, "z" * 400_000, "end"]
    chunks = [chunk.to_pylist() for chunk in iter_text_chunks(pa.array(texts))]
    assert len(chunks) > 1 and list(itertools.chain(*chunks)) == [
        text or "" for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"abab", b"\0", b"\xff" * 7]), min_size=1, max_size=80
    ),
    st.integers(1, 50),
)
def test_suffixes_are_sorted_and_bucketed_by_prefix(parts, depth):
    data = b"".join(parts)
    suffixes, pointers = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    valid_starts = [start for start in suffixes.tolist() if start + depth <= len(data)]
    prefixes = [data[start : start + depth] for start in valid_starts]
    assert sorted(suffixes) == list(range(len(data))) and prefixes == sorted(prefixes)
    assert (
        len(set(zip(prefixes, pointers[valid_starts])))
        == len(set(prefixes))
        == len(set(pointers[valid_starts]))
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([4, 0, 1, 3, 0])
    scores = rng.normal(size=(8, 3))
    transitions = rng.normal(size=(3, 3))
    best_labels = []
    state_marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(offsets):
        positions = np.arange(start, end)
        paths = [
            np.array(path, int)
            for path in itertools.product(range(3), repeat=end - start)
        ]
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        best_labels += paths[weights.argmax()].tolist()
        for path, probability in zip(paths, weights / weights.sum()):
            state_marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert viterbi(scores, transitions, offsets).tolist() == best_labels
    actual_marginals, actual_counts = forward_backward(scores, transitions, offsets)
    assert actual_marginals == pytest.approx(
        state_marginals
    ) and actual_counts == pytest.approx(transition_counts)
