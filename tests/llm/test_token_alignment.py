import hashlib
import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.corpus import generate_text, table
from tests.support import values
from tillbook.llm import corpus
from tillbook.llm.jobs import token_alignments
from tillbook.llm.token_alignment import align_tokens, count_links, score_links
from tillbook.llm.token_encoding import PairEncoder, read_vocabularies

# Synthetic fragments that tokenizers treat specially: whitespace variants, control characters and special tokens.
TEXT_FRAGMENTS = [
    *" \n\t\r\0\x1c\x85\xa0　 ᠎.,'aé1日🙂",
    "  ",
    "'s",
    "the",
    "ing",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def vocabularies():
    return read_vocabularies()


@pytest.fixture(scope="module")
def groups_of(vocabularies):
    """Return a reference aligner that encodes the whole text and groups tokens at shared byte offsets."""
    tokenizer_a = Tokenizer.from_str(vocabularies.byte_level)
    tokenizer_b = SentencePieceProcessor(model_proto=vocabularies.pieces)
    tokenizer_a.encode_special_tokens = True

    def piece_byte_length(token_id: int) -> int:
        return (
            1
            if tokenizer_b.is_byte(token_id)
            else len(tokenizer_b.id_to_piece(token_id).replace("▁", " ").encode())
        )

    def compute_groups(text: str | None) -> list[tuple[list[int], list[int]]]:
        if not text or "▁" in text:
            return []
        a_ids = tokenizer_a.encode(f" {text}", add_special_tokens=False).ids
        b_ids = tokenizer_b.encode(text)
        a_ends = {
            end: n
            for n, end in enumerate(
                itertools.accumulate(len(tokenizer_a.id_to_token(i)) for i in a_ids), 1
            )
        }
        b_ends = {
            end: n
            for n, end in enumerate(
                itertools.accumulate(map(piece_byte_length, b_ids)), 1
            )
        }
        boundaries = [
            (0, 0),
            *(
                (a_ends[end], b_ends[end])
                for end in sorted(a_ends.keys() & b_ends.keys())
            ),
        ]
        return [
            (a_ids[start[0] : end[0]], b_ids[start[1] : end[1]])
            for start, end in itertools.pairwise(boundaries)
        ]

    return compute_groups


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS + [" "] * 6, k=rng.randint(1, 12)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("broadcast_bytes", [corpus.MAX_BROADCAST_BYTES, -1])
def test_job_matches_brute_force(
    spark, tmp_path, monkeypatch, groups_of, broadcast_bytes
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = [
        generate_text(n, n, language)
        for n in range(40)
        for language in ("ka", "ös", "ру")
    ] + generate_random_texts(300)
    texts += [
        None,
        "",
        " ",
        "lost ▁ piece",
        generate_text(1, 8_000),
        "a" * 700,
        "=" * 999,
        *["the same"] * 300,
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id"), (3, texts[3])]
    table(spark, rows).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")

    groups_per_doc = [groups_of(text) for _, text in rows]
    links_per_doc = [
        [pair for group in groups for pair in itertools.product(*group)]
        for groups in groups_per_doc
    ]
    doc_freq = Counter(pair for links in links_per_doc for pair in set(links))
    max_doc_freq = Counter()
    for (a_id, _), count in doc_freq.items():
        max_doc_freq[a_id] = max(max_doc_freq[a_id], count)

    def build_expected_row(doc_id: int | None, groups: list, links: list) -> tuple:
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        sizes = (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
        )
        scores = sum(doc_freq[pair] == max_doc_freq[pair[0]] for pair in links), sum(
            doc_freq[pair] for pair in links
        )
        return (
            doc_id,
            *sizes,
            *scores,
            serialized and hashlib.sha256(serialized.encode()).hexdigest(),
        )

    expected = Counter(
        build_expected_row(doc_id, *alignment)
        for (doc_id, _), *alignment in zip(rows, groups_per_doc, links_per_doc)
    )
    assert Counter(values(token_alignments(spark, str(tmp_path)))) == expected


@pytest.mark.parametrize("by_word", [True, False])
def test_per_word_encoding_matches_full_text_encoding(vocabularies, groups_of, by_word):
    encoder = PairEncoder(vocabularies)
    texts = [None, *generate_random_texts(5_000), ""]
    assert encoder.by_word
    encoder.by_word = by_word
    for text, encoded in zip(
        texts,
        encoder.encode([pa.array([text], pa.string()) for text in texts]),
        strict=True,
    ):
        expected_ids = [
            [token for group in groups_of(text) for token in group[side]]
            for side in (0, 1)
        ]
        assert [tokens.ids.tolist() for tokens in encoded] == expected_ids


def test_cut_offsets_split_token_ids_into_alignment_groups(
    spark, vocabularies, groups_of
):
    texts = [generate_text(1, 30), None, generate_text(2, 900, "ру"), "x"]
    for row in align_tokens(
        table(spark, list(enumerate(texts))).coalesce(1), vocabularies
    ).collect():
        spans = itertools.pairwise([(0, 0), *zip(row.a_cuts, row.b_cuts)])
        assert [
            (row.a_ids[a_start:a_end], row.b_ids[b_start:b_end])
            for (a_start, b_start), (a_end, b_end) in spans
        ] == groups_of(texts[row.doc_id])


def test_counts_links_in_large_group_without_materializing_them(
    spark, vocabularies, groups_of
):
    text = "x" + "=" * 200_000
    (row,) = (
        align_tokens(table(spark, [(1, text)]), vocabularies)
        .select("n_links", "links")
        .collect()
    )
    assert (
        row.n_links
        == sum(link.n_links for link in row.links)
        == sum(len(a) * len(b) for a, b in groups_of(text))
    )
    assert len(row.links) < 50


def test_marks_all_tied_pairs_as_best_and_overwrites_existing_output_columns(spark):
    rows = [
        (1, [(7, 1, 2), (7, 3, 1)], 0),
        (2, [(7, 2, 1), (7, 1, 1)], 0),
        (3, [(7, 2, 5)], 0),
        (4, [], 0),
    ]
    aligned_df = table(
        spark,
        rows,
        "number long, links array<struct<a_id: int, b_id: int, n_links: long>>, n_best int",
    )
    assert values(count_links(aligned_df)) == [
        (7, 1, 2, True),
        (7, 2, 2, True),
        (7, 3, 1, False),
    ]
    scored_rows = values(score_links(aligned_df), "number", "n_best", "count_sum")
    assert scored_rows == [(1, 2, 5), (2, 2, 4), (3, 5, 10), (4, 0, 0)]


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no tokens"])
def test_tables_without_tokens(spark, tmp_path, rows):
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert values(token_alignments(spark, str(tmp_path))) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id, _ in rows
    ]
