"""Encode texts into token ids and byte offsets with both a byte-level BPE and a SentencePiece tokenizer."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    ranges,
    to_bytes_and_offsets,
    iter_text_chunks,
)


class Vocabularies(NamedTuple):
    """The contents of the two tokenizer files, which is all an executor needs to load the tokenizers."""

    byte_level: str
    pieces: bytes


class Tokens(NamedTuple):
    """Flattened tokens for a batch of texts. The tokens of text ``i`` are at ``offsets[i]:offsets[i + 1]``.

    ``ends`` holds each token's end byte offset in the concatenated texts.
    """

    ids: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def read_vocabularies(
    folder: str | None = None,
    byte_level_file: str = "byte_bpe_50k.json",
    sentencepiece_file: str = "piece_bpe_32k.model",
) -> Vocabularies:
    """Read a ``tokenizers`` file and a SentencePiece model from ``folder``, by default ``$TOKENIZER_DIR``."""
    root = Path(folder or os.environ["TOKENIZER_DIR"])
    return Vocabularies(
        (root / byte_level_file).read_text(encoding="utf-8"),
        (root / sentencepiece_file).read_bytes(),
    )


class PairEncoder:
    """Encodes texts with both tokenizers, adding a leading space and no special tokens.

    If no token in either vocabulary spans a word boundary, texts are split into segments at those boundaries without
    changing the result. Each distinct segment is then tokenized only once.
    """

    def __init__(self, vocabularies: Vocabularies):
        self.sides = (
            _load_byte_level_tokenizer(vocabularies.byte_level),
            _load_sentencepiece_tokenizer(vocabularies.pieces),
        )
        self.by_word = not any(
            len(_find_word_boundaries(*to_bytes_and_offsets(tokenizer.token_bytes)))
            for tokenizer in self.sides
        )

    def encode(self, batches: Sequence[pa.Array]) -> Iterator[tuple[Tokens, Tokens]]:
        """Yield both tokenizations of each batch. Texts that are null, empty or fail either round trip have no tokens."""
        segments, text_offsets = zip(*map(self._segments, batches))
        dict_array = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        encoded = [tokenizer.encode(dict_array.dictionary) for tokenizer in self.sides]
        is_lossy = ~(encoded[0].is_faithful & encoded[1].is_faithful)
        codes_per_batch = np.split(
            dict_array.indices.to_numpy(),
            lengths_to_offsets([len(batch_segments) for batch_segments in segments])[
                1:-1
            ],
        )
        for codes, offsets in zip(codes_per_batch, text_offsets):
            is_valid_text = np.diff(lengths_to_offsets(is_lossy[codes])[offsets]) == 0
            counts = np.diff(offsets)
            codes = codes[np.repeat(is_valid_text, counts)]
            offsets = lengths_to_offsets(counts * is_valid_text)
            yield encoded[0].spell(codes, offsets), encoded[1].spell(codes, offsets)

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into segments and return the flattened segments with per-text offsets."""
        data, offsets = to_bytes_and_offsets(
            pa.array(
                [f" {text}" if text else "" for text in texts.to_pylist()], pa.string()
            )
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self.by_word:
            is_boundary[_find_word_boundaries(data, offsets)] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
            boundaries, offsets
        )


class _EncodedSegments(NamedTuple):
    """Flattened token ids and byte lengths, with per-segment ``offsets`` and whether each segment round-trips."""

    ids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    is_faithful: np.ndarray

    def spell(self, codes: np.ndarray, text_offsets: np.ndarray) -> Tokens:
        starts = self.offsets[codes]
        counts = self.offsets[codes + 1] - starts
        token_indices = ranges(starts, counts)
        return Tokens(
            self.ids[token_indices],
            np.cumsum(self.sizes[token_indices]),
            lengths_to_offsets(counts)[text_offsets],
        )


class _TokenizerAdapter(NamedTuple):
    """A tokenize function and the bytes of each token in its vocabulary. Special tokens map to empty bytes."""

    tokenise: Callable[[list[str]], Iterable[list[int]]]
    token_bytes: pa.Array

    def encode(self, segments: pa.Array) -> _EncodedSegments:
        encoded_chunks = (
            pa.array(self.tokenise(chunk.to_pylist()), pa.list_(pa.int32()))
            for chunk in iter_text_chunks(segments)
        )
        id_lists = pa.chunked_array(
            encoded_chunks, pa.list_(pa.int32())
        ).combine_chunks()
        ids = id_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        data, byte_offsets = to_bytes_and_offsets(self.token_bytes.take(ids))
        is_lossless = pc.equal(
            to_binary_array(data, byte_offsets[offsets]), segments.view(pa.binary())
        )
        return _EncodedSegments(
            ids,
            np.diff(byte_offsets).astype(np.int32),
            offsets,
            is_lossless.to_numpy(zero_copy_only=False),
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find positions inside texts where a space follows a visible character or an ASCII non-letter follows an ASCII letter.

    Missing a boundary only affects performance, so any character with the same leading byte as a whitespace character
    is conservatively treated as whitespace.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    may_be_whitespace = data <= ord(" ")
    may_be_whitespace[1:] |= data[:-1] == 0xC2
    may_be_whitespace[2:] |= data[:-2] - np.uint8(0xE1) < 3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & ~may_be_whitespace[:-1] | is_letter[
        :-1
    ] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = False
    return np.flatnonzero(is_boundary)


def _load_byte_level_tokenizer(tokenizer_json: str) -> _TokenizerAdapter:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable)), 0x100)
    )
    special_ids = {
        token_id
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
        if token.special
    }

    def token_to_bytes(token_id: int) -> bytes:
        token = "" if token_id in special_ids else tokenizer.id_to_token(token_id) or ""
        return token.translate(codepoint_to_byte).encode("latin-1", "ignore")

    def tokenize(segments: list[str]) -> list[list[int]]:
        # Encode one segment at a time: batch encoding would spawn threads beyond the task's single core.
        return [
            tokenizer.encode(segment, add_special_tokens=False).ids
            for segment in segments
        ]

    return _TokenizerAdapter(
        tokenize,
        pa.array(map(token_to_bytes, range(max(tokenizer.get_vocab().values()) + 1))),
    )


def _load_sentencepiece_tokenizer(model: bytes) -> _TokenizerAdapter:
    processor = SentencePieceProcessor(model_proto=model)
    num_dummy_tokens = len(processor.encode("a"))

    def piece_to_bytes(token_id: int) -> bytes:
        piece = (
            ""
            if processor.is_control(token_id) or processor.is_unknown(token_id)
            else processor.id_to_piece(token_id)
        )
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )

    def tokenize(segments: list[str]) -> list[list[int]]:
        # SentencePiece prepends a space. Strip the segment's own if possible; otherwise a dummy word absorbs the added one.
        skip_counts = [
            0 if segment[0] == " " != segment else num_dummy_tokens
            for segment in segments
        ]
        texts = [
            f"a{segment}" if skip else segment[1:]
            for segment, skip in zip(segments, skip_counts)
        ]
        return [
            ids[skip:]
            for ids, skip in zip(processor.encode(texts, num_threads=1), skip_counts)
        ]

    return _TokenizerAdapter(
        tokenize, pa.array(map(piece_to_bytes, range(processor.get_piece_size())))
    )
