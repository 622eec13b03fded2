"""Vectorised alignment of two tokenisations over a batch of texts.

Each text's token lists are aligned with a two-pointer merge: the pointer whose token ends first advances, and a cut
is placed wherever both tokens end at the same byte. The tokens between two cuts form a group, in which every A token
is linked to every B token. The pointers of all texts are stored as lanes of one state vector and advance in lockstep.
"""

from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_chunk_ranges,
    ranges,
    find_run_starts,
    count_unique,
)
from tillbook.llm.token_encoding import Tokens

# Split long texts into lanes of roughly this many tokens so that they do not become stragglers.
LANE_TOKENS = 64
MAX_PAIRS_PER_BATCH = 1 << 20
# Bits per token id. Two ids and their text index are packed into one 64-bit key.
ID_BITS = 20


class AlignmentGroups(NamedTuple):
    """Aligned token groups. Group ``g`` links the A tokens ``a[g]:a[g + 1]`` to the B tokens ``b[g]:b[g + 1]``.

    The groups of text ``i`` are ``offsets[i]:offsets[i + 1]``.
    """

    a: np.ndarray
    b: np.ndarray
    offsets: np.ndarray
    n_links: np.ndarray


class LinkedPairs(NamedTuple):
    """Distinct pairs of linked token ids and their link counts, delimited per text by ``offsets``."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    n_links: np.ndarray
    offsets: np.ndarray


def build_alignment_groups(a: Tokens, b: Tokens) -> AlignmentGroups:
    """Align two tokenisations into groups. For each text, both must cover the same bytes."""
    a_bounds, b_bounds = _lane_starts(a, b)
    # Per-lane state: the two pointers, the start of the current group on each side, and the end of the lane.
    state = np.stack(
        [a_bounds[:-1], b_bounds[:-1], a_bounds[:-1], b_bounds[:-1], a_bounds[1:]]
    )
    # Each completed group's B start and link count are stored at the index of its first A token.
    b_starts = np.zeros(len(a.ids), np.int64)
    n_links = np.zeros(len(a.ids), np.int64)
    while state.size:
        a_pos, b_pos, a_group_start, b_group_start, a_lane_end = state
        end_diff = a.ends[a_pos] - b.ends[b_pos]
        a_pos += end_diff <= 0
        b_pos += end_diff >= 0
        cut_lanes = np.flatnonzero(end_diff == 0)
        a_from = a_group_start[cut_lanes]
        b_from = b_group_start[cut_lanes]
        a_to = a_pos[cut_lanes]
        b_to = b_pos[cut_lanes]
        b_starts[a_from], n_links[a_from] = b_from, (a_to - a_from) * (b_to - b_from)
        a_group_start[cut_lanes], b_group_start[cut_lanes] = a_to, b_to
        if not (is_active := a_pos < a_lane_end).all():
            state = state.compress(is_active, axis=1)
    a_starts = np.flatnonzero(n_links)
    group_bounds = np.append(a_starts, len(a.ids)), np.append(
        b_starts[a_starts], len(b.ids)
    )
    return AlignmentGroups(
        *group_bounds, np.searchsorted(a_starts, a.offsets), n_links[a_starts]
    )


def count_linked_pairs(a: Tokens, b: Tokens, groups: AlignmentGroups) -> LinkedPairs:
    """Count each text's links by token id pair. Ids are pre-aggregated per group, so a long run costs only one pair."""
    a_ids, a_counts, a_bounds = _count_distinct_per_group(a.ids, groups.a)
    b_ids, b_counts, b_bounds = _count_distinct_per_group(b.ids, groups.b)
    group_ids = offsets_to_segment_ids(a_bounds)
    key_prefixes = (
        offsets_to_segment_ids(groups.offsets)[group_ids] << ID_BITS | a_ids
    ) << ID_BITS
    pair_counts = np.diff(b_bounds)[group_ids]
    keys = np.empty(0, np.int64)
    n_links = np.empty(0, np.int64)
    for start, end in iter_chunk_ranges(pair_counts, MAX_PAIRS_PER_BATCH):
        a_indices = np.repeat(np.arange(start, end), pair_counts[start:end])
        b_indices = ranges(b_bounds[group_ids[start:end]], pair_counts[start:end])
        keys = np.append(keys, key_prefixes[a_indices] | b_ids[b_indices])
        n_links = np.append(n_links, a_counts[a_indices] * b_counts[b_indices])
        order = np.argsort(keys)
        run_starts = find_run_starts(keys[order])
        keys = keys[order[run_starts]]
        n_links = np.add.reduceat(n_links[order], run_starts)
    id_mask = (1 << ID_BITS) - 1
    offsets = np.searchsorted(keys, np.arange(len(a.offsets)) << 2 * ID_BITS)
    return LinkedPairs(
        (keys >> ID_BITS & id_mask).astype(np.int32),
        (keys & id_mask).astype(np.int32),
        n_links,
        offsets,
    )


def serialize_groups(a: Tokens, b: Tokens, groups: AlignmentGroups) -> list[bytes]:
    """Serialise each text's groups as ``a1,a2|b1;a3|b2,b3``, with token ids in decimal."""
    id_strings = np.zeros(1 << ID_BITS, "S8")
    unique_ids = np.flatnonzero(np.bincount(np.append(a.ids, b.ids)))
    id_strings[unique_ids] = unique_ids
    fields = np.empty(len(a.ids) + len(b.ids), "S8")
    fields[ranges(groups.a[:-1] + groups.b[:-1], np.diff(groups.a))] = id_strings[a.ids]
    fields[ranges(groups.a[1:] + groups.b[:-1], np.diff(groups.b))] = id_strings[b.ids]
    # Each fixed-width field holds an id, null padding, and the trailing delimiter in its last byte.
    delimiters = fields.view(np.uint8)[7::8]
    delimiters[:] = ord(",")
    delimiters[groups.a[1:] + groups.b[:-1] - 1] = ord("|")
    delimiters[groups.a[1:] + groups.b[1:] - 1] = ord(";")
    fields_by_text = np.split(fields, (a.offsets + b.offsets)[1:-1])
    return [
        text_fields.tobytes().translate(None, b"\0")[:-1]
        for text_fields in fields_by_text
    ]


def _lane_starts(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return lane boundaries as token indices: text boundaries, plus probed positions in long texts that are cuts."""
    n_probes = np.maximum(np.diff(a.offsets) - 1, 0) // LANE_TOKENS
    probe_positions = np.repeat(a.offsets[:-1], n_probes) + LANE_TOKENS * ranges(
        np.ones_like(n_probes), n_probes
    )
    a_bounds = np.union1d(a.offsets[a.offsets > 0], probe_positions)
    b_bounds = np.searchsorted(b.ends, a.ends[a_bounds - 1]) + 1
    is_cut = b.ends[b_bounds - 1] == a.ends[a_bounds - 1]
    return np.append(0, a_bounds[is_cut]), np.append(0, b_bounds[is_cut])


def _count_distinct_per_group(
    ids: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, counts = count_unique(offsets_to_segment_ids(bounds) << ID_BITS | ids)
    return (
        keys & (1 << ID_BITS) - 1,
        counts,
        lengths_to_offsets(np.bincount(keys >> ID_BITS, minlength=len(bounds) - 1)),
    )
