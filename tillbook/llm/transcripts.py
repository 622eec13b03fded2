"""Parse raw chat transcripts into role-tagged turns in a canonical format.

Logs mark speakers in many ways, sometimes by name and sometimes not at all, and a line such as "Note: ..." only
looks like a marker. A hidden Markov model (HMM) tags each transcript line by line. Each hidden state combines a role
with whether the line starts or continues a turn. The observations are the speaker marker and a few line features,
and Viterbi decoding finds the most likely state sequence for the whole transcript.
"""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.corpus import apply_text_udf, flatten_packed_rows
from tillbook.llm.learning import viterbi
from tillbook.storage import checkpoint

# The last role is the fallback for unlisted or unknown roles.
ROLES = ("user", "assistant", "system", "tool", "other")
# State 2r starts a turn of role r, and state 2r + 1 continues it.
NUM_STATES = 2 * len(ROLES)
CHANNELS = ("label", "form", "speaker", "length", "ending")
TURNS_SCHEMA = "array<struct<role: string, text: string>>"
UNKNOWN_VALUE = "?"
SMOOTHING = 0.1
# Probability mass reserved for layouts not seen in training, so that a known label can override them.
UNSEEN_SHARE = 0.005
UNSEEN_LABEL_SHARE = 1e-8

_LABEL_PATTERN = r"([^\W\d_][\w .-]{0,23}?)"
_MARKER_PATTERN = re.compile(
    r"\s*(?:\[?\d\d?:\d\d(?::\d\d)?\]?\s*)?"
    rf"(?:#{{1,4}} ?{_LABEL_PATTERN}(?::|\s*$)|\*\*{_LABEL_PATTERN}(?::\*\*|\*\*:)|\[{_LABEL_PATTERN}\]:?|<\|?{_LABEL_PATTERN}\|?>|{_LABEL_PATTERN}[:>](?!\S))"
)


@dataclass(frozen=True)
class TranscriptModel:
    """HMM parameters: the initial, transition and per-channel emission log probabilities."""

    initial: np.ndarray
    transitions: np.ndarray
    emissions: tuple[dict[str, np.ndarray], ...]


def train_transcript_model(
    labelled_df: DataFrame, max_labels: int = 1_000
) -> TranscriptModel:
    """Train the HMM from state and observation counts. ``turns`` holds each turn's role and raw text, marker included.

    The vocabulary keeps the ``max_labels`` most frequent labels that mostly indicate a single role, or no role. Other
    labels, such as people's names, map to ``UNKNOWN_VALUE``. Role names are always in the vocabulary. A turn with a
    null or unlisted role counts as ``other``, and one with null text is skipped. If the input is empty, the model
    parses text without a role-name marker as a single user turn.
    """

    @F.arrow_udf("array<struct<channel: string, value: string, state: int>>")
    def extract_events(transcripts: pa.Array) -> pa.Array:
        event_type = pa.struct(
            {"channel": pa.string(), "value": pa.string(), "state": pa.int32()}
        )
        chunks = (
            transcripts[start : start + 256].to_pylist()
            for start in range(0, len(transcripts), 256)
        )
        return pa.concat_arrays(
            [
                pa.array(map(_extract_training_events, chunk), pa.list_(event_type))
                for chunk in chunks
            ]
        )

    state_counts = F.array(
        *(F.count_if(F.col("state") == state) for state in range(NUM_STATES))
    )
    counts_df = labelled_df.select(F.inline(extract_events("turns"))).groupBy(
        "channel", "value"
    )
    counts_df = checkpoint(
        counts_df.agg(state_counts.alias("counts"), F.count("*").alias("total"))
    )
    start_counts = [F.col("counts")[state] for state in range(0, NUM_STATES, 2)]
    is_predictive = F.greatest(
        *start_counts, F.col("total") - sum(start_counts)
    ) > 0.8 * F.col("total")
    labels_df = counts_df.where("channel = 'label'").where(
        (F.col("value") == "") | (F.col("total") >= 3) & is_predictive
    )
    vocab = [
        row.value
        for row in labels_df.orderBy(F.desc("total"), "value")
        .limit(max_labels)
        .collect()
    ]
    value = F.when(
        (F.col("channel") != "label") | F.col("value").isin(*vocab, *ROLES),
        F.col("value"),
    ).otherwise(UNKNOWN_VALUE)
    pooled_df = counts_df.groupBy("channel", value).agg(
        F.array(*(F.sum(F.col("counts")[s]) for s in range(NUM_STATES)))
    )

    counts = {
        channel: {UNKNOWN_VALUE: [0] * NUM_STATES}
        for channel in (*CHANNELS, "previous")
    }
    for channel, value, value_counts in pooled_df.collect():
        counts[channel][value] = value_counts
    for role_index, role in enumerate(ROLES):
        counts["label"].setdefault(role, [0] * NUM_STATES)[2 * role_index] += 1
    return _estimate_model(counts)


def format_transcripts(transcripts_df: DataFrame, model: TranscriptModel) -> DataFrame:
    """Parse each full ``transcript`` into ``turns`` with markers stripped, and add their ChatML rendering as ``chat``.

    Turns are trimmed and empty turns are dropped. Null and blank transcripts produce no turns and an empty chat.
    Ties between roles resolve to the user. Rows are decoded independently, without a shuffle, so duplicate rows are
    preserved and nulls in other columns have no effect. Existing ``turns`` and ``chat`` columns are overwritten, and
    empty input returns an empty DataFrame.
    """

    def parse_batch(texts: pa.Array) -> pa.Array:
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        return pa.array(
            _decode_transcripts(model, [_lines(text) for text in texts.to_pylist()]),
            pa.list_(turn_type),
        )

    parsed_df = transcripts_df.select(
        F.struct("*").alias("row"),
        apply_text_udf("transcript", parse_batch, TURNS_SCHEMA).alias("turns"),
    )
    return flatten_packed_rows(
        parsed_df.select(
            "row", F.struct("turns", render_chat("turns").alias("chat")).alias("added")
        )
    )


def render_chat(turns: Column | str) -> Column:
    """Render turns as ChatML, sanitising its two control tokens in the text to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        text = F.regexp_replace(turn["text"], r"<\|(im_start|im_end)\|>", "<$1>")
        return F.concat(
            F.lit("<|im_start|>"),
            turn["role"],
            F.lit("\n"),
            text,
            F.lit("<|im_end|>\n"),
        )

    return F.array_join(F.transform(turns, render_turn), "")


def _lines(text: str) -> list[str]:
    return text.replace("\r\n", "\n").split("\n")


def _match_speaker_markers(lines: list[str]) -> list[re.Match | None]:
    """Return each line's candidate speaker marker, or None. Markers inside closed code fences are ignored."""
    markers = [_MARKER_PATTERN.match(line) for line in lines]
    fence_indices = [index for index, line in enumerate(lines) if line.count("```") % 2]
    for opening, closing in zip(fence_indices[::2], fence_indices[1::2]):
        markers[opening + 1 : closing + 1] = [None] * (closing - opening)
    return markers


def _extract_observations(lines: list[str]) -> list[tuple[str, ...]]:
    """Return one observation per line, with a value for each channel.

    The ``form`` channel records whether a marker uses the transcript's dominant style. The ``speaker`` channel indexes
    labels of that style by first appearance and flags label changes, which lets the model map people's names to roles.
    """
    markers = _match_speaker_markers(lines)
    styles = [marker.lastindex for marker in markers if marker]
    dominant_style = max(dict.fromkeys(styles), key=styles.count, default=None)

    observations = []
    speaker_ids = {}
    last_label = None
    follows_blank = True
    for line, marker in zip(lines, markers):
        label = ""
        form = "plain"
        speaker = ""
        body = line.strip()
        if marker:
            label = marker[marker.lastindex].lower().strip()
            form = "stray"
            body = line[marker.end() :].strip()
            if marker.lastindex == dominant_style or marker.lastindex == styles[0]:
                form = "returning" if label in speaker_ids else "new"
                speaker = f"{min(speaker_ids.setdefault(label, len(speaker_ids)), 3)},{label != last_label}"
                last_label = label
        elif not body:
            form = "blank"
        ending = body[-1] if body and body[-1] in ".?!:" else ""
        observations.append(
            (
                label,
                f"{form},{follows_blank},{bool(styles)}",
                speaker,
                str(len(body).bit_length()),
                ending,
            )
        )
        follows_blank = form == "blank"
    return observations


def _extract_training_events(turns: list[dict] | None) -> list[tuple[str, str, int]]:
    """Return a (channel, value, state) tuple for each emission and state transition in a labelled transcript."""
    lines, states = [], []
    for turn in turns or []:
        if turn and turn["text"] is not None:
            start_state = 2 * ROLES.index(
                turn["role"] if turn["role"] in ROLES else ROLES[-1]
            )
            turn_lines = _lines(turn["text"])
            lines += turn_lines
            states += [start_state] + [start_state + 1] * (len(turn_lines) - 1)
    return [
        (channel, value, state)
        for values, previous_state, state in zip(
            _extract_observations(lines), [NUM_STATES, *states], states
        )
        for channel, value in zip(
            (*CHANNELS, "previous"), (*values, str(previous_state))
        )
    ]


def _estimate_model(counts: dict[str, dict[str, list[int]]]) -> TranscriptModel:
    # A turn can start after any state, but only the same role can continue it. The last row is the initial distribution.
    transitions = np.array(
        [
            counts["previous"].get(str(state), [0] * NUM_STATES)
            for state in range(NUM_STATES + 1)
        ],
        float,
    )
    transitions[:, ::2] += SMOOTHING + UNSEEN_SHARE * transitions.sum(
        axis=1, keepdims=True
    )
    transitions[np.arange(NUM_STATES), np.arange(NUM_STATES) | 1] += 1
    with np.errstate(divide="ignore"):
        transitions = np.log(
            transitions / transitions.sum(axis=1, keepdims=True)
        ).round(9)

    def estimate_emissions(channel: str) -> dict[str, np.ndarray]:
        emission_counts = np.array(list(counts[channel].values()), float)
        # A state not seen in training backs off to the pooled counts of all turn-start, or all continuation, states.
        backoff_counts = np.tile(
            emission_counts.reshape(len(emission_counts), -1, 2).sum(axis=1), len(ROLES)
        )
        emission_counts = np.where(
            emission_counts.any(axis=0), emission_counts, backoff_counts
        )
        probs = emission_counts / np.maximum(emission_counts.sum(axis=0), 1)
        smoothed = probs + (
            UNSEEN_LABEL_SHARE if channel == "label" else UNSEEN_SHARE
        ) / len(emission_counts)
        return dict(zip(counts[channel], np.log(smoothed / smoothed.sum(axis=0))))

    return TranscriptModel(
        transitions[-1], transitions[:-1], tuple(map(estimate_emissions, CHANNELS))
    )


def _decode_transcripts(
    model: TranscriptModel, transcripts: list[list[str]]
) -> list[list[tuple[str, str]]]:
    observations = [
        values for lines in transcripts for values in _extract_observations(lines)
    ]
    scores = sum(
        np.array([log_probs.get(value, log_probs[UNKNOWN_VALUE]) for value in values])
        for log_probs, values in zip(model.emissions, zip(*observations))
    )
    offsets = lengths_to_offsets([len(lines) for lines in transcripts])
    scores[offsets[:-1]] += model.initial
    states = viterbi(scores, model.transitions, offsets).tolist()
    return [
        _build_turns(lines, states[start : start + len(lines)])
        for lines, start in zip(transcripts, offsets)
    ]


def _build_turns(lines: list[str], states: list[int]) -> list[tuple[str, str]]:
    turns = []
    for line, state in zip(lines, states):
        role, is_continuation = divmod(state, 2)
        if is_continuation:
            turns[-1][1].append(line)
        else:
            marker = _MARKER_PATTERN.match(line)
            turns.append((ROLES[role], [line[marker.end() :] if marker else line]))
    return [
        (role, text)
        for role, turn_lines in turns
        if (text := "\n".join(turn_lines).strip())
    ]
