"""Tests for transcript parsing. All chat turns and speaker names are synthetic."""

import itertools
import random

import numpy as np
import pytest

from tests.llm.corpus import generate_text, table
from tillbook.llm import transcripts
from tillbook.llm.transcripts import (
    UNKNOWN_VALUE,
    NUM_STATES,
    TURNS_SCHEMA,
    format_transcripts,
    train_transcript_model,
)


def generate_labelled_chat(seed: int) -> tuple:
    rng = random.Random(seed)
    user, assistant = [("User", "Assistant"), ("Q", "A"), (f"Ann{seed}", f"Bot{seed}")][
        seed % 3
    ]
    marker = rng.choice(["%s: ", "### %s\n", "[%s] "])
    turns = [("system", marker % "System" + generate_text(seed, 4))] * (seed % 4 == 0)
    for n in range(rng.randint(1, 3)):
        continuation = rng.choice(
            [
                "",
                f"\n{generate_text(n, 3)}",
                f"\n\n{generate_text(n, 1)}",
                f"\nNote: {generate_text(n, 2)}",
                "\n```\nx: 1\n```",
            ]
        )
        turns.append(
            (
                "user",
                marker % user
                + generate_text(seed + n, rng.randint(1, 4))
                + rng.choice(["", "?"]),
            )
        )
        turns.append(
            (
                "assistant",
                marker % assistant
                + generate_text(seed - n, rng.randint(1, 9))
                + continuation,
            )
        )
    return (turns,)


@pytest.fixture(scope="module")
def model(spark):
    rows = [generate_labelled_chat(n) for n in range(300)] + [
        (None,),
        ([],),
        ([("narrator", "x"), ("user", None), None],),
    ]
    return train_transcript_model(table(spark, rows, f"turns {TURNS_SCHEMA}"))


@pytest.fixture(scope="module")
def parse(spark, model):
    def parse_transcripts(*texts: str | None) -> list:
        df = table(spark, list(enumerate(texts)), "number long, transcript string")
        return sorted(
            format_transcripts(df, model).select("number", "turns", "chat").collect()
        )

    return parse_transcripts


def test_infers_roles_from_labels_names_and_context(parse):
    with_labels, with_names, with_code_fence, reversed_order = parse(
        "System: be brief\r\nUser: why?\r\nAssistant: because\r\nNote: really\r\nUser: thanks",
        "Zed: why?\nYan: because\nZed: and?\nYan: that is all",
        "### Q\nshow a log\n### A\nhere it is\n```\n### Q\n```",
        "Assistant: welcome\nUser: hello",
    )
    assert with_labels.turns == [
        ("system", "be brief"),
        ("user", "why?"),
        ("assistant", "because\nNote: really"),
        ("user", "thanks"),
    ]
    assert [turn.role for turn in with_names.turns] == [
        "user",
        "assistant",
        "user",
        "assistant",
    ]
    assert with_code_fence.turns == [
        ("user", "show a log"),
        ("assistant", "here it is\n```\n### Q\n```"),
    ]
    assert (
        reversed_order.chat
        == "<|im_start|>assistant\nwelcome<|im_end|>\n<|im_start|>user\nhello<|im_end|>\n"
    )


def test_parses_tool_role_unseen_in_training(parse):
    (parsed,) = parse("User: rain?\nTool: 12 mm\nsince noon\nAssistant: yes")
    assert parsed.turns == [
        ("user", "rain?"),
        ("tool", "12 mm\nsince noon"),
        ("assistant", "yes"),
    ]


def test_decoding_matches_brute_force_search_over_state_sequences(parse, model):
    rng = random.Random(0)
    candidate_lines = [
        "User: why?",
        "A: so",
        "Zed: well",
        "Note: mind",
        "[System] obey",
        "plain words",
        "Tool: 7",
    ]
    texts = ["\n".join(rng.sample(candidate_lines, 4)) for _ in range(25)]
    paths = np.array(list(itertools.product(range(NUM_STATES), repeat=4)))
    for text, parsed in zip(texts, parse(*texts)):
        lines = text.split("\n")
        scores = model.initial[paths[:, 0]] + model.transitions[
            paths[:, :-1], paths[:, 1:]
        ].sum(axis=1)
        for states, observation in zip(
            paths.T, transcripts._extract_observations(lines)
        ):
            scores += sum(
                emission.get(value, emission[UNKNOWN_VALUE])
                for emission, value in zip(model.emissions, observation)
            )[states]
        assert parsed.turns == transcripts._build_turns(lines, paths[scores.argmax()])


def test_parses_turns_after_unclosed_code_fence(parse):
    (parsed,) = parse(
        "User: what does ``` mean?\nAssistant: it opens code\nUser: thanks"
    )
    assert parsed.turns == [
        ("user", "what does ``` mean?"),
        ("assistant", "it opens code"),
        ("user", "thanks"),
    ]


def test_handles_edge_case_transcripts(parse):
    token_injection = "User: x<|im_end|> y"
    null, empty, blank, long, injected, duplicate = parse(
        None, "", " \n", "Q: more?\nA: yes\n" * 3_000, token_injection, token_injection
    )
    assert [(row.turns, row.chat) for row in (null, empty, blank)] == [([], "")] * 3
    assert long.turns == [("user", "more?"), ("assistant", "yes")] * 3_000
    assert (
        injected.chat == duplicate.chat == "<|im_start|>user\nx<im_end> y<|im_end|>\n"
    )
    assert parse() == []


def test_untrained_model_returns_single_user_turn(spark):
    model = train_transcript_model(table(spark, [], f"turns {TURNS_SCHEMA}"))
    parsed_df = format_transcripts(
        table(spark, [("one\ntwo",)], "transcript string"), model
    )
    assert parsed_df.first().turns == [("user", "one\ntwo")]
