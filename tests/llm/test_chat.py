"""Tests for chat windows: exact round trip, token budget, history and loss mask. All turns are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, size, split

from tests.conftest import get_test_data_dir
from tests.llm.corpora import (
    collect_by_id,
    create_df,
    get_physical_plan,
    load_sample_rows,
    with_conflicting_columns,
)
from tillbook.llm.chat import (
    CONTROL_STRINGS,
    escape,
    format_conversations,
    parse_windows,
    unescape,
)
from tillbook.llm.queries import compute_conversation_digests, read_table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
SORT_COLUMNS = ["section", "place"]
ADVERSARIAL_FRAGMENTS = [
    *CONTROL_STRINGS,
    *"<[\\\\/>]\n😀$ ",
    "s>",
    "/s>",
    "INST]",
    "word",
]


def one_per_word(text):
    return size(split(text, " "))


def test_escape_neutralises_control_strings_and_is_reversible(spark):
    rng = random.Random(14)
    texts = [
        "a \\n [x] <b>",
        *(
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 8)))
            for _ in range(3000)
        ),
    ]
    escaped_df = create_df(spark, "text string", zip(texts)).withColumn(
        "escaped", escape(col("text"))
    )
    rows = escaped_df.withColumn("restored", unescape(col("escaped"))).collect()
    assert rows[0].escaped == rows[0].text
    assert all(row.restored == row.text for row in rows)
    assert not any(
        control in row.escaped for row in rows for control in CONTROL_STRINGS
    )


def test_windows_repeat_system_turn_and_masked_history(spark):
    roles = ["system", *["user", "assistant"] * 3]
    texts = ["be kind", "q1", "a1 a1", "q2 q2", "a2 a2", "q3", "a3 " * 8 + "a3"]
    turns_df = create_df(
        spark,
        TURNS_SCHEMA,
        [(1, turn, *message) for turn, message in enumerate(zip(roles, texts))],
    )
    windows_df = format_conversations(
        turns_df, budget=8, history_tokens=4, count_tokens=one_per_word
    ).orderBy(SORT_COLUMNS)
    assert [
        tuple(row)
        for row in parse_windows(windows_df)
        .select("text", "n_tokens", "n_repeated", "targets")
        .collect()
    ] == [
        (
            "[SYS]be kind[/SYS][INST]q1[/INST]<s>a1 a1</s>[INST]q2 q2[/INST]",
            7,
            0,
            ["a1 a1"],
        ),
        (
            "[SYS]be kind[/SYS]<s>a1 a1</s>[INST]q2 q2[/INST]<s>a2 a2</s>",
            8,
            3,
            ["a2 a2"],
        ),
        ("[SYS]be kind[/SYS][INST]q2 q2[/INST]<s>a2 a2</s>[INST]q3[/INST]", 7, 3, []),
        (f"[SYS]be kind[/SYS]<s>{texts[-1]}</s>", 11, 1, texts[-1:]),
    ]


def test_system_turn_and_history_carry_over_to_later_sections(spark):
    rows = [
        (1, 0, "system", "s"),
        *[(1, turn, "user", str(turn)) for turn in (1, 2, 3, 4, 40)],
    ]
    windows_df = format_conversations(
        create_df(spark, TURNS_SCHEMA, rows), history_turns=1, section_turns=4
    ).orderBy(SORT_COLUMNS)
    assert [re.findall(r"\](\w+)\[", row.text) for row in windows_df.collect()] == [
        [*"s123"],
        [*"s34"],
        ["s", "40"],
    ]


def test_edge_case_conversations_round_trip_without_duplicate_targets(spark):
    rng = random.Random(15)
    roles = ["user", "assistant", "assistant", "system", "tool[TEXT]", "", None]

    def generate_message() -> tuple:
        return rng.choice(roles), rng.choice(
            [None, "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randint(0, 12)))]
        )

    rows = [
        (conv_id, turn, *generate_message())
        for conv_id in (None, -1, 1, 2)
        for turn in range(-5, rng.randint(1, 70))
    ]
    rows += [(3, 7, "assistant", "again")] * 70 + [
        (3, None, "user", "last"),
        (3, -(2**63), "assistant", "x " * 50_000),
    ]
    conversations_df = with_conflicting_columns(
        create_df(spark, TURNS_SCHEMA, rng.sample(rows, len(rows)))
    )
    windows_df = parse_windows(
        format_conversations(
            conversations_df, budget=60, history_tokens=20, section_turns=8
        )
    )

    expected = defaultdict(list)
    turns = defaultdict(list)
    targets = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: (row[1] is None, row[1])
    ):
        expected[conv_id].append((role or "", text or ""))
    for window in windows_df.orderBy(SORT_COLUMNS).collect():
        assert window.n_tokens <= 60 or len(window.turns) == 1
        turns[window.conv_id] += window.turns
        targets[window.conv_id] += window.targets
    assert turns == expected
    assert targets == {
        conv_id: [text for role, text in conv_turns if role == "assistant"]
        for conv_id, conv_turns in turns.items()
    }


@pytest.mark.parametrize("spacing", [1, 100], ids=["one section", "several sections"])
def test_sample_digests_match_source_rows_without_python_udfs(spark, spacing):
    turns_by_conv = defaultdict(list)
    targets = defaultdict(str)
    for row in sorted(
        load_sample_rows("conversations", "sf0.01"), key=lambda row: row["turn"]
    ):
        turns_by_conv[row["conv_id"]].append(f"{row['role']}\n{row['text']}\n")
        targets[row["conv_id"]] += row["text"] * (row["role"] == "assistant")

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    conversations_df = read_table(spark, get_test_data_dir("sf0.01"), "conversations")
    result_df = compute_conversation_digests(
        conversations_df.withColumn("turn", col("turn") * spacing)
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    assert collect_by_id(
        result_df, "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    ) == {
        conv_id: (
            len(turns),
            digest("".join(turns)),
            len(targets[conv_id]),
            digest(targets[conv_id]),
        )
        for conv_id, turns in turns_by_conv.items()
    }


def test_empty_input_returns_no_windows(spark):
    assert (
        compute_conversation_digests(create_df(spark, TURNS_SCHEMA, [])).collect() == []
    )
