"""Format conversations as training windows within a token budget, using only built-in Spark functions.

A conversation that exceeds the budget is split at turn boundaries. Each subsequent window starts with the
active system turn and a few turns of history. These repeated turns are excluded from the loss mask, so
every assistant message is a training target exactly once.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"

# Chat template: opening and closing markers per role. Other roles render as "[ROLE]name[TEXT]text[/ROLE]".
ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
OTHER_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *OTHER_ROLE_MARKERS,
)

SECTION_TURNS = 256

_LAST_SECTION = 2**63 - 1
_OPENING_MARKER_PATTERN = "|".join(
    re.escape(markers[0]) for markers in (*ROLE_MARKERS.values(), OTHER_ROLE_MARKERS)
)
_TOKEN_PATTERN = "|".join(
    [r"[\p{L}\p{N}]{1,6}", *map(re.escape, CONTROL_STRINGS), r"\S"]
)
# Matches the first character of a control string, allowing backslashes between it and the rest.
_CONTROL_START_PATTERN = r"([<\[])(?={})".format(
    "|".join(
        rf"(?<={re.escape(control[0])})\\*+{re.escape(control[1:])}"
        for control in CONTROL_STRINGS
    )
)


def escape(text: Column) -> Column:
    """Insert a backslash after the first character of each control string, even if it is already escaped."""
    return regexp_replace(text, _CONTROL_START_PATTERN, r"$1\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_START_PATTERN + r"\\", "$1")


def estimated_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per control string, symbol, or word chunk of up to six characters."""
    return regexp_count(text, lit(_TOKEN_PATTERN))


def section_for_turn(turn: Column, section_turns: int = SECTION_TURNS) -> Column:
    """Return the section index for a turn number. Null turn numbers map to the last section."""
    section_start = turn.cast("decimal(20)") - pmod(turn, section_turns)
    return coalesce(
        call_function("div", section_start, lit(section_turns)), lit(_LAST_SECTION)
    )


def format_conversations(
    conversations: DataFrame,
    budget: int = 2048,
    history_turns: int = 2,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = estimated_tokens,
    section_turns: int = SECTION_TURNS,
) -> DataFrame:
    """Pack ``(conv_id, turn, role, text)`` rows into training windows, sortable by ``section`` and ``place``.

    Each window also has ``conv_id``, ``text``, ``n_tokens``, ``n_repeated`` (the number of leading turns
    repeated from earlier windows) and ``loss_spans`` (the zero-based ``start`` and ``length``, in code points,
    of each new assistant message). New turns are added while the cumulative token count fits ``budget``.
    History is limited to ``history_turns`` turns and ``history_tokens`` tokens in total. Turns are never
    split, so a turn that exceeds the budget together with the system turn gets its own oversized window.

    A new window starts every ``section_turns`` turn numbers, so a very long conversation is distributed
    across tasks and no row collects more than a few sections' worth of turns.

    Null texts and roles are treated as empty strings. Null turn numbers sort last, ties are broken by role and
    text, and duplicate rows are kept. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and empty input produces no windows.
    """
    if budget < 1 or not 0 <= history_turns < section_turns:
        raise ValueError(
            "the budget must be positive, and the history shorter than a section"
        )
    turns_df = _assign_sections(conversations, section_turns, history_turns)
    rendered_df = turns_df.withColumn(
        "rendered", _render_turn(col("role"), col("text"))
    )
    token_counts_df = rendered_df.withColumn(
        "tokens", count_tokens(col("rendered")).cast("long")
    )
    context_df = _with_context(
        token_counts_df, budget, history_turns, history_tokens
    ).filter("is_own")

    chunk_id = floor(col("place") / (4 * section_turns))
    turn = struct(
        "place",
        "role",
        "rendered",
        "tokens",
        "tokens_before",
        "chars_before",
        "context",
        "context_tokens",
    )
    sections_df = context_df.groupBy("conv_id", "section", chunk_id).agg(
        sort_array(collect_list(turn)).alias("turns")
    )
    spans_df = sections_df.select(
        "conv_id",
        "section",
        explode(_split_into_spans(col("turns"), budget)).alias("span"),
    )
    return spans_df.select("conv_id", "section", *_build_window_columns(col("span")))


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text into ``turns`` (its new turns as ``(role, text)``) and ``targets`` columns."""

    def parse_turn(turn: Column) -> Column:
        opening, separator, closing = OTHER_ROLE_MARKERS
        body = _strip_markers(turn, opening, closing)
        role = unescape(substring_index(body, separator, 1))
        text = substring_index(body, separator, -1)
        for name, markers in ROLE_MARKERS.items():
            role = when(turn.startswith(markers[0]), name).otherwise(role)
            text = when(
                turn.startswith(markers[0]), _strip_markers(turn, *markers)
            ).otherwise(text)
        return struct(role.alias("role"), unescape(text).alias("text"))

    new_turns = F.filter(
        split("text", f"(?!^)(?={_OPENING_MARKER_PATTERN})"),
        lambda _, index: index >= col("n_repeated"),
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape(col("text").substr(span["start"] + 1, span["length"])),
    )
    return windows.withColumns(
        {"turns": transform(new_turns, parse_turn), "targets": targets}
    )


def _strip_markers(turn: Column, opening: str, closing: str) -> Column:
    return turn.substr(
        lit(len(opening) + 1), F.length(turn) - len(opening) - len(closing)
    )


def _render_turn(role: Column, text: Column) -> Column:
    opening = concat(
        lit(OTHER_ROLE_MARKERS[0]), escape(role), lit(OTHER_ROLE_MARKERS[1])
    )
    closing = lit(OTHER_ROLE_MARKERS[2])
    for name, markers in ROLE_MARKERS.items():
        opening = when(role == name, markers[0]).otherwise(opening)
        closing = when(role == name, markers[1]).otherwise(closing)
    return concat(opening, escape(text), closing)


def _assign_sections(
    conversations: DataFrame, section_turns: int, history_turns: int
) -> DataFrame:
    """Assign each turn to a section, and copy turns into later sections that may need them as context."""
    turn_number = col("turn").cast("long")
    turns_df = conversations.select(
        "conv_id",
        section_for_turn(turn_number, section_turns).alias("section"),
        turn_number.alias("turn"),
        *[
            coalesce(col(name).cast("string"), lit("")).alias(name)
            for name in ("role", "text")
        ],
    )
    is_system = col("role") == SYSTEM
    trailing_df = turns_df.filter(
        (pmod(turn_number, section_turns) >= section_turns - history_turns) & ~is_system
    )
    history_df = trailing_df.withColumn("section", col("section") + 1)

    last_system = F.max(when(is_system, struct("turn", "role", "text")))
    preceding_sections = (
        Window.partitionBy("conv_id")
        .orderBy("section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sections_df = turns_df.groupBy("conv_id", "section").agg(
        last_system.alias("system")
    )
    inherited_df = sections_df.withColumn(
        "system", F.max("system").over(preceding_sections)
    ).filter("system IS NOT NULL")

    context_df = history_df.union(inherited_df.select("conv_id", "section", "system.*"))
    return turns_df.withColumn("is_own", lit(True)).union(
        context_df.withColumn("is_own", lit(False))
    )


def _with_context(
    turns_df: DataFrame, budget: int, history_turns: int, history_tokens: int
) -> DataFrame:
    """Add prefix sums to each turn, plus the ``context`` that a window starting at that turn would repeat."""
    by_section = Window.partitionBy("conv_id", "section")
    preceding_turns = by_section.orderBy(
        "is_own", "turn", "role", "rendered"
    ).rowsBetween(Window.unboundedPreceding, -1)
    sizes = {
        "place": lit(1),
        "tokens_before": col("tokens"),
        "chars_before": F.length("rendered"),
    }
    prefix_sums_df = turns_df.withColumns(
        {
            name: coalesce(F.sum(size).over(preceding_turns), lit(0))
            for name, size in sizes.items()
        }
    )

    by_position = by_section.orderBy("place")
    turn = struct("place", "rendered", "tokens", "tokens_before")
    system_turn = F.last(when(col("role") == SYSTEM, turn), ignorenulls=True).over(
        by_position
    )
    recent_turns = collect_list(turn).over(by_position.rowsBetween(-history_turns, 0))
    lookback_df = prefix_sums_df.withColumns(
        {"system": when(col("role") != SYSTEM, system_turn), "recent": recent_turns}
    )
    history_budget = least(
        lit(history_tokens), budget - col("tokens") - coalesce("system.tokens", lit(0))
    )

    def fits_in_history(candidate: Column) -> Column:
        in_range = candidate["place"].between(
            coalesce("system.place", lit(-1)) + 1, col("place") - 1
        )
        return in_range & (
            col("tokens_before") - candidate["tokens_before"] <= history_budget
        )

    context = concat(
        array_compact(array("system")), F.filter("recent", fits_in_history)
    )
    context_tokens = aggregate(
        "context.tokens", lit(0).cast("long"), lambda total, count: total + count
    )
    return lookback_df.withColumn("context", context).withColumns(
        {"context": col("context.rendered"), "context_tokens": context_tokens}
    )


def _count_span_tokens(first: Column, last: Column) -> Column:
    return (
        first["context_tokens"]
        + last["tokens_before"]
        + last["tokens"]
        - first["tokens_before"]
    )


def _split_into_spans(turns: Column, budget: int) -> Column:
    """Greedily split the turns into consecutive spans, each as long as the token budget allows."""

    def update_starts(starts: Column, index: Column) -> Column:
        fits = _count_span_tokens(turns[element_at(starts, -1)], turns[index]) <= budget
        return when(fits | (index == 0), starts).otherwise(concat(starts, array(index)))

    def build_spans(starts: Column) -> Column:
        def slice_span(start: Column, span_index: Column) -> Column:
            return F.slice(
                turns,
                start + 1,
                coalesce(get(starts, span_index + 1), F.size(turns)) - start,
            )

        return transform(starts, slice_span)

    return aggregate(
        sequence(lit(0), F.size(turns) - 1), array(lit(0)), update_starts, build_spans
    )


def _build_window_columns(span: Column) -> list[Column]:
    first = span[0]
    context_text = array_join(first["context"], "")
    opening, closing = ROLE_MARKERS[ASSISTANT]

    def build_loss_span(turn: Column) -> Column:
        start = (
            F.length(context_text)
            + turn["chars_before"]
            - first["chars_before"]
            + len(opening)
        )
        length = F.length(turn["rendered"]) - len(opening) - len(closing)
        return struct(start.alias("start"), length.cast("long").alias("length"))

    return [
        first["place"].alias("place"),
        concat(context_text, array_join(span["rendered"], "")).alias("text"),
        _count_span_tokens(first, element_at(span, -1)).alias("n_tokens"),
        F.size(first["context"]).alias("n_repeated"),
        transform(
            F.filter(span, lambda turn: turn["role"] == ASSISTANT), build_loss_span
        ).alias("loss_spans"),
    ]
