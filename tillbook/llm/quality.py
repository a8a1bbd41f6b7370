"""Heuristic quality filters, applied as a cascade that short-circuits at the first rule to reject a text.

All rules are row-level built-in Spark expressions, so they need no shuffle. The thresholds follow those
published for the Gopher corpus (Rae et al., 2021), relaxed to cover more languages.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    isnull,
    java_method,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
SAMPLE_ROWS = 2_000

MetricLookup = Callable[[str], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` or its lambdas use it."""
    return transform(array(value), body)[0]


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return _let(values, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_duplicate_chars(lines: Column) -> Column:
    return _let(
        lines, lambda arr: _count_chars(arr) - _count_chars(array_distinct(arr))
    )


def _count_chars(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that occurs more than once.

    Most texts have no repeated n-grams, which a fast check on the n-gram hashes detects. The remaining texts
    are counted exactly by comparing the n-grams themselves.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(REPEAT_WINDOW)]

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(repeated_starts: Column) -> Column:
        increments = transform(
            repeated_starts,
            lambda start, i: least(
                start - get(repeated_starts, i - 1), lit(REPEAT_WINDOW)
            ),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(
            _count_duplicates(
                transform(starts, lambda start: xxhash64(*get_ngram(start)))
            )
            == 0,
            0,
        )
        .otherwise(
            _let(
                _let(
                    sort_array(transform(starts, to_ngram_struct)), find_repeated_starts
                ),
                count_covered_words,
            )
        )
    )


# Metrics available to rules, each a function of the text and its array of words.
METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: _count_chars(words),
    "n_symbols": lambda text, words: regexp_count(text, lit(SYMBOL_PATTERN)),
    "n_capitals": lambda text, words: regexp_count(text, lit(r"\p{Lu}")),
    "n_lettered_words": lambda text, words: regexp_count(
        text, lit(r"\p{L}[^\x20\x09-\x0D]*")
    ),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "dup_line_chars": lambda text, words: _count_duplicate_chars(
        _non_blank_lines(text)
    ),
    "n_echoes": lambda text, words: size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    ),
    "n_repeat_words": lambda text, words: _count_repeated_words(words),
}


@dataclass(frozen=True)
class Rule:
    """A named rejection rule. ``rejects`` receives a function that looks up any of ``METRICS`` by name."""

    name: str
    rejects: Callable[[MetricLookup], Column]


TOO_SHORT = Rule("too_short", lambda metric: metric("n_words") < 20)
REPETITIVE = Rule(
    "repetitive", lambda metric: 100 * metric("n_repeat_words") > 30 * metric("n_words")
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule(
        "repeated_lines",
        lambda metric: 100 * metric("dup_line_chars") > 20 * metric("word_chars"),
    ),
    Rule(
        "stuttering", lambda metric: 100 * metric("n_echoes") > 30 * metric("n_words")
    ),
    Rule("many_symbols", lambda metric: 10 * metric("n_symbols") > metric("n_words")),
    Rule(
        "odd_word_length",
        lambda metric: ~metric("word_chars").between(
            2 * metric("n_words"), 15 * metric("n_words")
        ),
    ),
    Rule(
        "few_letters",
        lambda metric: 100 * metric("n_lettered_words") < 70 * metric("n_words"),
    ),
    Rule("shouting", lambda metric: 2 * metric("n_capitals") > metric("word_chars")),
)


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's mean evaluation time per text and its rejection rate, measured on a sample."""

    rule: Rule
    nanoseconds: float
    rejection_rate: float

    @property
    def rejections_per_cost(self) -> float:
        return self.rejection_rate / max(self.nanoseconds, 1.0)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile the rules on about ``sample_rows`` texts and sort them by rejections per unit cost, descending.

    This order minimizes the expected cost for independent rules. Metrics in ``report`` are always computed,
    so they add nothing to a rule's cost. Ties go to the cheaper rule, and empty input keeps the given order.
    """
    texts = docs.select("text")
    sample, get_metric = _with_metrics(
        texts.sample(min(1.0, sample_rows / max(texts.count(), 1)), seed=0), report
    )

    def nano_time(name: str) -> Column:
        return (
            java_method(lit("java.lang.System"), lit("nanoTime"))
            .cast("long")
            .alias(name)
        )

    trials = [
        struct(
            nano_time("before"),
            rule.rejects(get_metric).alias("rejected"),
            nano_time("after"),
        )
        for rule in rules
    ]
    timings = sample.select(posexplode(array(*trials)).alias("rule", "trial")).select(
        "rule", "trial.*"
    )
    rule_stats = timings.groupBy("rule").agg(
        avg(col("after") - col("before")), count_if("rejected") / count("*")
    )
    stats_by_index = {index: (cost, rate) for index, cost, rate in rule_stats.collect()}
    estimates = [
        RuleEstimate(rule, *stats_by_index.get(index, (0.0, 0.0)))
        for index, rule in enumerate(rules)
    ]
    return sorted(
        estimates,
        key=lambda estimate: (-estimate.rejections_per_cost, estimate.nanoseconds),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the metrics listed in ``report`` and the ``rejected_by`` and ``kept`` columns to every row.

    Rules run in the order chosen by ``plan_cascade``, and an unreported metric is computed only if a rule
    that needs it is reached. ``rejected_by`` names the first rule to reject the text, so it can vary between
    runs for a text that fails several rules. ``kept`` is deterministic.

    A null text is treated as empty, and texts are never truncated. Rows are evaluated independently, including
    duplicates and rows with nulls in other columns. Other columns pass through unless an output column of the
    same name replaces them.
    """
    metrics_df, rejection_reason = _apply_cascade(
        docs.drop(*report, "rejected_by", "kept"), rules, report, sample_rows
    )
    # Apply the rules before expanding the row struct so that input columns cannot shadow the ones they use.
    evaluated = metrics_df.withColumn("rejected_by", rejection_reason)
    return evaluated.select(
        "row.*", *report, "rejected_by", isnull("rejected_by").alias("kept")
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Return the input rows that ``evaluate_quality`` would mark as kept, unchanged."""
    metrics_df, rejection_reason = _apply_cascade(docs, rules, (), sample_rows)
    return metrics_df.filter(rejection_reason.isNull()).select("row.*")


def _apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str], sample_rows: int
) -> tuple[DataFrame, Column]:
    """Return the rows with their metrics, and a column naming the first rejecting rule. Later rules are skipped."""
    if not rules:
        raise ValueError("a cascade needs at least one rule")
    metrics_df, get_metric = _with_metrics(docs, report)
    ordered_rules = [
        estimate.rule for estimate in plan_cascade(docs, rules, report, sample_rows)
    ]
    return metrics_df, coalesce(
        *[when(rule.rejects(get_metric), rule.name) for rule in ordered_rules]
    )


def _with_metrics(
    docs: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, MetricLookup]:
    """Return the input as a ``row`` struct with the reported metrics, and a lookup function for any metric."""

    def compute_metric(name: str) -> Column:
        return METRICS[name](col("text"), col("words")).cast("long")

    text = coalesce(col("text").cast("string"), lit(""))
    # Exploding a single-element array stops Catalyst from inlining the split into every lambda that reads the words.
    words = explode(array(regexp_extract_all(text, lit(WORD_PATTERN), 0)))
    tokenized = docs.select(
        struct("*").alias("row"), text.alias("text"), words.alias("words")
    )
    metrics_df = tokenized.withColumns({name: compute_metric(name) for name in report})
    return metrics_df, lambda name: (
        col(name) if name in report else compute_metric(name)
    )
