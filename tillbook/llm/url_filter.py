"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, so each rule covers one interval of the
sorted keys. URLs and rules are partitioned into the same key ranges and sorted. Each range is then scanned once,
with the active nested rules held on a stack. Neither side is broadcast, so there can be as many rules as URLs.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    explode_outer,
    length,
    lit,
    regexp_extract,
    reverse,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from tillbook.llm.frames import (
    TempWorkspace,
    deduplicate_by_id,
    get_shuffle_partitions,
    materialize,
    exclude_ids,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_SAMPLES_PER_RANGE = 20
_SPLITTER_BYTES = 1024
# This byte never occurs in UTF-8, so a prefix followed by it sorts after every key with that prefix.
_MAX_KEY_SENTINEL = b"\xff"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Classify pages ``(page_id, url)`` as allowed or blocked using rules ``(host, path, verdict)``.

    Returns ``(page_id, host, path, rule, verdict)`` for each page. The host runs from the first ``://`` to the
    next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from there to the next ``?`` or ``#``.
    A rule matches its host and all subdomains when the URL path starts with the rule's path. The longest
    matching ``rule`` (host and path concatenated) determines the verdict. If none matches, ``rule`` is null
    and the verdict is ``default``.

    Ties go to the rule with the longer host, and ``block`` takes precedence if a rule has both verdicts. A rule
    with a null path matches every path; rules without a host or a valid verdict are ignored. A URL that is null
    or lacks ``://`` has an empty host and path. Rows with a null ``page_id`` are dropped, and duplicate IDs
    keep the lexicographically greatest URL. Other columns are ignored, and either table may be empty.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict is {ALLOW} or {BLOCK}")
    unique_pages = deduplicate_by_id(
        pages.select(col("page_id").cast("long"), col("url").cast("string")),
        "page_id",
        "url",
    )
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    urls = unique_pages.select(
        "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )

    with TempWorkspace(pages.sparkSession, "url-rules") as workspace:
        best_matches = materialize(
            _find_best_matching_rules(
                urls, workspace.store(_normalize_rules(rules), "rules"), workspace
            ),
            "url-verdicts",
        )
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return urls.join(best_matches, "page_id", "left").select(
        "page_id", "host", "path", "rule", verdict
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the pages that ``classify_urls`` allows, deduplicated by ``page_id`` and with all their columns."""
    return exclude_ids(
        pages,
        classify_urls(pages, rules, default).filter(col("verdict") == BLOCK),
        "page_id",
        "url",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and deduplicate the rest by host and path, keeping the strictest verdict."""
    host, path, verdict = (
        col(name).cast("string") for name in ("host", "path", "verdict")
    )
    valid_rules = rules.filter((host != "") & verdict.isin(ALLOW, BLOCK))
    strictest_verdict = (
        when(bool_or(verdict == BLOCK), BLOCK).otherwise(ALLOW).alias("verdict")
    )
    return valid_rules.groupBy(
        _ascii_lower(host).alias("host"), coalesce(path, lit("")).alias("path")
    ).agg(strictest_verdict)


def _find_best_matching_rules(
    urls: DataFrame, rules: DataFrame, workspace: TempWorkspace
) -> DataFrame:
    """Find each URL's longest matching rule with two prefix joins: on host, then on path within each matched host."""
    host_key = concat(array_join(reverse(split("host", r"\.")), "."), lit(".")).alias(
        "key"
    )
    keyed_urls = workspace.store(urls.select(host_key, "page_id", "path"), "urls")
    host_matches = workspace.store(
        join_on_prefix(keyed_urls, rules.select(host_key, "host").distinct()),
        "under-hosts",
    )

    path_key = concat_ws("/", "host", "path").alias("key")
    rule = concat("host", "path")
    rank = struct(
        length(rule).alias("size"),
        length("host").alias("host_size"),
        rule.alias("rule"),
        "verdict",
    )
    rule_matches = join_on_prefix(
        host_matches.select(path_key, "page_id"),
        rules.select(path_key, rank.alias("rank")),
    )
    return (
        rule_matches.groupBy("page_id")
        .agg(F.max("rank").alias("best"))
        .select("page_id", "best.rule", "best.verdict")
    )


def join_on_prefix(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each point to every prefix that its ``key`` starts with, returning the non-key columns of both sides.

    Rows are range-partitioned by key and a row hash, which salts hot keys across many ranges. A prefix is
    replicated to every range that its interval overlaps. The keys of ``prefixes`` should be distinct, which
    bounds the stack depth by the key length. Keys must not be null.
    """

    def to_key_value(df: DataFrame, value_name: str) -> DataFrame:
        return df.select(
            col("key").cast("binary"), struct(*df.drop("key").columns).alias(value_name)
        )

    salted_points = to_key_value(points, "point").withColumn("tie", xxhash64("point"))
    boundaries = points.sparkSession.sparkContext.broadcast(
        _compute_range_boundaries(salted_points)
    )

    @arrow_udf("array<int>")
    def assign_ranges(keys: pa.Array, salts: pa.Array) -> pa.Array:
        def find_overlapping_ranges(key: bytes, salt: int | None) -> list[int]:
            lower, upper = (
                ((key, -math.inf), (key + _MAX_KEY_SENTINEL, 0))
                if salt is None
                else ((key, salt), (key, salt))
            )
            return list(
                range(
                    bisect_right(boundaries.value, lower),
                    bisect_right(boundaries.value, upper) + 1,
                )
            )

        return pa.array(
            map(find_overlapping_ranges, keys.to_pylist(), salts.to_pylist()),
            pa.list_(pa.int32()),
        )

    combined = salted_points.unionByName(
        to_key_value(prefixes, "prefix"), allowMissingColumns=True
    )
    partitioned = combined.withColumn(
        "range", explode_outer(assign_ranges("key", "tie"))
    ).repartition("range")
    sorted_rows = partitioned.sortWithinPartitions(
        "range", "key", col("tie").asc_nulls_first()
    )
    return sorted_rows.mapInArrow(
        _match_sorted_prefixes, combined.select("point", "prefix").schema
    ).select("point.*", "prefix.*")


def _compute_range_boundaries(points: DataFrame) -> list[tuple[bytes, int]]:
    """Return sorted ``(key, tie)`` boundaries that split the points into about four ranges per shuffle partition."""
    sample_size = 4 * get_shuffle_partitions(points.sparkSession) * _SAMPLES_PER_RANGE
    sample = points.sample(
        min(1.0, sample_size / max(points.count(), 1)), seed=0
    ).limit(2 * sample_size)
    sampled_keys = sample.select(substring("key", 1, _SPLITTER_BYTES), "tie").collect()
    return sorted((bytes(key), salt) for key, salt in sampled_keys)[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pair each point with the prefixes on the stack. Within a range, a prefix sorts before every key it matches."""
    stack: list[tuple[int, bytes, dict]] = []
    for batch in batches:
        row_indices, matches = [], []
        columns = (batch[name].to_pylist() for name in ("range", "key", "prefix"))
        for row_index, (range_id, key, prefix) in enumerate(zip(*columns)):
            while stack and not (
                stack[-1][0] == range_id and key.startswith(stack[-1][1])
            ):
                stack.pop()
            if prefix is not None:
                stack.append((range_id, key, prefix))
            else:
                row_indices.extend([row_index] * len(stack))
                matches.extend(active_prefix for _, _, active_prefix in stack)
        points = batch["point"].take(pa.array(row_indices, pa.int64()))
        yield pa.record_batch(
            {"point": points, "prefix": pa.array(matches, batch["prefix"].type)}
        )
