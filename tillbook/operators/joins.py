"""Join helpers for very large tables and skewed keys.

Every broadcast is guarded by a size check, and every optimization has an exact fallback.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    expr,
    lit,
    nvl2,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tillbook.session import materialize
from tillbook.sizes import estimate_size_bytes, estimate_input_bytes, is_broadcastable

BROADCAST_BYTES = 10 * 1024 * 1024
BROADCAST_ROWS = 200_000

# A key is hot from about HOT_KEY_ROWS rows, and only the top HOT_KEYS are salted. Any key beyond
# that limit holds under 0.1% of the rows and is left to adaptive query execution (AQE).
HOT_KEY_ROWS = 1_000
HOT_KEYS = 1_000
HOT_KEY_SAMPLE = 0.01
MAX_SALTS = 512

# Each literal id range (box) pushed down to a scan adds milliseconds of planning time, so a table gets
# one range per BYTES_PER_BOX of input it could skip, clamped between FEW_BOXES and SCAN_BOXES.
BYTES_PER_BOX = 8 * 1024 * 1024
FEW_BOXES, SCAN_BOXES = 16, 512

# Maximum number of 64-bit words in a broadcast id bitmap.
BITMAP_WORDS = 500_000

# Ids that differ only in this many low bits share a bucket. Each row is compared with every id in its bucket.
NEIGHBOUR_BITS = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_shops(
    df: DataFrame,
    shops: DataFrame,
    how: str = "inner",
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Join shop registry columns on ``shop_id``.

    The registry is broadcast if it is small enough, which avoids shuffling a large shop's rows. Otherwise
    the join shuffles and AQE splits the skewed partitions. If Spark cannot estimate the size of ``shops``,
    pass the registry as ``bounded_by``; ``shops`` must then have at most one row per registry row.
    """
    can_broadcast = (
        estimate_size_bytes(shops if bounded_by is None else bounded_by)
        <= BROADCAST_BYTES
    )
    return df.join(broadcast(shops) if can_broadcast else shops, "shop_id", how)


def try_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame | None:
    """Collect ``df`` once and return it with a broadcast hint, or ``None`` if it exceeds ``max_rows``."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        return None
    return broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def materialize_join_side(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` before joining it to a skewed table.

    The result is broadcast if its files are small. Otherwise AQE can split the join's skewed
    partitions, which it cannot do directly after an aggregation.
    """
    materialized = materialize(df, label)
    return (
        broadcast(materialized)
        if estimate_size_bytes(materialized) <= BROADCAST_BYTES
        else materialized
    )


def _sample_hot_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sample ``df`` and return the hashes of its hot keys, including null keys, with a broadcast hint."""
    key_counts = (
        df.sample(HOT_KEY_SAMPLE, seed=0).groupBy(xxhash64(*key).alias("_hot")).count()
    )
    hot_keys = (
        key_counts.filter(col("count") >= HOT_KEY_ROWS * HOT_KEY_SAMPLE)
        .orderBy(desc("count"))
        .limit(HOT_KEYS)
    )
    return try_broadcast(hot_keys.select("_hot"))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table with one row per key.

    A small lookup is left for Spark to broadcast. Otherwise hot keys are salted and their lookup rows are
    replicated once per salt, which affects partitioning but not the result. The salt is a hash of
    ``spread_by`` and the input partition id, so it spreads even exact duplicates and, unlike a random
    salt, is deterministic across task retries. ``how`` must be inner, left, left_semi or left_anti.
    """
    if is_broadcastable(lookup) or (hot_keys := _sample_hot_keys(df, key)).isEmpty():
        return df.join(lookup, list(key), how)
    num_salts = min(
        4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )

    def add_salt(side: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        flagged = side.join(hot_keys, xxhash64(*key) == col("_hot"), "left")
        return flagged.select(
            *side.columns, salt_fn(nvl2("_hot", lit(num_salts), lit(1))).alias("_salt")
        )

    salted_df = add_salt(
        df, lambda count: pmod(F.hash(*spread_by, spark_partition_id()), count)
    )
    replicated_lookup = add_salt(
        lookup, lambda count: explode(sequence(lit(0), count - 1))
    )
    return salted_df.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def colocated_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    group_columns: Sequence[str],
    id_column: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Run an inner ``lookup_join`` on ``group_columns`` and ``id_column``, co-locating adjacent ids in one task.

    When adjacent ids are related, like the lines of a sale, a downstream aggregation can do most of its work
    map-side. The result does not depend on how ids were assigned. ``id_column`` is dropped from the output.
    """
    if is_broadcastable(df) or is_broadcastable(lookup):
        return df.join(lookup, [id_column, *group_columns]).drop(id_column)

    def bucket_ids(side: DataFrame, offset_column: str) -> DataFrame:
        low_bits = col(id_column).bitwiseAND(2**NEIGHBOUR_BITS - 1)
        return side.withColumns(
            {"_run": shiftright(id_column, NEIGHBOUR_BITS), offset_column: low_bits}
        ).drop(id_column)

    joined = lookup_join(
        bucket_ids(df, "_place"),
        bucket_ids(lookup, "_found"),
        ["_run", *group_columns],
        spread_by,
    )
    # Compare with XOR: a plain equality would become an extra shuffle key and break the co-location.
    return joined.filter(col("_place").bitwiseXOR(col("_found")) == 0).drop(
        "_run", "_place", "_found"
    )


def prune_by_id_ranges(
    tables: Sequence[DataFrame],
    target_ids: DataFrame,
    group_columns: Sequence[str],
    id_column: str,
    skip_gaps: bool = False,
) -> list[DataFrame]:
    """Prune rows that cannot match ``target_ids``, so that a later join neither reads nor shuffles them.

    When tills assign ids sequentially, a time window covers a narrow id range per group in ``group_columns``.
    These ranges are pushed down as literal predicates, letting Parquet skip older files and pages if the data
    is sorted by id. A single outlier can widen a range to the whole history, so ``skip_gaps`` also drops rows
    between the target ids using a size-bounded broadcast bitmap.

    Matching rows are always kept, regardless of how ids were assigned. The tables are returned unchanged
    if they are all small or if there are too many groups to broadcast.
    """
    if all(is_broadcastable(table) for table in tables):
        return list(tables)
    target_ids = target_ids.dropna(subset=[*group_columns, id_column])
    grouped = target_ids.groupBy(
        *[col(name).alias(f"_{name}") for name in group_columns]
    )
    id_bounds = F.min(id_column).alias("_low"), F.max(id_column).alias("_high")
    ranges_df = try_broadcast(grouped.agg(*id_bounds, F.count("*").alias("_rows")))
    if ranges_df is None:
        return list(tables)
    id_ranges = sorted(ranges_df.collect())
    bounding_boxes = [
        [*zip(group_key, group_key), (low, high)]
        for *group_key, low, high, _ in id_ranges
    ]
    range_conditions = [col(name) == col(f"_{name}") for name in group_columns]
    range_conditions.append(col(id_column).between(col("_low"), col("_high")))
    shift = (
        _choose_bitmap_shift(target_ids, group_columns, id_column, id_ranges)
        if skip_gaps
        else 0
    )

    def prune_table(table: DataFrame) -> DataFrame:
        max_boxes = min(
            max(estimate_input_bytes(table) // BYTES_PER_BOX, FEW_BOXES), SCAN_BOXES
        )
        filtered = table.filter(
            _build_range_predicate(
                bounding_boxes, [*group_columns, id_column], max_boxes
            )
        )
        # Recompute the id with a no-op to block constraint propagation. Catalyst would otherwise infer the range
        # predicates for every combination of the joined tables' keys, which takes minutes for a few hundred tills.
        pruned = filtered.withColumn(id_column, col(id_column).bitwiseOR(0))
        if skip_gaps:
            return _filter_by_bitmap(
                pruned, target_ids, group_columns, id_column, shift
            )
        return (
            pruned
            if len(bounding_boxes) <= max_boxes
            else pruned.join(ranges_df, range_conditions, "left_semi")
        )

    return [prune_table(table) for table in tables]


def _choose_bitmap_shift(
    target_ids: DataFrame,
    group_columns: Sequence[str],
    id_column: str,
    id_ranges: Sequence[Sequence[int]],
) -> int:
    """Return how many low id bits to discard so that the bitmap fits in ``BITMAP_WORDS``.

    Each entry in ``id_ranges`` ends with a group's min id, max id and row count. The group's word count is
    bounded by both its row count and the width of its range. Clustered ids with wide gaps need far fewer
    words than either, so the actual words are counted when that upper bound exceeds the limit.
    """

    def estimate_max_words(word_shift: int) -> int:
        return sum(
            min(row_count, (high >> word_shift) - (low >> word_shift) + 1)
            for *_, low, high, row_count in id_ranges
        )

    def bitmap_fits(shift: int) -> bool:
        return (
            target_ids.select(_bitmap_word_hash(group_columns, id_column, shift))
            .distinct()
            .count()
            <= BITMAP_WORDS
        )

    max_shift = bisect_left(
        range(57), True, key=lambda shift: estimate_max_words(shift + 6) <= BITMAP_WORDS
    )
    return (
        0
        if max_shift == 0 or bitmap_fits(0)
        else bisect_left(range(max_shift), True, lo=1, key=bitmap_fits)
    )


def _bitmap_word_hash(
    group_columns: Sequence[str], id_column: str, shift: int
) -> Column:
    return xxhash64(
        *[col(name).cast("bigint") for name in group_columns],
        expr(f"bigint({id_column}) >> {shift + 6}"),
    )


def _filter_by_bitmap(
    df: DataFrame,
    target_ids: DataFrame,
    group_columns: Sequence[str],
    id_column: str,
    shift: int,
) -> DataFrame:
    """Keep rows whose id matches a target id in their group, ignoring the low ``shift`` bits. ``df`` is not shuffled.

    Bitmap words are keyed by hash. Colliding words are merged, which can only cause false positives.
    """
    word_hash = _bitmap_word_hash(group_columns, id_column, shift)
    bit_mask = expr(f"shiftleft(1L, int((bigint({id_column}) >> {shift}) & 63))")
    bitmap = target_ids.groupBy(word_hash.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bitmap),
        [word_hash == col("_word"), bit_mask.bitwiseAND(col("_bits")) != 0],
        "left_semi",
    )


def _build_range_predicate(
    bounding_boxes: Sequence[Sequence[tuple[int, int]]],
    columns: Sequence[str],
    max_boxes: int,
) -> str:
    """Build a SQL predicate covering the sorted ``bounding_boxes``, each a ``(low, high)`` range per column.

    Adjacent boxes are merged until at most ``max_boxes`` remain. Larger groups of boxes are guarded by a
    range check on the first column, so the predicate evaluates as a binary search.
    """
    column_predicates = []
    for name, bounds in zip(columns, zip(*bounding_boxes)):
        low, high = min(low for low, _ in bounds), max(high for _, high in bounds)
        column_predicates.append(
            f"{name} = {low}L"
            if low == high
            else f"{name} >= {low}L AND {name} <= {high}L"
        )
    if len(bounding_boxes) <= 1 or max_boxes <= 1:
        return " AND ".join(column_predicates) or "false"
    halves = (
        bounding_boxes[: len(bounding_boxes) // 2],
        bounding_boxes[len(bounding_boxes) // 2 :],
    )
    disjunction = "({} OR {})".format(
        *[_build_range_predicate(half, columns, max_boxes // 2) for half in halves]
    )
    return (
        f"{column_predicates[0]} AND {disjunction}"
        if min(len(bounding_boxes), max_boxes) > FEW_BOXES
        else disjunction
    )


def anti_join_ids(
    df: DataFrame, known_ids: DataFrame, group_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Run an exact anti join on ``group_columns`` and ``id_column``, packing ``known_ids`` into a bitmap.

    At 64 ids per word, even a large batch of sales can often be broadcast, which avoids shuffling ``df``.
    """
    bitmap, join_conditions = _pack_id_bitmap(known_ids, group_columns, id_column)
    return df.join(
        materialize_join_side(bitmap.drop("_rows"), "known-ids"),
        join_conditions,
        "left_anti",
    )


def try_broadcast_join_ids(
    df: DataFrame, known_ids: DataFrame, group_columns: Sequence[str], id_column: str
) -> DataFrame | None:
    """Return the rows of ``df`` that an inner join to ``known_ids`` would produce, using a broadcast id bitmap.

    The join key is ``group_columns`` plus ``id_column``. Returns ``None`` if the bitmap is too large to
    broadcast, or if ``known_ids`` has duplicate keys, which a bitmap cannot represent.
    """
    bitmap, join_conditions = _pack_id_bitmap(
        known_ids.dropna(subset=[*group_columns, id_column]), group_columns, id_column
    )
    bitmap = materialize(bitmap, "known-ids")
    word_count, words_with_duplicates = bitmap.agg(
        F.count("*"), count_if(col("_rows") > bit_count("_bits"))
    ).first()
    return (
        None
        if word_count > BITMAP_WORDS or words_with_duplicates
        else df.join(broadcast(bitmap), join_conditions, "left_semi")
    )


def _pack_id_bitmap(
    known_ids: DataFrame, group_columns: Sequence[str], id_column: str
) -> tuple[DataFrame, list[Column]]:
    """Pack ``known_ids`` into 64-bit words. Return the bitmap and the join conditions that test membership."""
    word_index = shiftright(id_column, 6)
    bit_mask = expr(f"shiftleft(1L, int({id_column} & 63))")
    grouped = known_ids.groupBy(
        *[col(name).alias(f"_{name}") for name in group_columns],
        word_index.alias("_word"),
    )
    bitmap = grouped.agg(bit_or(bit_mask).alias("_bits"), F.count("*").alias("_rows"))
    word_conditions = [
        word_index == col("_word"),
        *[col(name) == col(f"_{name}") for name in group_columns],
    ]
    return bitmap, [*word_conditions, bit_mask.bitwiseAND(col("_bits")) != 0]


def materialize_if_large(
    df: DataFrame, tables: Sequence[DataFrame], label: str
) -> DataFrame:
    """Materialize ``df`` for reuse by downstream steps, unless all the ``tables`` they process are broadcastable."""
    return (
        df
        if all(is_broadcastable(table) for table in tables)
        else materialize(df, label)
    )
