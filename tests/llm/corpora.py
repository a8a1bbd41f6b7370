"""Helpers for building small test corpora. All text generated here is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.conftest import get_test_data_dir
from tillbook.session import create_local_dataframe

Texts = Mapping[int, str | None]

SYLLABLES = {
    "en": ("th", "er", "ing", "wh", "and", "ly", "sh", "ow"),
    "de": ("sch", "ung", "keit", "ü", "ge", "pf", "ß", "ei"),
    "ru": ("ст", "но", "ра", "ко", "ли", "же", "ую", "вы"),
}

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "count row words lines line kept score n_words n_lines rewritten prediction digest size hub tile piece "
    "start length offset key rule verdict section place tokens context chosen"
).split()


def generate_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def edited(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, texts: Texts) -> DataFrame:
    return create_df(spark, "doc_id long, text string", texts.items())


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def with_edge_case_texts(texts: Iterable[str]) -> dict[int, str | None]:
    """Return the texts keyed by id, plus null, empty, blank, duplicate and very long ones."""
    rng = random.Random(99)
    edge_cases = [
        None,
        None,
        "",
        "",
        " \t\r\n\v\f",
        "One",
        "one",
        "é ü É\x00x",
        "w" * 3000,
        generate_text(rng, 30_000),
    ]
    return (
        dict(enumerate(texts))
        | {-1 - index: text for index, text in enumerate(edge_cases)}
        | {2**62: "the last id"}
    )


def create_edge_case_documents(spark: SparkSession, texts: Texts) -> DataFrame:
    """Create a DataFrame that deduplicates to ``texts``, with null ids, duplicate ids and conflicting columns."""
    first_id = min(doc_id for doc_id, text in texts.items() if text)
    extra_rows = [
        (None, texts[first_id]),
        (None, None),
        (first_id, texts[first_id]),
        (first_id, ""),
        (first_id, None),
    ]
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", [*extra_rows, *texts.items()])
    )


def load_sample_rows(table: str, scale_factor: str = "sf0.001") -> list[dict]:
    return pq.read_table(
        f"{get_test_data_dir(scale_factor)}/{table}.parquet"
    ).to_pylist()


def load_sample_texts(scale_factor: str = "sf0.001") -> dict[int, str | None]:
    return {
        row["doc_id"]: row["text"]
        for row in load_sample_rows("documents", scale_factor)
    }


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    values_by_id = {row[0]: tuple(row[name] for name in columns) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
