"""Builders for small test tables. All shops, hosts and card numbers are synthetic; some are deliberately malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tillbook.operators.purchases import PURCHASES_SCHEMA
from tillbook.rules import DEFAULT_AS_OF
from tillbook.schemas import SHOPS_SCHEMA, TABLE_SCHEMAS, TIMESTAMP_NTZ
from tillbook.session import create_local_dataframe

HOUSE_CARD = "2999000000017"
CARD_VARIANTS = [
    "0042km",
    "42KM",
    " 42km\t",
    "42КМ",
    "",
    " ",
    "000",
    "7\n",
    "\U0001f600",
    "￮",
    "9" * 3000,
]
CARDS = [*CARD_VARIANTS, *(f"27000000000{number:02d}" for number in range(60))]
CURSOR_TEXTS = [
    "2024-12-30,10:00:00",
    " 2024-03-10 02:30:00  ",
    "0002-01-01 00:00:00",
    "1582-10-10,00:00:00",
    "0001-13-45,99:00:00",
    "0000-00-00 00:00:00",
    "0000-01-01 00:00:00",
    "2023-02-29 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01T10:00:00",
    "2024-01-01 10:00:00\n",
    "\t2024-01-01 10:00:00",
    "２０２４-01-01 10:00:00",
    "",
]


def at(text: str) -> datetime:
    """Parse an ISO timestamp, defaulting to 2024 if the year is omitted."""
    return datetime.fromisoformat(text if text[4] == "-" else f"2024-{text}")


def coerce_rows(schema: StructType, rows: Iterable[Sequence]) -> list[tuple]:
    """Convert strings and plain numbers to the timestamp and decimal types the schema requires."""

    def coerce_value(value, data_type):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        return (
            at(value)
            if data_type == TIMESTAMP_NTZ and isinstance(value, str)
            else value
        )

    return [
        tuple(
            coerce_value(value, field.dataType)
            for value, field in zip(row, schema, strict=True)
        )
        for row in rows
    ]


def table(spark: SparkSession, schema: StructType, *rows: Sequence) -> DataFrame:
    return create_local_dataframe(spark, coerce_rows(schema, rows), schema)


def shop(
    shop_id: int, total=None, last=None, days=30, hours=6, source_type=1, status=1
) -> tuple:
    return (
        shop_id,
        f"pos{shop_id}.example",
        3306,
        "tills",
        total,
        last,
        days,
        hours,
        source_type,
        status,
    )


def registry(spark: SparkSession, *shops: tuple) -> DataFrame:
    return table(spark, SHOPS_SCHEMA, *shops)


def purchases(spark: SparkSession, *sales: tuple) -> DataFrame:
    """Build a purchases DataFrame from ``(shop_id, doc_id, card_number, event_time, amount)`` tuples."""
    rows = [
        (shop_id, 1, doc_id, card, time, time, amount, amount)
        for shop_id, doc_id, card, time, amount in sales
    ]
    return table(spark, PURCHASES_SCHEMA, *rows)


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    for name, rows in tables.items():
        write_parquet_file(data_dir / f"{name}.parquet", TABLE_SCHEMAS[name], rows)
    return str(data_dir)


def write_parquet_file(
    path: Path, schema: StructType, rows: Iterable[Sequence]
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in coerce_rows(schema, rows)]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_empty_chain(data_dir: Path) -> str:
    return write_tables(data_dir, dict.fromkeys(TABLE_SCHEMAS, ()))


def write_edge_case_chain(data_dir: Path, seed: int = 0) -> str:
    return write_tables(data_dir, _EdgeCaseChain(seed).tables)


class _EdgeCaseChain:
    """Synthetic retail chain data with values clustered around boundaries and nulls in every nullable column."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.tables: dict[str, list[tuple]] = {name: [] for name in TABLE_SCHEMAS}
        last_total_sync = at("11-03 01:30")
        last_sync = at("12-20 17:00")
        future = at("2025-01-02 00:00:00.5")
        self.landmarks = [
            last_total_sync,
            last_sync,
            DEFAULT_AS_OF,
            at("03-10 02:30"),
            at("12-01 22:00"),
            at("2025-01-04"),
        ]
        shop_configs = [
            {"total": last_total_sync, "last": last_sync},
            {"total": last_total_sync, "last": last_sync, "days": 90, "status": 3},
            {"total": last_total_sync, "last": last_sync, "hours": None, "status": 9},
            {"total": last_total_sync, "days": 0},
            {"last": last_sync, "status": 4},
            {"hours": 0, "days": -1},
            {
                "total": last_sync,
                "last": last_total_sync,
                "days": 2**31 - 1,
                "hours": -1,
            },
            {"total": last_total_sync, "last": future, "hours": 0},
            {
                "total": last_total_sync,
                "last": last_sync,
                "status": self.random.choice([0, -1, None]),
            },
        ]
        shop_ids = [42, 12, -7, 0, 2**40, *range(100, 113)]
        shops = [
            shop(shop_id, **shop_configs[index // 2], source_type=1 + index % 2)
            for index, shop_id in enumerate(shop_ids)
        ]
        idle_shops = [
            shop(200),
            shop(201, last_total_sync, last_sync, status=4),
            (202, None, None, None, last_total_sync, last_sync, None, None, None, 1),
        ]
        self.tables["shops"] = [*shops, *idle_shops]
        for shop_id in [*shop_ids, 202, 999]:
            self._add_receipts(shop_id)
            self._add_cheques(shop_id)
            self._add_ledger(shop_id)
            self._add_reports(shop_id)
        self._add_ledger(201)
        discount_percents = [None, 0, 3, 5, 5, 7]
        self.tables["card_tiers"] = [
            (card, self.pick(*discount_percents), self.maybe(self.time()))
            for card in [*CARDS[::2], "x"]
        ]

    def pick(self, *values):
        return self.random.choice(values)

    def maybe(self, value):
        return None if self.random.random() < 0.05 else value

    def add(
        self, table_name: str, row: tuple, copy_counts: Sequence[int] = (1,) * 19 + (0,)
    ) -> None:
        self.tables[table_name] += [row] * self.pick(*copy_counts)

    def time(self) -> datetime:
        offset_seconds = self.pick(
            0,
            0,
            0,
            1e-6,
            -1e-6,
            1,
            -1,
            2,
            -2,
            900,
            -900,
            1800,
            -1800.000001,
            3600,
            -40 * 86400,
        )
        return self.pick(*self.landmarks) + timedelta(seconds=offset_seconds)

    def sale_times(self) -> tuple:
        event_time = self.time()
        delay = timedelta(
            seconds=self.pick(
                0, 0.5, -0.5, 1, 30, 6 * 3600, 6 * 3600 + 1, 5 * 86400, 60 * 86400
            )
        )
        return self.maybe(event_time), self.maybe(event_time + delay)

    def card(self) -> str | None:
        return self.maybe(
            self.pick(HOUSE_CARD, self.pick(*CARD_VARIANTS), self.pick(*CARDS))
        )

    def amount(self) -> Decimal | None:
        return self.maybe(
            Decimal(
                self.pick(
                    "0",
                    "0.1",
                    "10.95",
                    "-10.9",
                    "3333333",
                    "9999999",
                    "-5000000",
                    "3e9",
                )
            )
        )

    def _add_receipts(self, shop_id: int) -> None:
        for till_id in (0, 2**33):
            for receipt_id in (*range(19), 2**62):
                key = shop_id, till_id, receipt_id
                self.add(
                    "receipt_headers",
                    (*key, self.maybe(self.pick(0, 0, 0, 0, 5, 8, 1, 4, 9, 10, 2))),
                )
                self.add("receipt_subtotals", (*key, self.amount()))
                self.add(
                    "receipt_footers",
                    (*key, self.maybe(self.pick(0, 0, 0, 0, 0, 1)), *self.sale_times()),
                )
                for _ in range(self.pick(0, 1, 1, 1, 1, 1, 1, 2)):
                    link = (
                        shop_id,
                        self.maybe(till_id),
                        self.maybe(receipt_id),
                        self.card(),
                    )
                    self.add(
                        "receipt_discounts",
                        (*link, self.maybe(self.pick(0, 0, 0, 0, 0, 1))),
                        (1, 1, 3),
                    )

    def _add_cheques(self, shop_id: int) -> None:
        for card_key in range(12):
            self.add(
                "cheque_cards",
                (shop_id, card_key, self.card(), self.pick(None, 2, 3, 5)),
            )
        line_ids = self.random.sample(range(-50, 250), 300)
        for cheque_id in (*range(39), 2**62):
            self.add("cheque_headers", (shop_id, cheque_id, *self.sale_times()))
            main_card_key = self.random.randrange(12)
            for _ in range(self.pick(0, 1, 2, 4)):
                line_id = line_ids.pop()
                quantity = self.maybe(self.pick(1, 1, 0.333, -1))
                self.add(
                    "cheque_lines",
                    (shop_id, line_id, self.maybe(cheque_id), self.amount(), quantity),
                )
                for card_key in [main_card_key, self.random.randrange(13)][
                    : self.pick(0, 1, 1, 1, 1, 2)
                ]:
                    self.add(
                        "cheque_discounts",
                        (shop_id, self.maybe(line_id), self.maybe(card_key)),
                        (1, 1, 2),
                    )

    def _add_ledger(self, shop_id: int) -> None:
        for _ in range(12):
            self.add(
                "card_ledger",
                (self.card(), self.amount(), shop_id, self.time()),
                (1, 1, 2),
            )

    def _add_reports(self, shop_id: int) -> None:
        for _ in range(self.pick(3, 8, 30)):
            report_id = self.random.getrandbits(60)
            phase = self.pick(
                "full",
                "increment",
                "increment",
                "compact",
                "compact",
                "compact",
                "edit",
                "edit",
                "Full",
            )
            outcome = self.pick(
                "ok", "ok", "ok", "ok", "empty", "error", "unreachable", "OK", None
            )
            edit_fields = (
                self.pick(None, 0, 7),
                self.pick(None, *CURSOR_TEXTS),
                self.pick(None, *CURSOR_TEXTS),
            )
            self.add(
                "sync_reports",
                (
                    report_id,
                    shop_id,
                    self.time(),
                    phase,
                    outcome,
                    *edit_fields,
                    self.maybe("a\nb"),
                ),
                (1, 2),
            )
