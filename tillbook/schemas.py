"""Schema definitions and validation for the chain's tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
CODE = IntegerType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(18, 2)
MONEY = DecimalType(38, 5)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType([*schema.fields, *make_schema(**columns).fields])


SHOPS_SCHEMA = make_schema(
    shop_id=ID,
    host=TEXT,
    port=CODE,
    db_name=TEXT,
    last_total_sync=TIMESTAMP_NTZ,
    last_sync=TIMESTAMP_NTZ,
    compact_every_days=CODE,
    sync_every_hours=CODE,
    source_type=CODE,
    status=CODE,
)

_RECEIPT_KEY_SCHEMA = make_schema(shop_id=ID, till_id=ID, receipt_id=ID)
RECEIPT_HEADERS_SCHEMA = extend(_RECEIPT_KEY_SCHEMA, receipt_type=CODE)
RECEIPT_SUBTOTALS_SCHEMA = extend(_RECEIPT_KEY_SCHEMA, amount=PRICE)
RECEIPT_FOOTERS_SCHEMA = extend(
    _RECEIPT_KEY_SCHEMA, result=CODE, event_time=TIMESTAMP_NTZ, arrived_at=TIMESTAMP_NTZ
)
RECEIPT_DISCOUNTS_SCHEMA = extend(_RECEIPT_KEY_SCHEMA, card_number=TEXT, deleted=CODE)

CHEQUE_HEADERS_SCHEMA = make_schema(
    shop_id=ID, cheque_id=ID, event_time=TIMESTAMP_NTZ, arrived_at=TIMESTAMP_NTZ
)
CHEQUE_LINES_SCHEMA = make_schema(
    shop_id=ID, line_id=ID, cheque_id=ID, price=PRICE, quantity=DecimalType(12, 3)
)
CHEQUE_DISCOUNTS_SCHEMA = make_schema(shop_id=ID, line_id=ID, card_key=ID)
CHEQUE_CARDS_SCHEMA = make_schema(
    shop_id=ID, card_key=ID, card_number=TEXT, card_percent=DecimalType(5, 2)
)

LEDGER_SCHEMA = make_schema(
    card_number=TEXT, amount=MONEY, shop_id=ID, posted_at=TIMESTAMP_NTZ
)
TIERS_SCHEMA = make_schema(
    card_number=TEXT, discount_percent=CODE, updated_at=TIMESTAMP_NTZ
)
SYNC_REPORTS_SCHEMA = make_schema(
    report_id=ID,
    shop_id=ID,
    reported_at=TIMESTAMP_NTZ,
    phase=TEXT,
    outcome=TEXT,
    new_status=CODE,
    new_last_sync=TEXT,
    new_last_total_sync=TEXT,
    message=TEXT,
)

RECEIPT_TABLE_SCHEMAS = {
    "receipt_headers": RECEIPT_HEADERS_SCHEMA,
    "receipt_subtotals": RECEIPT_SUBTOTALS_SCHEMA,
    "receipt_footers": RECEIPT_FOOTERS_SCHEMA,
    "receipt_discounts": RECEIPT_DISCOUNTS_SCHEMA,
}
CHEQUE_TABLE_SCHEMAS = {
    "cheque_headers": CHEQUE_HEADERS_SCHEMA,
    "cheque_lines": CHEQUE_LINES_SCHEMA,
    "cheque_discounts": CHEQUE_DISCOUNTS_SCHEMA,
    "cheque_cards": CHEQUE_CARDS_SCHEMA,
}
TABLE_SCHEMAS = {
    "shops": SHOPS_SCHEMA,
    **RECEIPT_TABLE_SCHEMAS,
    **CHEQUE_TABLE_SCHEMAS,
    "card_ledger": LEDGER_SCHEMA,
    "card_tiers": TIERS_SCHEMA,
    "sync_reports": SYNC_REPORTS_SCHEMA,
}


def check_schema(actual: StructType, expected: StructType, table: str) -> None:
    """Raise a ``SchemaError`` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual.fields}
    errors = []
    for field in expected.fields:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} ({expected_type}) is missing")
        elif actual_types[field.name].simpleString() != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name].simpleString()}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
