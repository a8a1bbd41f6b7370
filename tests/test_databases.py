"""Test JDBC reads and writes against an embedded, in-process database."""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace

import pytest
from tests.made_up import at, registry, table
from tillbook.schemas import LEDGER_SCHEMA
from tillbook.sources.database import (
    Database,
    TableMapping,
    embedded_database,
    read_jdbc_table,
)

BALANCES = TableMapping("balances", {name: name for name in LEDGER_SCHEMA.names})

# All three databases contain synthetic test data.
CENTRAL_SERVER_SQL = [
    """CREATE TABLE mag_status (id INT, ip VARCHAR(20), tcp INT, db VARCHAR(20), total VARCHAR(20), latest TIMESTAMP,
       days INT, hours INT, kind INT, status INT)""",
    """INSERT INTO mag_status VALUES
       (1, 'pos1.example', 3306, 'tills', '0000-00-00 00:00:00', '0001-01-01 00:00:00', 30, 6, 1, 1),
       (2, 'pos2.example', 3306, 'tills', '2024-01-01,00:00:00', '2024-01-02 03:04:05', 30, 6, 1, 1)""",
    "CREATE TABLE card_status (id_card VARCHAR(20), sum_card DECIMAL(12, 2), mag_id INT, date_operation TIMESTAMP)",
    "INSERT INTO card_status VALUES ('007', 1.5, 1, '2024-01-01 00:00:00'), (NULL, NULL, 2, '2024-01-02 00:00:00')",
    "CREATE TABLE card_percent (id_card VARCHAR(20), percent_card INT, update_date TIMESTAMP)",
    "INSERT INTO card_percent VALUES ('007', 5, '2024-01-01 00:00:00'), ('008', NULL, NULL)",
]
RECEIPT_TILLS_SQL = [
    "CREATE TABLE trm_out_receipt_header (cash_id INT, id BIGINT, TYPE INT)",
    "CREATE TABLE trm_out_receipt_subtotal (cash_id INT, id BIGINT, amount DECIMAL(12, 2))",
    "CREATE TABLE trm_out_receipt_footer (cash_id INT, id BIGINT, RESULT INT, DATE TIMESTAMP)",
    "INSERT INTO trm_out_receipt_header VALUES (1, 1, 0), (1, 20, 0), (2, 20, 1)",
    "INSERT INTO trm_out_receipt_subtotal VALUES (1, 1, 100), (1, 20, 50), (2, 20, 20)",
    """INSERT INTO trm_out_receipt_footer VALUES
       (1, 1, 0, '2024-01-01 10:00:00'), (1, 20, 0, '2024-01-02 00:00:00'), (2, 20, 0, '2024-01-02 10:00:00')""",
    "CREATE TABLE trm_out_receipt_discounts (cash_id INT, receipt_header BIGINT, card_number VARCHAR(20), deleted INT)",
    "INSERT INTO trm_out_receipt_discounts VALUES (1, 1, 'A', 0), (1, 20, 'A', 0), (2, 20, 'A', 0), (2, NULL, 'A', 0)",
]
CHEQUE_TILLS_SQL = [
    "CREATE TABLE ChequeHead (Id INT, DateOperation TIMESTAMP)",
    "CREATE TABLE ChequePos (Id INT, ChequeId INT, Price DECIMAL(12, 2), Quant DECIMAL(9, 3))",
    "CREATE TABLE ChequeDisc (PosId INT, DiscId INT)",
    "CREATE TABLE DiscountCards (Id INT, BarCode VARCHAR(20), Perc DECIMAL(4, 2))",
    "INSERT INTO ChequeHead VALUES (1, '2024-01-01 10:00:00'), (2, '2024-01-02 10:00:00')",
    "INSERT INTO ChequePos VALUES (10, 1, 9, 1), (20, 2, 10.5, 1.5)",
    "INSERT INTO ChequeDisc VALUES (10, 7), (20, 7)",
    "INSERT INTO DiscountCards VALUES (7, 'X', 2)",
]


@pytest.fixture
def server(spark):
    """Yield a factory that creates embedded databases from SQL statements."""
    with ExitStack() as stack:

        def create_database(*statements: str) -> Database:
            database = stack.enter_context(embedded_database(spark))
            database.execute(spark, *statements)
            return database

        yield create_database


def test_rejects_sql_injection_in_identifiers(spark, server):
    with pytest.raises(ValueError, match="plain table or column name"):
        read_jdbc_table(
            spark,
            server(),
            TableMapping("t; DROP TABLE t", {"shop_id": "id"}),
            LEDGER_SCHEMA,
        )
