"""Jobs that apply queued messages (operator edits and sync outcomes) to the stored registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tillbook.plans.store import SHOP_STATE_COLUMNS, ChainStore
from tillbook.schemas import SYNC_REPORTS_SCHEMA, TEXT, extend
from tillbook.session import materialize
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import ProgressMarker, VersionedTable

REJECTED_EDITS_SCHEMA = extend(SYNC_REPORTS_SCHEMA, reasons=TEXT)


def get_rejected_edits_table(store: ChainStore) -> VersionedTable:
    """Return the table of edits that could not be fully applied, with their rejection reasons."""
    return VersionedTable(
        store.spark, f"{store.root}/rejected_edits", REJECTED_EDITS_SCHEMA
    )
