"""The chain's business rules: registry codes, receipt types, the discount tier and sync options."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column

# Default reference time ("now") for named queries.
DEFAULT_AS_OF = datetime(2025, 1, 1)

# Till layout codes from the registry's source_type column.
RECEIPT = 1
CHEQUE = 2
LAYOUT_NAMES = {RECEIPT: "receipt", CHEQUE: "cheque"}

# Shop status codes from the registry's status column. Shops with a positive code are polled.
INACTIVE = 0
UNLOCKED = 1
UPDATING = 2
ERROR = 3
CONNECTION_ERROR = 4
STATUS_TEXTS = {
    INACTIVE: "inactive",
    UNLOCKED: "unlocked",
    UPDATING: "updating",
    ERROR: "error",
    CONNECTION_ERROR: "connection error",
}

# The three sync phases, and the shop status that results from each phase outcome.
FULL = "full"
INCREMENT = "increment"
COMPACT = "compact"
STATUS_BY_OUTCOME = {
    "ok": UNLOCKED,
    "empty": UPDATING,
    "error": ERROR,
    "unreachable": CONNECTION_ERROR,
}
FAILED_OUTCOMES = ("error", "unreachable")

# Receipt types that increase or decrease a card's spend. All other types are ignored.
SALE_TYPES = (0, 5, 8)
RETURN_TYPES = (1, 4, 9, 10)

# Offsets from last_sync, in seconds, at which merged deltas and compacted rows are posted.
MERGE_OFFSET_SECONDS = 1
COMPACTION_OFFSET_SECONDS = 2


@dataclass(frozen=True)
class TierRule:
    """A card whose chain-wide total is strictly above ``threshold`` earns ``percent`` off."""

    threshold: int | Decimal = 9_999_999
    percent: int = 5

    def __post_init__(self) -> None:
        if not Decimal(self.threshold).is_finite() or self.threshold < 0:
            raise ValueError(
                f"threshold must be a number of zero or more, not {self.threshold}"
            )
        if not 0 <= self.percent <= 100:
            raise ValueError(f"percent must be from 0 to 100, not {self.percent}")

    def passed_by(self, total: Column) -> Column:
        """Return whether ``total`` qualifies for the tier, or null if it is null."""
        return total > self.threshold


@dataclass(frozen=True)
class Corrections:
    """Optional fixes for cases where the default sync double-counts or drops spend.

    Attributes:
        dedupe_links: Credit a receipt or cheque line to a card only once, even with duplicate links.
        half_open: Exclude the window start, which the previous window already read, and stop a
            bootstrap at ``as_of``.
        exact_cheques: Preserve fractional amounts in cheque increments.
        keep_cursor: Leave ``last_sync`` unchanged on compaction instead of advancing it by two seconds.
    """

    dedupe_links: bool = False
    half_open: bool = False
    exact_cheques: bool = False
    keep_cursor: bool = False

    @property
    def compaction_shift(self) -> int:
        return 0 if self.keep_cursor else COMPACTION_OFFSET_SECONDS


STANDARD_TIER = TierRule()
NO_CORRECTIONS = Corrections()
ALL_CORRECTIONS = Corrections(
    dedupe_links=True, half_open=True, exact_cheques=True, keep_cursor=True
)
