"""Reference SQL definitions of the batch jobs' stored output."""

from tillbook.operators.sql import (
    AS_OF_SQL,
    CARD_TOTALS_CTE,
    CURSOR_TEXTS_CTE,
    LINKS_CTE,
    PURCHASES_CTE,
)

_IN_WINDOW_PREDICATE = (
    f"event_time <= {AS_OF_SQL} AND (last_sync IS NULL OR event_time >= last_sync)"
)
_TRUNCATED_CHEQUE_SUM_EXPR = "CASE WHEN source_type = 2 THEN trunc(sum(amount))::DECIMAL(38, 5) ELSE sum(amount) END"


def _build_bootstrap_ctes(
    prefix: str,
    input_prefix: str,
    as_of: str = AS_OF_SQL,
    lossless: bool = False,
    links: str = "links",
) -> str:
    """Build the ``<prefix>_rows``, ``<prefix>_ledger`` and ``<prefix>_shops`` CTEs from the ``<input_prefix>_*`` CTEs."""
    return f"""
{prefix}_rows AS (
    SELECT card_number, sum(amount) AS amount, shop_id, {as_of} AS posted_at
    FROM {links} JOIN {input_prefix}_shops USING (shop_id, source_type)
    WHERE takes_part AND last_total_sync IS NULL AND ({not lossless} OR event_time <= {as_of})
    GROUP BY shop_id, card_percent, card_number
),
{prefix}_ledger AS (FROM {input_prefix}_ledger UNION ALL FROM {prefix}_rows),
{prefix}_shops AS (
    SELECT * EXCLUDE (loaded) REPLACE (
        CASE WHEN loaded THEN 1 WHEN takes_part AND last_total_sync IS NULL THEN 2 ELSE status END AS status,
        if(loaded, {as_of}, last_sync) AS last_sync,
        if(loaded, {as_of}, last_total_sync) AS last_total_sync)
    FROM (SELECT *, shop_id IN (SELECT shop_id FROM {prefix}_rows) AS loaded FROM {input_prefix}_shops)
)"""


def _increment(
    prefix: str,
    input_prefix: str,
    as_of: str = AS_OF_SQL,
    lossless: bool = False,
    links: str = "links",
) -> str:
    return f"""
{prefix}_due AS (
    SELECT *, takes_part AND last_total_sync IS NOT NULL AND sync_every_hours IS NOT NULL
              AND (last_sync IS NULL OR {as_of} - last_sync >= to_hours(sync_every_hours)) AS due
    FROM {input_prefix}_shops
),
{prefix}_rows AS (
    SELECT card_number, {"sum(amount)" if lossless else _TRUNCATED_CHEQUE_SUM_EXPR} AS amount, shop_id, {as_of} AS posted_at
    FROM {links} JOIN {prefix}_due USING (shop_id, source_type)
    WHERE due AND event_time <= {as_of} AND (last_sync IS NULL OR event_time {">" if lossless else ">="} last_sync)
    GROUP BY shop_id, source_type, card_percent, card_number
),
{prefix}_ledger AS (FROM {input_prefix}_ledger UNION ALL FROM {prefix}_rows),
{prefix}_shops AS (
    SELECT * EXCLUDE (loaded, due) REPLACE (
        CASE WHEN loaded THEN 1 WHEN due THEN 2 ELSE status END AS status,
        if(loaded, {as_of}, last_sync) AS last_sync)
    FROM (SELECT *, shop_id IN (SELECT shop_id FROM {prefix}_rows) AS loaded FROM {prefix}_due)
)"""


def _build_compaction_ctes(
    prefix: str, input_prefix: str, as_of: str = AS_OF_SQL, lossless: bool = False
) -> str:
    return f"""
{prefix}_due AS (
    SELECT *, CASE WHEN takes_part AND {as_of} - last_total_sync >= to_days(compact_every_days)
                   THEN last_sync + to_seconds({0 if lossless else 2}) END AS folded_at
    FROM {input_prefix}_shops
),
{prefix}_marked AS (
    SELECT l.*, CASE WHEN posted_at <= last_sync THEN folded_at END AS folded_at
    FROM {input_prefix}_ledger l LEFT JOIN {prefix}_due USING (shop_id)
),
{prefix}_ledger AS (
    SELECT card_number, amount, shop_id, posted_at FROM {prefix}_marked WHERE folded_at IS NULL
    UNION ALL
    SELECT card_number, sum(amount), shop_id, folded_at FROM {prefix}_marked WHERE folded_at IS NOT NULL GROUP BY ALL
),
{prefix}_shops AS (
    SELECT * EXCLUDE (folded_at) REPLACE (
        if(folded_at IS NULL, status, 1) AS status,
        coalesce(folded_at, last_sync) AS last_sync,
        coalesce(folded_at, last_total_sync) AS last_total_sync)
    FROM {prefix}_due
)"""


def _build_cycle_ctes(
    prefix: str,
    input_prefix: str,
    as_of: str = AS_OF_SQL,
    lossless: bool = False,
    links: str = "links",
) -> str:
    steps = [
        _build_bootstrap_ctes(f"{prefix}_full", input_prefix, as_of, lossless, links),
        _increment(f"{prefix}_increment", f"{prefix}_full", as_of, lossless, links),
        _build_compaction_ctes(prefix, f"{prefix}_increment", as_of, lossless),
    ]
    return ",".join(steps)


def _build_promotion_ctes(prefix: str, input_tiers: str, as_of: str = AS_OF_SQL) -> str:
    return f"""
{prefix}_earned AS (
    SELECT card_number FROM {prefix}_ledger WHERE card_number IS NOT NULL GROUP BY ALL HAVING sum(amount) > 9999999
),
{prefix}_tiers AS (
    SELECT * FROM {input_tiers} ANTI JOIN {prefix}_earned USING (card_number)
    UNION ALL
    SELECT card_number, 5, {as_of} FROM {prefix}_earned
)"""


def _build_polling_cycle_ctes(
    prefix: str, input_prefix: str, input_tiers: str, run_date: str
) -> str:
    as_of = f"TIMESTAMP '{run_date} 00:00:00'"
    arrived_links = f"(FROM links WHERE arrived_at IS NULL OR arrived_at <= {as_of})"
    return f"{_build_cycle_ctes(prefix, input_prefix, as_of, links=arrived_links)}, {_build_promotion_ctes(prefix, input_tiers, as_of)}"


def _build_initial_state_ctes(shop_predicate: str = "status > 0") -> str:
    return f"""
start_ledger AS (SELECT card_number, amount, shop_id, posted_at FROM card_ledger),
start_shops AS (SELECT *, source_type IN (1, 2) AND {shop_predicate} AS takes_part FROM shops)"""


_LEDGER_WITH_STATE_SELECT = """
SELECT card_number, amount, shop_id, posted_at, status, last_sync, last_total_sync
FROM synced_ledger FULL JOIN synced_shops USING (shop_id)"""


def build_sync_query(shop_predicate: str) -> str:
    """Build a query for the ledger and shop states after one sync of the shops matching ``shop_predicate``."""
    return f"""WITH {LINKS_CTE}, {_build_initial_state_ctes(shop_predicate)}, {_build_cycle_ctes("synced", "start")} {_LEDGER_WITH_STATE_SELECT}"""


RECEIPT_BOOTSTRAP_LOAD = f"""
WITH {LINKS_CTE}, {_build_initial_state_ctes("status > 0 AND source_type = 1")}, {_build_bootstrap_ctes("loaded", "start")}
SELECT * FROM loaded_rows"""

CHEQUE_BOOTSTRAP_LOAD = f"""
WITH {LINKS_CTE}, {_build_initial_state_ctes("status > 0 AND source_type = 2")}, {_build_bootstrap_ctes("loaded", "start")}
SELECT * FROM loaded_rows"""

RECEIPT_INCREMENT_LOAD = f"""
WITH {LINKS_CTE}, {_build_initial_state_ctes("status > 0 AND source_type = 1")}, {_increment("loaded", "start")}
SELECT * FROM loaded_rows"""

CHEQUE_INCREMENT_LOAD = f"""
WITH {LINKS_CTE}, {_build_initial_state_ctes("status > 0 AND source_type = 2")}, {_increment("loaded", "start")}
SELECT * FROM loaded_rows"""

LEDGER_COMPACTION = f"""WITH {_build_initial_state_ctes()}, {_build_compaction_ctes("compacted", "start")} SELECT * FROM compacted_ledger"""

TIER_REFRESH = f"""WITH {_build_initial_state_ctes()}, {_build_promotion_ctes("start", "card_tiers")} SELECT * FROM start_tiers"""

SYNC_CYCLE = build_sync_query("status > 0")

SYNC_CYCLE_LOSSLESS = f"""
WITH {LINKS_CTE}, {_build_initial_state_ctes()},
single_links AS (SELECT DISTINCT * REPLACE (NULL AS card_percent) FROM links),
{_build_cycle_ctes("synced", "start", lossless=True, links="single_links")}
{_LEDGER_WITH_STATE_SELECT}"""

NAMED_SHOP_SYNC = f"""
WITH {LINKS_CTE}, {_build_initial_state_ctes("shop_id IN (42, 12)")}, {_build_cycle_ctes("synced", "start")}
{_LEDGER_WITH_STATE_SELECT} WHERE synced_shops.shop_id IN (42, 12)"""

SYNC_AND_PROMOTE = f"""
WITH {LINKS_CTE}, {_build_initial_state_ctes()}, {_build_cycle_ctes("synced", "start")}, {_build_promotion_ctes("synced", "card_tiers")}
SELECT card_number, discount_percent, updated_at, sum(amount) AS total
FROM synced_tiers LEFT JOIN synced_ledger USING (card_number) GROUP BY ALL"""

SYNC_CYCLE_WITH_OUTAGES = f"""
WITH {LINKS_CTE},
failed AS (
    SELECT shop_id, if(outcome = 'error', 3, 4) AS failed_status FROM sync_reports WHERE outcome IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY shop_id ORDER BY reported_at, report_id) = 1
        AND outcome IN ('error', 'unreachable')
),
{_build_initial_state_ctes("status > 0 AND shop_id NOT IN (SELECT shop_id FROM failed)")}, {_build_cycle_ctes("synced", "start")},
marked AS (
    SELECT shop_id, failed_status FROM failed JOIN shops USING (shop_id) WHERE status > 0 AND source_type IN (1, 2)
)
SELECT shop_id, coalesce(failed_status, status) AS status, last_sync, last_total_sync,
       count(posted_at) AS ledger_rows, sum(amount) AS ledger_amount
FROM synced_shops LEFT JOIN marked USING (shop_id) LEFT JOIN synced_ledger USING (shop_id) GROUP BY ALL"""

SYNC_CYCLE_RESTART = f"""
WITH {LINKS_CTE}, {_build_initial_state_ctes()}, {_build_cycle_ctes("synced", "start")}
SELECT shop_id, card_number, count(*) AS ledger_rows, sum(amount) AS amount, status, last_sync, last_total_sync
FROM synced_ledger LEFT JOIN synced_shops USING (shop_id) GROUP BY ALL"""

SYNC_STEP_LOG = f"""
WITH {LINKS_CTE}, {_build_initial_state_ctes()}, {_build_cycle_ctes("synced", "start")}
SELECT {AS_OF_SQL} AS as_of, shop_id, phase, if(phase = 'compact' OR count(posted_at) > 0, 'ok', 'empty') AS outcome,
       count(posted_at) AS row_count
FROM (
    SELECT shop_id, 'full' AS phase, posted_at FROM start_shops LEFT JOIN synced_full_rows USING (shop_id)
    WHERE takes_part AND last_total_sync IS NULL
    UNION ALL
    SELECT shop_id, 'increment', posted_at FROM synced_increment_due LEFT JOIN synced_increment_rows USING (shop_id)
    WHERE due
    UNION ALL
    SELECT shop_id, 'compact', posted_at FROM synced_due LEFT JOIN synced_ledger USING (shop_id)
    WHERE folded_at IS NOT NULL
)
GROUP BY shop_id, phase"""

POLLING_CYCLES = f"""
WITH {LINKS_CTE}, {_build_initial_state_ctes()},
{_build_polling_cycle_ctes("day1", "start", "card_tiers", "2025-01-01")},
{_build_polling_cycle_ctes("day4", "day1", "day1_tiers", "2025-01-04")},
{_build_polling_cycle_ctes("day7", "day4", "day4_tiers", "2025-01-07")}
SELECT card_number, count(posted_at) AS ledger_rows, sum(amount) AS total, discount_percent, updated_at
FROM day7_ledger FULL JOIN day7_tiers USING (card_number) WHERE card_number IS NOT NULL GROUP BY ALL"""

INTERRUPTED_LOAD_RECOVERY = f"""
WITH {LINKS_CTE},
removed AS (
    SELECT shop_id, card_number, amount FROM card_ledger JOIN shops USING (shop_id)
    WHERE status > 0 AND source_type IN (1, 2) AND last_total_sync IS NOT NULL AND posted_at > last_sync
),
loaded AS (
    SELECT shop_id, card_number, {_TRUNCATED_CHEQUE_SUM_EXPR} AS amount FROM links JOIN shops USING (shop_id, source_type)
    WHERE shop_id IN (SELECT shop_id FROM removed) AND {_IN_WINDOW_PREDICATE}
    GROUP BY shop_id, source_type, card_percent, card_number
)
SELECT shop_id, card_number,
       count(*) FILTER (NOT is_new) AS removed_rows, coalesce(sum(amount) FILTER (NOT is_new), 0) AS removed_amount,
       count(*) FILTER (is_new) AS loaded_rows, coalesce(sum(amount) FILTER (is_new), 0) AS loaded_amount
FROM (SELECT *, false AS is_new FROM removed UNION ALL SELECT *, true FROM loaded) GROUP BY ALL"""

FAILED_SHOP_REBUILD = f"""
WITH {LINKS_CTE},
fresh AS (
    SELECT card_number, sum(amount) AS amount, shop_id, {AS_OF_SQL} AS posted_at
    FROM links JOIN shops USING (shop_id, source_type) WHERE status IN (3, 4)
    GROUP BY shop_id, card_percent, card_number
)
SELECT * FROM fresh UNION ALL BY NAME SELECT * FROM card_ledger ANTI JOIN fresh USING (shop_id)"""

LATE_SPEND_BACKFILL = f"""
WITH {PURCHASES_CTE}, {CARD_TOTALS_CTE},
corrections AS (
    SELECT card_number, sum(credited) AS amount, shop_id, last_sync AS posted_at
    FROM purchases JOIN shops USING (shop_id) WHERE event_time < last_sync AND arrived_at > last_sync
    GROUP BY ALL HAVING sum(credited) <> 0
)
SELECT corrections.*,
       coalesce(total, 0) <= 9999999
           AND coalesce(total, 0) + sum(amount) OVER (PARTITION BY card_number) > 9999999 AS tips_card
FROM corrections LEFT JOIN card_totals USING (card_number)"""

CHAIN_REPAIR = f"""
WITH {PURCHASES_CTE}, {_build_initial_state_ctes()},
first_late AS (
    FROM purchases JOIN shops USING (shop_id)
    WHERE last_total_sync IS NOT NULL AND event_time < last_sync AND arrived_at > last_sync
),
broken_shops AS (
    SELECT * REPLACE (
        -1000000 AS sync_every_hours,
        takes_part AND EXISTS (FROM card_ledger l WHERE l.shop_id = s.shop_id AND posted_at > last_sync) AS takes_part)
    FROM start_shops s
),
broken_ledger AS (
    SELECT l.* FROM start_ledger l LEFT JOIN start_shops USING (shop_id)
    WHERE (takes_part AND last_total_sync IS NOT NULL AND posted_at > last_sync) IS NOT TRUE
    UNION ALL
    SELECT card_number, sum(credited), shop_id, last_sync FROM first_late GROUP BY ALL HAVING sum(credited) <> 0
),
{_increment("recovered", "broken")},
rebuilt_rows AS (
    SELECT card_number, sum(amount) AS amount, shop_id, {AS_OF_SQL} AS posted_at
    FROM links JOIN recovered_shops USING (shop_id, source_type) WHERE status IN (3, 4)
    GROUP BY shop_id, card_percent, card_number
),
rebuilt_ledger AS (FROM rebuilt_rows UNION ALL FROM recovered_ledger ANTI JOIN rebuilt_rows USING (shop_id)),
rebuilt_shops AS (
    SELECT s.* REPLACE (
        CASE WHEN loaded THEN 1 WHEN s.takes_part AND r.status IN (3, 4) THEN 2 ELSE r.status END AS status,
        if(loaded, {AS_OF_SQL}, r.last_sync) AS last_sync,
        if(loaded, {AS_OF_SQL}, r.last_total_sync) AS last_total_sync)
    FROM start_shops s
    JOIN (SELECT *, shop_id IN (SELECT shop_id FROM rebuilt_rows) AS loaded FROM recovered_shops) r USING (shop_id)
),
{_build_cycle_ctes("synced", "rebuilt")},
read_windows AS (
    SELECT shop_id, last_sync AS since FROM recovered_due WHERE due
    UNION ALL SELECT shop_id, last_sync FROM synced_increment_due WHERE due
),
second_late AS (
    FROM purchases p JOIN synced_shops USING (shop_id) ANTI JOIN first_late USING (shop_id, till_id, doc_id)
    WHERE last_total_sync IS NOT NULL AND event_time < last_sync AND arrived_at > last_sync
      AND shop_id NOT IN (SELECT shop_id FROM rebuilt_rows UNION SELECT shop_id FROM synced_full_rows)
      AND NOT EXISTS (
          FROM read_windows w
          WHERE w.shop_id = p.shop_id AND event_time <= {AS_OF_SQL} AND (since IS NULL OR event_time >= since))
)
SELECT shop_id, card_number, count(*) AS ledger_rows, sum(amount) AS amount, status, last_sync, last_total_sync
FROM (
    FROM synced_ledger
    UNION ALL
    SELECT card_number, sum(credited), shop_id, last_sync FROM second_late GROUP BY ALL HAVING sum(credited) <> 0
)
LEFT JOIN synced_shops USING (shop_id) GROUP BY ALL"""

LEDGER_DELTA_MERGE = """
WITH marked AS (
    SELECT card_ledger.*, CASE WHEN status > 0 AND posted_at > last_total_sync AND posted_at <= last_sync
                               THEN last_sync + INTERVAL 1 SECOND END AS merged_at
    FROM card_ledger LEFT JOIN shops USING (shop_id)
)
SELECT card_number, amount, shop_id, posted_at FROM marked WHERE merged_at IS NULL
UNION ALL
SELECT card_number, sum(amount), shop_id, merged_at FROM marked WHERE merged_at IS NOT NULL GROUP BY ALL"""

LEDGER_DATABASE_EXPORT = """
SELECT card_number, sum(amount) AS amount, shop_id, max(posted_at) AS posted_at FROM card_ledger GROUP BY ALL"""

CARD_PURCHASES = f"WITH {PURCHASES_CTE} SELECT * FROM purchases"

TIER_HISTORY_MERGE = f"""
WITH {CARD_TOTALS_CTE},
changed AS (
    SELECT card_number, card_tiers.card_number IS NOT NULL AS listed
    FROM card_totals LEFT JOIN card_tiers USING (card_number)
    WHERE total > 9999999 AND discount_percent IS DISTINCT FROM 5
)
SELECT card_number, 1 AS version_no, discount_percent, updated_at AS valid_from,
       CASE WHEN listed THEN {AS_OF_SQL} END AS valid_to
FROM card_tiers LEFT JOIN changed USING (card_number)
UNION ALL
SELECT card_number, if(listed, 2, 1), 5, {AS_OF_SQL}, NULL FROM changed"""

SHOP_CARD_PERCENT_UPDATE = """
SELECT shop_id, card_key, card_number, card_percent AS old_percent, discount_percent AS new_percent
FROM cheque_cards JOIN shops USING (shop_id) JOIN card_tiers USING (card_number)
WHERE status > 0 AND source_type = 2 AND discount_percent IS NOT NULL
  AND (card_percent IS NULL OR card_percent <> discount_percent)"""

REGISTRY_APPLY_EDITS = f"""
WITH {CURSOR_TEXTS_CTE},
edits AS (SELECT DISTINCT report_id, shop_id, reported_at, new_status FROM sync_reports WHERE phase = 'edit'),
cursors AS (
    SELECT shop_id, cursor_name, cursor_time FROM edits JOIN cursor_texts USING (report_id) WHERE verdict <> 'invalid'
    QUALIFY row_number() OVER (PARTITION BY shop_id, cursor_name ORDER BY reported_at DESC, report_id DESC) = 1
),
statuses AS (
    SELECT shop_id, count(*) AS edits,
           last(new_status ORDER BY reported_at, report_id) FILTER (new_status IS NOT NULL) AS new_status
    FROM edits GROUP BY ALL
)
SELECT s.shop_id, coalesce(new_status, status) AS status,
       if(l.shop_id IS NULL, last_sync, l.cursor_time) AS last_sync,
       if(t.shop_id IS NULL, last_total_sync, t.cursor_time) AS last_total_sync,
       coalesce(edits, 0) AS edit_count
FROM shops s
LEFT JOIN statuses USING (shop_id)
LEFT JOIN cursors l ON l.shop_id = s.shop_id AND l.cursor_name = 'last_sync'
LEFT JOIN cursors t ON t.shop_id = s.shop_id AND t.cursor_name = 'last_total_sync'"""

SHOP_RESET_RELOAD = f"""
WITH {LINKS_CTE},
edited AS ({REGISTRY_APPLY_EDITS}),
edited_ledger AS (SELECT card_number, amount, shop_id, posted_at FROM card_ledger),
edited_shops AS (
    SELECT e.*, source_type, s.last_total_sync IS NOT NULL AND e.last_total_sync IS NULL AS was_reset,
           was_reset AND e.status > 0 AND source_type IN (1, 2) AS takes_part
    FROM edited e JOIN shops s USING (shop_id)
),
{_build_bootstrap_ctes("reloaded", "edited", "TIMESTAMP '2025-01-08 00:00:00'")},
kept AS (SELECT shop_id, count(*) AS row_count, sum(amount) AS amount FROM card_ledger GROUP BY ALL),
added AS (SELECT shop_id, count(*) AS row_count, sum(amount) AS amount FROM reloaded_rows GROUP BY ALL)
SELECT shop_id, was_reset, status, last_sync, last_total_sync,
       coalesce(kept.row_count, 0) AS kept_rows, kept.amount AS kept_amount,
       coalesce(added.row_count, 0) AS loaded_rows, added.amount AS loaded_amount
FROM reloaded_shops LEFT JOIN kept USING (shop_id) LEFT JOIN added USING (shop_id)"""

REGISTRY_APPLY_OUTCOMES = """
WITH RECURSIVE attempts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY shop_id ORDER BY reported_at, report_id) AS nth,
           if(outcome = 'ok', phase, '') AS done
    FROM (SELECT DISTINCT report_id, shop_id, reported_at, phase, outcome FROM sync_reports)
    WHERE phase IN ('full', 'increment', 'compact') AND outcome IN ('ok', 'empty', 'error', 'unreachable')
),
states AS (
    SELECT shop_id, status, last_sync, last_total_sync, 0::BIGINT AS applied FROM shops
    UNION ALL
    SELECT s.shop_id, list_position(['ok', 'empty', 'error', 'unreachable'], outcome),
           CASE WHEN done IN ('full', 'increment') THEN reported_at
                WHEN done = 'compact' AND last_total_sync IS NOT NULL THEN last_sync + INTERVAL 2 SECOND
                ELSE last_sync END,
           CASE WHEN done = 'full' THEN reported_at
                WHEN done = 'compact' AND last_total_sync IS NOT NULL AND last_sync IS NOT NULL
                THEN last_sync + INTERVAL 2 SECOND
                ELSE last_total_sync END,
           nth
    FROM states s JOIN attempts a ON a.shop_id = s.shop_id AND nth = applied + 1
)
SELECT * FROM states QUALIFY applied = max(applied) OVER (PARTITION BY shop_id)"""


def _build_landing_query(source_type: int, source_query: str) -> str:
    return f"""
SELECT table_name, shop_id,
       CASE WHEN shops.shop_id IS NULL THEN 'unknown_shop'
            WHEN NOT coalesce(status > 0 AND source_type = {source_type}, false) THEN 'not_polled'
            WHEN lacks_key THEN 'no_key' ELSE 'landed' END AS verdict,
       count(*) AS row_count, sum(amount)::DECIMAL(38, 5) AS amount
FROM ({source_query}) AS given (table_name, shop_id, lacks_key, amount) LEFT JOIN shops USING (shop_id) GROUP BY ALL"""


RECEIPT_SOURCE_LANDING = _build_landing_query(
    1,
    """
    SELECT 'receipt_subtotals', shop_id, till_id IS NULL OR receipt_id IS NULL, amount FROM receipt_subtotals
    UNION ALL SELECT 'receipt_headers', shop_id, till_id IS NULL OR receipt_id IS NULL, NULL FROM receipt_headers
    UNION ALL SELECT 'receipt_footers', shop_id, till_id IS NULL OR receipt_id IS NULL, NULL FROM receipt_footers
    UNION ALL SELECT 'receipt_discounts', shop_id, till_id IS NULL OR receipt_id IS NULL, NULL FROM receipt_discounts
    """,
)

CHEQUE_SOURCE_LANDING = _build_landing_query(
    2,
    """
    SELECT 'cheque_lines', shop_id, line_id IS NULL OR cheque_id IS NULL, price::DECIMAL(25, 2) * quantity
    FROM cheque_lines
    UNION ALL SELECT 'cheque_headers', shop_id, cheque_id IS NULL, NULL FROM cheque_headers
    UNION ALL SELECT 'cheque_discounts', shop_id, line_id IS NULL OR card_key IS NULL, NULL FROM cheque_discounts
    UNION ALL SELECT 'cheque_cards', shop_id, card_key IS NULL, NULL FROM cheque_cards
    """,
)
