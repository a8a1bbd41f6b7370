"""Reference SQL queries for the expected output of each streaming job once all input has been processed."""

from tillbook.operators.sql import LINKS_CTE, PURCHASES_CTE, RECEIPT_LINKS_CTE

STREAM_RECEIPT_INGEST = f"""
WITH {LINKS_CTE} SELECT shop_id, card_number, sum(amount) AS amount FROM active_links WHERE source_type = 1 GROUP BY ALL"""

STREAM_CHEQUE_INGEST = f"""
WITH {LINKS_CTE} SELECT shop_id, card_number, sum(amount) AS amount FROM active_links WHERE source_type = 2 GROUP BY ALL"""

STREAM_TIER_PROMOTION = """
WITH running AS (
    SELECT card_number, posted_at, amount, sum(amount) OVER (PARTITION BY card_number ORDER BY posted_at) AS so_far
    FROM card_ledger WHERE card_number IS NOT NULL AND amount IS NOT NULL
),
cards AS (
    SELECT card_number, sum(amount) AS total, max(posted_at) FILTER (so_far > 9999999) AS qualified_at
    FROM running GROUP BY ALL
)
SELECT card_number, if(qualified_at IS NULL, discount_percent, 5) AS discount_percent,
       coalesce(qualified_at, updated_at) AS updated_at, total
FROM card_tiers FULL JOIN cards USING (card_number)
WHERE card_tiers.card_number IS NOT NULL OR qualified_at IS NOT NULL"""

STREAM_RECEIPT_ASSEMBLY = f"""
WITH {RECEIPT_LINKS_CTE} SELECT shop_id, till_id, receipt_id, card_number, event_time, amount FROM receipt_links"""

STREAM_LATE_ROUTING = """
WITH sales AS (
    SELECT 1 AS source_type, shop_id, event_time, arrived_at FROM receipt_footers
    UNION ALL SELECT 2, shop_id, event_time, arrived_at FROM cheque_headers
)
SELECT source_type, shop_id,
       CASE WHEN coalesce(status, 0) <= 0 THEN 'not_polled' WHEN event_time IS NULL THEN 'undated'
            WHEN last_sync IS NULL OR event_time >= last_sync THEN 'pending'
            WHEN arrived_at > last_sync THEN 'late' ELSE 'covered' END AS route,
       count(*) AS sale_count, min(event_time) AS first_at, max(event_time) AS last_at
FROM sales LEFT JOIN shops USING (shop_id, source_type) GROUP BY ALL"""

STREAM_HOURLY_TURNOVER = f"""
WITH {PURCHASES_CTE}
SELECT shop_id, date_trunc('hour', event_time) AS hour_start, count(*) AS purchases, sum(amount) AS amount
FROM purchases WHERE event_time IS NOT NULL GROUP BY ALL"""

STREAM_CARD_BURSTS = f"""
WITH {PURCHASES_CTE},
paused AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY shop_id, card_number ORDER BY event_time) AS pause
    FROM purchases WHERE event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY shop_id, card_number ORDER BY event_time) AS burst
    FROM paused
)
SELECT shop_id, card_number, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS purchases, sum(credited) AS credited
FROM numbered GROUP BY shop_id, card_number, burst HAVING count(*) >= 3"""

STREAM_SHOP_OUTAGES = """
WITH attempts AS (
    SELECT DISTINCT report_id, shop_id, reported_at, outcome, outcome IN ('error', 'unreachable') AS failed
    FROM sync_reports WHERE outcome IN ('ok', 'empty', 'error', 'unreachable')
),
numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER shop AS run, lead(reported_at) OVER shop AS next_at,
           row_number() OVER shop AS nth
    FROM attempts WINDOW shop AS (PARTITION BY shop_id ORDER BY reported_at, report_id)
)
SELECT shop_id, first(report_id ORDER BY nth) AS first_report_id, min(reported_at) AS started_at, count(*) AS failures,
       count(*) FILTER (outcome = 'unreachable') AS unreachable_count, last(next_at ORDER BY nth) AS recovered_at
FROM numbered WHERE failed GROUP BY shop_id, run"""
