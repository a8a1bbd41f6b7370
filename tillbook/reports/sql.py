"""Reference SQL queries for the reports that have exact, deterministic results."""

from tillbook.operators.sql import (
    AS_OF_SQL,
    CARD_TOTALS_CTE,
    CURSOR_TEXTS_CTE,
    LINKS_CTE,
    PURCHASES_CTE,
)

_FULL_SPEND_CTE = f"""{LINKS_CTE},
full_spend AS (
    SELECT source_type, shop_id, card_number, sum(amount) AS amount FROM active_links
    GROUP BY source_type, shop_id, card_percent, card_number
)"""

_PENDING_SPEND_CTE = f"""
unread_spend AS (
    SELECT source_type, shop_id, card_number,
           if(source_type = 2, trunc(sum(amount))::DECIMAL(38, 5), sum(amount)) AS amount
    FROM active_links JOIN shops USING (shop_id, source_type)
    WHERE last_total_sync IS NOT NULL AND event_time <= {AS_OF_SQL} AND (last_sync IS NULL OR event_time >= last_sync)
    GROUP BY source_type, shop_id, card_percent, card_number
)"""

_CROSSINGS_CTE = """
running AS (
    SELECT card_number, event_time, sum(sum(credited)) OVER (PARTITION BY card_number ORDER BY event_time) AS total
    FROM purchases WHERE event_time IS NOT NULL AND credited IS NOT NULL GROUP BY card_number, event_time
),
crossings AS (SELECT card_number, min(event_time) AS crossed_at FROM running WHERE total > 9999999 GROUP BY ALL)"""

RECEIPT_SPEND_FULL = f"WITH {_FULL_SPEND_CTE} SELECT shop_id, card_number, amount FROM full_spend WHERE source_type = 1"

CHEQUE_SPEND_FULL = f"WITH {_FULL_SPEND_CTE} SELECT shop_id, card_number, amount FROM full_spend WHERE source_type = 2"

RECEIPT_SPEND_INCREMENTAL = f"""
WITH {LINKS_CTE}, {_PENDING_SPEND_CTE} SELECT shop_id, card_number, amount FROM unread_spend WHERE source_type = 1"""

CHEQUE_SPEND_INCREMENTAL = f"""
WITH {LINKS_CTE}, {_PENDING_SPEND_CTE} SELECT shop_id, card_number, amount FROM unread_spend WHERE source_type = 2"""

CHAIN_QUALIFYING_CARDS = f"""
WITH {LINKS_CTE}
SELECT card_number, sum(amount) AS total, 5 AS discount_percent, {AS_OF_SQL} AS updated_at
FROM active_links WHERE card_number IS NOT NULL GROUP BY card_number HAVING total > 9999999"""

PENDING_LOAD_COUNTS = f"""
WITH {_FULL_SPEND_CTE}, {_PENDING_SPEND_CTE},
planned AS (
    SELECT shop_id, if(last_total_sync IS NULL, 'full', 'increment') AS phase
    FROM shops WHERE status > 0 AND source_type IN (1, 2)
),
pending AS (SELECT *, 'full' AS phase FROM full_spend UNION ALL SELECT *, 'increment' FROM unread_spend)
SELECT shop_id, phase, count(source_type) AS row_count, sum(amount) AS amount, row_count = 0 AS cursor_held
FROM planned LEFT JOIN pending USING (shop_id, phase) GROUP BY shop_id, phase"""

REGISTRY_LOAD = """
SELECT shop_id, host, port, db_name, status, last_sync, last_total_sync,
       CASE source_type WHEN 1 THEN 'receipt' WHEN 2 THEN 'cheque' ELSE 'unsupported' END AS route,
       concat_ws(',',
           if(host IS NULL, 'host', NULL), if(port IS NULL, 'port', NULL), if(db_name IS NULL, 'db_name', NULL),
           if(compact_every_days IS NULL, 'compact_every_days', NULL),
           if(sync_every_hours IS NULL, 'sync_every_hours', NULL),
           if(source_type IS NULL, 'source_type', NULL)) AS missing_settings
FROM shops WHERE status > 0"""

SHOPS_DUE = f"""
SELECT shop_id, last_total_sync IS NULL AS needs_bootstrap,
       NOT needs_bootstrap AND sync_every_hours IS NOT NULL
           AND (last_sync IS NULL OR {AS_OF_SQL} - last_sync >= to_hours(sync_every_hours)) AS increment_due,
       last_sync IS NOT NULL
           AND coalesce({AS_OF_SQL} - last_total_sync >= to_days(compact_every_days), false) AS compaction_due,
       (epoch_us({AS_OF_SQL}) - epoch_us(last_sync)) // 1000000 AS lag_seconds
FROM shops WHERE status > 0 AND source_type IN (1, 2)"""

SHOP_STATUS_REPORT = """
SELECT shop_id,
       status || ' [' || CASE status WHEN 0 THEN 'inactive' WHEN 1 THEN 'unlocked' WHEN 2 THEN 'updating'
           WHEN 3 THEN 'error' WHEN 4 THEN 'connection error' ELSE 'unknown' END || ']' AS status_label,
       count(posted_at) AS ledger_rows, count(DISTINCT card_number) AS card_count,
       sum(amount) AS ledger_amount, max(posted_at) AS last_posted_at
FROM shops LEFT JOIN card_ledger USING (shop_id) GROUP BY ALL"""

CURSOR_TEXT_PARSE = f"WITH {CURSOR_TEXTS_CTE} SELECT report_id, cursor_name, verdict, cursor_time FROM cursor_texts"

ARRIVAL_DELAY_PROFILE = """
WITH sales AS (
    SELECT 1 AS source_type, shop_id, event_time, arrived_at FROM receipt_footers
    UNION ALL SELECT 2, shop_id, event_time, arrived_at FROM cheque_headers
),
delays AS (
    SELECT shop_id, sync_every_hours,
           CASE WHEN event_time <= arrived_at THEN (epoch_us(arrived_at) - epoch_us(event_time)) // 1000000 END AS delay
    FROM sales JOIN shops USING (shop_id, source_type)
    WHERE status > 0 AND event_time IS NOT NULL AND arrived_at IS NOT NULL
)
SELECT shop_id, count(*) - count(delay) AS ahead_count, count(delay) AS sale_count,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay NULLS LAST)[(count(delay) * 99 + 99) // 100] AS p99_delay,
       max(delay) AS max_delay, count(*) FILTER (delay > sync_every_hours::BIGINT * 3600) AS over_interval
FROM delays GROUP BY shop_id"""

SHOP_CARD_BALANCES = """
SELECT shop_id, card_number, sum(amount) FILTER (NOT is_delta) AS base_amount,
       sum(amount) FILTER (is_delta) AS delta_amount, count(*) FILTER (is_delta) AS delta_rows, sum(amount) AS total
FROM (
    SELECT *, coalesce(posted_at > last_total_sync, false) AS is_delta FROM card_ledger LEFT JOIN shops USING (shop_id)
)
GROUP BY ALL"""

CARD_LIFETIME_TOTALS = """
SELECT card_number, sum(amount) AS total, count(DISTINCT shop_id) AS shop_count, max(posted_at) AS last_posted_at
FROM card_ledger GROUP BY ALL"""

CARD_STATEMENTS = """
WITH loads AS (
    SELECT card_number, posted_at, shop_id, coalesce(sum(amount), 0) AS amount
    FROM card_ledger WHERE card_number IS NOT NULL GROUP BY ALL
)
SELECT card_number, posted_at, shop_id, row_number() OVER card AS line_no, amount, sum(amount) OVER card AS balance,
       greatest(9999999 - balance, 0) AS remaining, balance > 9999999 AS qualifies
FROM loads WINDOW card AS (PARTITION BY card_number ORDER BY posted_at, shop_id)"""

TOP_CARDS_PER_SHOP = f"""
WITH {CARD_TOTALS_CTE}
SELECT shop_id, (row_number() OVER (PARTITION BY shop_id ORDER BY amount DESC, card_number))::INTEGER AS place,
       card_number, amount, total AS chain_total
FROM (SELECT shop_id, card_number, sum(amount) AS amount FROM card_ledger WHERE amount IS NOT NULL GROUP BY ALL)
JOIN card_totals USING (card_number) QUALIFY place <= 10"""

TIER_THRESHOLD_SCENARIOS = f"""
WITH {CARD_TOTALS_CTE}
SELECT threshold::BIGINT AS threshold, count(total) AS card_count, coalesce(sum(total), 0) AS spend,
       count(total) FILTER (coalesce(discount_percent, 0) < 5) AS raised,
       count(total) FILTER (discount_percent > 5) AS lowered
FROM (VALUES (2499999), (4999999), (9999999), (19999999), (49999999)) AS scenarios (threshold)
LEFT JOIN (card_totals LEFT JOIN card_tiers USING (card_number)) ON total > threshold GROUP BY ALL"""

NEAR_THRESHOLD_CARDS = f"""
WITH {CARD_TOTALS_CTE}
SELECT card_number, total, 9999999 - total AS remaining, discount_percent,
       first(shop_id ORDER BY amount DESC, shop_id) AS main_shop_id
FROM (SELECT shop_id, card_number, sum(amount) AS amount FROM card_ledger WHERE amount IS NOT NULL GROUP BY ALL)
JOIN card_totals USING (card_number) LEFT JOIN card_tiers USING (card_number)
WHERE total BETWEEN 8000000 AND 9999999 AND coalesce(discount_percent, 0) < 5 GROUP BY ALL"""

THRESHOLD_CROSSINGS = f"""
WITH {PURCHASES_CTE}, {_CROSSINGS_CTE}
SELECT card_number, crossed_at, max(total) FILTER (event_time = crossed_at) AS total_at_crossing,
       min(event_time) FILTER (event_time > crossed_at AND total <= 9999999) AS fell_at,
       max(total) AS peak_total, last(total ORDER BY event_time) AS final_total
FROM running JOIN crossings USING (card_number) GROUP BY ALL"""

MONTHLY_DISCOUNT_COST = f"""
WITH {PURCHASES_CTE}, {_CROSSINGS_CTE}
SELECT shop_id, date_trunc('month', event_time)::DATE AS sale_month, sum(amount) AS spend,
       coalesce(sum(amount) FILTER (event_time > crossed_at), 0) AS discounted_spend,
       count(DISTINCT card_number) FILTER (event_time > crossed_at) AS discounted_cards,
       round(discounted_spend * 0.05, 2)::DECIMAL(38, 5) AS discount_cost
FROM purchases LEFT JOIN crossings USING (card_number)
WHERE event_time IS NOT NULL AND amount IS NOT NULL GROUP BY shop_id, sale_month"""

SPEND_BY_TIME_OF_DAY = f"""
WITH {PURCHASES_CTE},
ranged AS (
    SELECT *, 'day' AS range_name FROM purchases WHERE event_time::TIME BETWEEN '09:00:00' AND '17:00:00'
    UNION ALL SELECT *, 'night' FROM purchases WHERE event_time::TIME >= '22:00:00' OR event_time::TIME <= '06:00:00'
    UNION ALL SELECT *, 'all' FROM purchases WHERE event_time IS NOT NULL
)
SELECT shop_id, range_name, count(*) AS purchases, sum(amount) AS amount FROM ranged GROUP BY ALL"""

SPEND_ROLLUP = f"""
WITH {PURCHASES_CTE}
SELECT ['shop_month', 'shop', 'month', 'chain'][grouping(shop_id, sale_month) + 1] AS grain, shop_id, sale_month,
       count(*) AS purchases, count(DISTINCT card_number) AS card_count,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS gross, coalesce(sum(amount) FILTER (amount < 0), 0) AS refunds,
       coalesce(sum(amount), 0) AS net
FROM (SELECT *, date_trunc('month', event_time)::DATE AS sale_month FROM purchases WHERE event_time IS NOT NULL)
GROUP BY CUBE (shop_id, sale_month) HAVING count(*) > 0"""

COHORT_RETENTION = f"""
WITH {PURCHASES_CTE},
placed AS (
    SELECT *, date_trunc('month', min(event_time) OVER (PARTITION BY card_number))::DATE AS cohort_month
    FROM purchases WHERE event_time IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT card_number) AS cohort_cards FROM placed GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, event_time)::INTEGER AS months_since, cohort_cards,
       count(DISTINCT card_number) AS active_cards, active_cards / cohort_cards AS active_share,
       coalesce(sum(amount), 0) AS spend
FROM placed JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_cards"""

CARD_PROFILES = f"""
WITH {PURCHASES_CTE}
SELECT card_number, count(*) AS purchases, count(DISTINCT shop_id) AS shop_count, coalesce(sum(amount), 0) AS spend,
       min(event_time) AS first_at, max(event_time) AS last_at,
       ({AS_OF_SQL}::DATE - max(event_time)::DATE)::INTEGER AS idle_days,
       first(shop_id ORDER BY visits DESC, shop_id) AS home_shop_id, discount_percent
FROM (SELECT *, count(*) OVER (PARTITION BY card_number, shop_id) AS visits FROM purchases WHERE event_time < {AS_OF_SQL})
LEFT JOIN card_tiers USING (card_number) GROUP BY card_number, discount_percent"""

SHOP_CARD_OVERLAP = """
WITH held AS (
    SELECT shop_id, card_number, count(*) OVER (PARTITION BY shop_id) AS cards
    FROM (SELECT DISTINCT shop_id, card_number FROM card_ledger WHERE card_number IS NOT NULL)
)
SELECT a.shop_id AS shop_a, b.shop_id AS shop_b, count(*) AS shared_cards, a.cards AS cards_a, b.cards AS cards_b,
       count(*) / (a.cards + b.cards - count(*)) AS overlap_share
FROM held a JOIN held b ON a.card_number = b.card_number AND a.shop_id < b.shop_id
GROUP BY a.shop_id, b.shop_id, a.cards, b.cards"""

CARD_HOUSEHOLDS = f"""
WITH RECURSIVE {PURCHASES_CTE}, {CARD_TOTALS_CTE},
partners AS (
    SELECT DISTINCT a.card_number AS card, b.card_number AS partner
    FROM purchases a JOIN purchases b USING (shop_id, till_id, doc_id) WHERE a.card_number <> b.card_number
),
house_cards AS (SELECT card FROM partners GROUP BY card HAVING count(*) > 20),
ties AS MATERIALIZED (FROM partners WHERE card NOT IN (FROM house_cards) AND partner NOT IN (FROM house_cards)),
reached AS (
    SELECT card, card AS member FROM ties
    UNION
    SELECT reached.card, partner FROM reached JOIN ties ON ties.card = member
)
SELECT card AS card_number, min(member) AS household, count(*) AS household_size,
       coalesce(sum(total), 0) AS household_total, household_total > 9999999 AS qualifies
FROM reached LEFT JOIN card_totals ON card_totals.card_number = member GROUP BY card"""
