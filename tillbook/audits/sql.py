"""Plain SQL definitions of the audits."""

from tillbook.operators.sql import AS_OF_SQL, CARD_TOTALS_CTE, LINKS_CTE, PURCHASES_CTE

LATE_ARRIVALS = f"""
WITH {PURCHASES_CTE}
SELECT shop_id, till_id, doc_id, card_number, event_time, arrived_at, credited, last_sync,
       (epoch_us(last_sync) - epoch_us(event_time)) // 1000000 AS behind_seconds
FROM purchases JOIN shops USING (shop_id) WHERE event_time < last_sync AND arrived_at > last_sync"""

CURSOR_EDGE_AUDIT = f"""
WITH {PURCHASES_CTE},
loads AS (SELECT DISTINCT shop_id, posted_at AS event_time, true AS at_load FROM card_ledger)
SELECT shop_id, till_id, doc_id, card_number, event_time, credited,
       CASE WHEN event_time > last_total_sync AND event_time <= last_sync AND (at_load OR event_time = last_sync)
            THEN 'double'
            WHEN event_time > last_total_sync - INTERVAL 2 SECOND AND event_time < last_total_sync THEN 'skipped'
       END AS finding
FROM purchases JOIN shops USING (shop_id) LEFT JOIN loads USING (shop_id, event_time)
WHERE last_sync IS NOT NULL AND finding IS NOT NULL"""

REPEATED_LINK_OVERCOUNT = f"""
WITH {PURCHASES_CTE}
SELECT shop_id, count(*) AS purchases, coalesce(sum(credited), 0) AS credited, coalesce(sum(amount), 0) AS amount,
       coalesce(sum(credited), 0) - coalesce(sum(amount), 0) AS overcount,
       count(*) FILTER (credited <> amount) AS inflated_purchases,
       count(DISTINCT card_number) FILTER (credited <> amount) AS inflated_cards,
       count(DISTINCT (till_id, doc_id)) FILTER (cards > 1) AS shared_sales
FROM (SELECT *, count(*) OVER (PARTITION BY shop_id, till_id, doc_id) AS cards FROM purchases) GROUP BY shop_id"""

TRUNCATION_LOSS = f"""
WITH {LINKS_CTE},
daily AS (
    SELECT shop_id, sum(amount) AS exact, trunc(sum(amount))::DECIMAL(38, 5) AS cut FROM active_links
    WHERE source_type = 2 AND event_time IS NOT NULL AND amount IS NOT NULL
    GROUP BY shop_id, event_time::DATE, card_percent, card_number
)
SELECT shop_id, count(*) AS sum_count, count(*) FILTER (exact <> cut) AS cut_count,
       sum(exact) AS exact_amount, sum(cut) AS cut_amount, sum(exact) - sum(cut) AS loss
FROM daily GROUP BY shop_id"""

SYNC_CORRECTION_IMPACT = f"""
WITH {LINKS_CTE},
windowed AS (
    SELECT active_links.*, last_total_sync IS NULL AS is_full, if(is_full, NULL, last_sync) AS since
    FROM active_links JOIN shops USING (shop_id)
),
customary AS (
    SELECT shop_id, card_number,
           if(source_type = 2 AND NOT is_full, trunc(sum(amount))::DECIMAL(38, 5), sum(amount)) AS customary
    FROM windowed WHERE is_full OR (event_time <= {AS_OF_SQL} AND (since IS NULL OR event_time >= since))
    GROUP BY shop_id, source_type, is_full, card_percent, card_number
),
corrected AS (
    SELECT DISTINCT shop_id, till_id, doc_id, line_id, card_number, amount AS corrected
    FROM windowed WHERE event_time <= {AS_OF_SQL} AND (since IS NULL OR event_time > since)
)
SELECT shop_id, card_number, coalesce(sum(customary), 0) AS customary_amount,
       coalesce(sum(corrected), 0) AS corrected_amount, corrected_amount - customary_amount AS difference
FROM (FROM customary UNION ALL BY NAME FROM corrected) GROUP BY shop_id, card_number HAVING difference <> 0"""

RECEIPT_EXCLUSION_AUDIT = """
WITH linked AS (
    SELECT shop_id, till_id, receipt_id, count(card_number) FILTER (deleted = 0) AS live_cards
    FROM receipt_discounts WHERE till_id IS NOT NULL AND receipt_id IS NOT NULL GROUP BY ALL
)
SELECT shop_id,
       CASE WHEN h.shop_id IS NULL THEN 'no_header' WHEN s.shop_id IS NULL THEN 'no_subtotal'
            WHEN f.shop_id IS NULL THEN 'no_footer' WHEN result IS DISTINCT FROM 0 THEN 'not_completed'
            WHEN receipt_type IS NULL OR receipt_type NOT IN (0, 1, 4, 5, 8, 9, 10) THEN 'other_type'
            WHEN live_cards IS NULL THEN 'no_link' WHEN live_cards = 0 THEN 'no_live_card' ELSE 'counted' END AS reason,
       count(*) AS receipts, sum(amount)::DECIMAL(38, 5) AS amount
FROM receipt_headers h
FULL JOIN receipt_subtotals s USING (shop_id, till_id, receipt_id)
FULL JOIN receipt_footers f USING (shop_id, till_id, receipt_id)
FULL JOIN linked USING (shop_id, till_id, receipt_id)
GROUP BY ALL"""

CHEQUE_INTEGRITY_AUDIT = """
SELECT shop_id, problem, count(*) AS row_count
FROM (
    SELECT shop_id, 'header_without_lines' AS problem FROM cheque_headers
              ANTI JOIN cheque_lines USING (shop_id, cheque_id)
    UNION ALL SELECT shop_id, 'header_undated' FROM cheque_headers WHERE event_time IS NULL
    UNION ALL SELECT shop_id, 'line_without_header' FROM cheque_lines
              ANTI JOIN cheque_headers USING (shop_id, cheque_id)
    UNION ALL SELECT shop_id, 'line_without_amount' FROM cheque_lines WHERE price IS NULL OR quantity IS NULL
    UNION ALL SELECT shop_id, 'link_without_line' FROM cheque_discounts ANTI JOIN cheque_lines USING (shop_id, line_id)
    UNION ALL SELECT shop_id, 'link_without_card' FROM cheque_discounts ANTI JOIN cheque_cards USING (shop_id, card_key)
    UNION ALL SELECT shop_id, 'link_repeated' FROM cheque_discounts
              QUALIFY row_number() OVER (PARTITION BY shop_id, line_id, card_key) > 1
    UNION ALL SELECT shop_id, 'card_without_number' FROM cheque_cards WHERE card_number IS NULL OR card_number = ''
    UNION ALL SELECT shop_id, 'number_repeated' FROM cheque_cards WHERE card_number IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY shop_id, card_number) > 1
)
GROUP BY ALL"""

LEDGER_RECONCILIATION = f"""
WITH {PURCHASES_CTE},
taken AS (FROM shops WHERE status > 0 AND source_type IN (1, 2) AND last_sync IS NOT NULL),
sold AS (
    SELECT shop_id, card_number, coalesce(sum(credited), 0) AS amount
    FROM purchases JOIN taken USING (shop_id) WHERE event_time <= last_sync GROUP BY ALL
),
posted AS (
    SELECT shop_id, card_number, coalesce(sum(amount), 0) AS amount
    FROM card_ledger JOIN taken USING (shop_id) WHERE card_number IS NOT NULL GROUP BY ALL
)
SELECT shop_id, card_number, coalesce(sold.amount, 0) AS source_amount, coalesce(posted.amount, 0) AS ledger_amount,
       ledger_amount - source_amount AS difference,
       CASE WHEN posted.amount IS NULL THEN 'not_in_ledger' WHEN sold.amount IS NULL THEN 'not_in_source'
            ELSE 'differs' END AS finding
FROM sold FULL JOIN posted USING (shop_id, card_number) WHERE difference <> 0"""

LEDGER_BATCH_AUDIT = """
SELECT shop_id, posted_at,
       CASE WHEN shops.shop_id IS NULL THEN 'unregistered'
            WHEN last_sync IS NULL OR last_total_sync IS NULL OR posted_at > last_sync THEN 'unconfirmed'
            WHEN posted_at > last_total_sync THEN 'delta' ELSE 'base' END AS kind,
       count(*) AS row_count, count(DISTINCT card_number) AS card_count,
       count(*) - count(DISTINCT (card_number, amount)) AS surplus_rows,
       count(*) - count(card_number) AS null_cards, count(*) - count(amount) AS null_amounts, sum(amount) AS amount
FROM card_ledger LEFT JOIN shops USING (shop_id) GROUP BY ALL"""

CARD_NUMBER_VARIANTS = f"""
WITH {CARD_TOTALS_CTE},
spelled AS (
    SELECT coalesce(total, 0) AS amount,
           ltrim(translate(trim(card_number, ' ' || chr(9)),
                           'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '0') AS plain_number
    FROM card_totals
)
SELECT plain_number, count(*) AS spellings, sum(amount) AS total, max(amount) AS best_total,
       total > 9999999 AND best_total <= 9999999 AS misses_tier
FROM spelled WHERE plain_number <> '' GROUP BY plain_number HAVING spellings > 1"""

TIER_AUDIT = f"""
WITH {CARD_TOTALS_CTE}
SELECT card_number,
       CASE WHEN total > 9999999 THEN
                CASE WHEN card_tiers.card_number IS NULL THEN 'missing'
                     WHEN coalesce(discount_percent, 0) < 5 THEN 'raise' WHEN discount_percent > 5 THEN 'lower' END
            WHEN discount_percent = 5 THEN 'unearned' END AS finding,
       total, discount_percent
FROM card_totals FULL JOIN card_tiers USING (card_number) WHERE finding IS NOT NULL"""

TILL_CARD_CONCENTRATION = f"""
WITH {PURCHASES_CTE},
tills AS (
    SELECT shop_id, till_id, count(DISTINCT doc_id) AS card_sales, count(DISTINCT card_number) AS card_count
    FROM purchases GROUP BY ALL
),
cards AS (
    SELECT shop_id, till_id, card_number AS top_card, count(*) AS top_sales, sum(credited) AS top_credited
    FROM purchases GROUP BY ALL
)
SELECT *, top_sales / card_sales AS top_share FROM tills JOIN cards USING (shop_id, till_id)
QUALIFY row_number() OVER (PARTITION BY shop_id, till_id ORDER BY top_sales DESC, top_card) = 1"""

CARD_SHOP_HOPS = f"""
WITH {PURCHASES_CTE},
steps AS (
    SELECT *, shop_id <> lag(shop_id) OVER card AND event_time <= lag(event_time) OVER card + INTERVAL 15 MINUTE AS hop
    FROM purchases WHERE event_time IS NOT NULL
    WINDOW card AS (PARTITION BY card_number ORDER BY event_time, shop_id, till_id, doc_id)
)
SELECT card_number, count(*) AS purchases, count(*) FILTER (hop) AS hops, min(event_time) FILTER (hop) AS first_hop_at,
       max(event_time) FILTER (hop) AS last_hop_at, sum(credited) FILTER (hop) AS hop_credited
FROM steps GROUP BY card_number HAVING hops > 0"""
