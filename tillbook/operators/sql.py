"""Shared CTEs for the reference SQL that tests compare query results against.

The reference SQL uses the DuckDB dialect, reads the input tables by name, and is written for clarity
rather than performance. It specifies each query's expected output; no job runs it.
"""

RECEIPT_LINKS_CTE = """
receipt_links AS (
    SELECT shop_id, till_id, receipt_id, card_number, event_time, arrived_at,
           CASE WHEN receipt_type IN (1, 4, 9, 10) THEN -amount ELSE amount END AS amount
    FROM receipt_discounts
    JOIN receipt_headers USING (shop_id, till_id, receipt_id)
    JOIN receipt_subtotals USING (shop_id, till_id, receipt_id)
    JOIN receipt_footers USING (shop_id, till_id, receipt_id)
    WHERE result = 0 AND receipt_type IN (0, 1, 4, 5, 8, 9, 10) AND deleted = 0 AND card_number IS NOT NULL
)"""

CHEQUE_LINKS_CTE = """
cheque_links AS (
    SELECT shop_id, cheque_id, line_id, card_number, card_percent, event_time, arrived_at,
           price::DECIMAL(25, 2) * quantity AS amount
    FROM cheque_discounts
    JOIN cheque_lines USING (shop_id, line_id)
    JOIN cheque_headers USING (shop_id, cheque_id)
    JOIN cheque_cards USING (shop_id, card_key)
)"""

LINKS_CTE = f"""{RECEIPT_LINKS_CTE}, {CHEQUE_LINKS_CTE},
links AS (
    SELECT 1 AS source_type, shop_id, till_id, receipt_id AS doc_id, 0 AS line_id, card_number,
           NULL AS card_percent, event_time, arrived_at, amount::DECIMAL(38, 5) AS amount
    FROM receipt_links
    UNION ALL
    SELECT 2, shop_id, 0, cheque_id, line_id, card_number, card_percent, event_time, arrived_at, amount
    FROM cheque_links
),
active_links AS (
    SELECT links.* FROM links JOIN shops USING (shop_id, source_type) WHERE status > 0
)"""

PURCHASES_CTE = f"""{LINKS_CTE},
purchases AS (
    SELECT shop_id, till_id, doc_id, card_number, event_time, arrived_at,
           sum(amount) AS credited, sum(amount) FILTER (nth = 1) AS amount
    FROM (
        SELECT *, row_number() OVER (PARTITION BY shop_id, till_id, doc_id, line_id, card_number) AS nth
        FROM active_links WHERE card_number IS NOT NULL
    )
    GROUP BY ALL
)"""

CARD_TOTALS_CTE = """
card_totals AS (
    SELECT card_number, sum(amount) AS total FROM card_ledger WHERE card_number IS NOT NULL GROUP BY ALL
)"""

CURSOR_TEXTS_CTE = """
cursor_texts AS (
    SELECT DISTINCT report_id, cursor_name, trim(text, ' ') AS bare,
           regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}[, ][0-9]{2}:[0-9]{2}:[0-9]{2}') AS well_formed,
           CASE WHEN well_formed AND bare[1:4] >= '0002' AND bare[12:13] <= '23' AND bare[18:19] <= '59'
                THEN try_strptime(replace(bare, ',', ' '), '%Y-%m-%d %H:%M:%S') END AS cursor_time,
           CASE WHEN well_formed AND (bare[1:10] = '0000-00-00' OR bare[1:4] = '0001') THEN 'never'
                WHEN cursor_time IS NOT NULL THEN 'valid' ELSE 'invalid' END AS verdict
    FROM (
        SELECT report_id, 'last_sync' AS cursor_name, new_last_sync AS text FROM sync_reports
        UNION ALL
        SELECT report_id, 'last_total_sync', new_last_total_sync FROM sync_reports
    )
    WHERE text IS NOT NULL
)"""

AS_OF_SQL = "TIMESTAMP '2025-01-01 00:00:00'"
