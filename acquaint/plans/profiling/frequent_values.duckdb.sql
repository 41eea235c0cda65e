WITH cells (source_column, value_text) AS (
    SELECT 'accounts.display_name', CAST(display_name AS VARCHAR) FROM accounts
    UNION ALL
    SELECT 'accounts.home_area', CAST(home_area AS VARCHAR) FROM accounts
    UNION ALL
    SELECT 'payments.pay_method', CAST(pay_method AS VARCHAR) FROM payments
    UNION ALL
    SELECT 'payments.product_id', CAST(product_id AS VARCHAR) FROM payments
    UNION ALL
    SELECT 'activity_log.account_id', CAST(account_id AS VARCHAR) FROM activity_log
    UNION ALL
    SELECT 'activity_log.event_name', CAST(event_name AS VARCHAR) FROM activity_log
    UNION ALL
    SELECT 'activity_log.platform', CAST(platform AS VARCHAR) FROM activity_log
), counted AS (
    SELECT source_column,
           value_text,
           count(*) AS row_count,
           count(*) / sum(count(*)) OVER (PARTITION BY source_column) AS row_share
    FROM cells
    GROUP BY source_column, value_text
)
SELECT source_column,
       CAST(row_number() OVER (PARTITION BY source_column ORDER BY row_count DESC, value_text)
            AS INTEGER) AS value_rank,
       value_text,
       row_count,
       row_share
FROM counted
WHERE value_text IS NOT NULL
QUALIFY value_rank <= 10
