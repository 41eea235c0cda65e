WITH cells (table_name, column_name, cell) AS (
    SELECT 'activity_log', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM activity_log)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'payments', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'accounts', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM accounts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'account_updates', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM account_updates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'channels', * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM channels)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT table_name,
           column_name,
           cells.column_name IS NOT NULL AS is_row,
           cell,
           CASE WHEN data_type NOT IN ('VARCHAR', 'TIMESTAMP')
                THEN CAST(cell AS DECIMAL(22, 2)) END AS as_number,
           CASE WHEN data_type = 'TIMESTAMP' THEN CAST(cell AS TIMESTAMP) END AS as_time,
           CASE WHEN data_type = 'VARCHAR' THEN cell END AS as_text
    FROM information_schema.columns LEFT JOIN cells USING (table_name, column_name)
    WHERE table_name IN (
        'activity_log', 'payments', 'accounts', 'account_updates', 'products', 'channels'
    )
)
SELECT table_name,
       column_name,
       count(*) FILTER (is_row) AS row_count,
       count(*) FILTER (is_row AND cell IS NULL) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       min(as_number) AS min_number,
       max(as_number) AS max_number,
       min(as_time) AS min_time,
       max(as_time) AS max_time,
       CAST(max(length(as_text)) AS INTEGER) AS max_length
FROM typed
GROUP BY ALL
