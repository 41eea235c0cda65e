WITH cells (table_key, key_value, column_name, cell) AS (
    SELECT 'payments(payment_id)', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM payments)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (payment_id))))
    UNION ALL
    SELECT 'account_updates(account_id)', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM account_updates)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (account_id))))
), key_values AS (
    SELECT table_key, column_name, count(*) > 1 AS repeats, count(DISTINCT [cell]) > 1 AS changes
    FROM cells
    GROUP BY table_key, column_name, key_value
), other_columns AS (
    SELECT table_name || '(' || key_column || ')' AS table_key, column_name
    FROM (VALUES ('payments', 'payment_id'), ('account_updates', 'account_id'))
        AS chosen (table_name, key_column)
    JOIN information_schema.columns USING (table_name)
    WHERE column_name <> key_column
)
SELECT table_key,
       column_name,
       count(*) FILTER (repeats) AS repeated_keys,
       count(*) FILTER (changes) AS changing_keys,
       changing_keys / nullif(repeated_keys, 0) AS change_share
FROM other_columns LEFT JOIN key_values USING (table_key, column_name)
GROUP BY table_key, column_name
