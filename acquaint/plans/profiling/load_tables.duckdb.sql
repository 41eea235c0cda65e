WITH sizes (table_name, row_count) AS (
    SELECT 'activity_log', count(*) FROM activity_log
    UNION ALL
    SELECT 'payments', count(*) FROM payments
    UNION ALL
    SELECT 'accounts', count(*) FROM accounts
    UNION ALL
    SELECT 'account_updates', count(*) FROM account_updates
    UNION ALL
    SELECT 'products', count(*) FROM products
    UNION ALL
    SELECT 'channels', count(*) FROM channels
)
SELECT table_name,
       column_name,
       CAST(ordinal_position AS INTEGER) AS column_position,
       CASE data_type
           WHEN 'INTEGER' THEN 'int'
           WHEN 'VARCHAR' THEN 'string'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
           ELSE lower(data_type)
       END AS column_type,
       row_count
FROM sizes JOIN information_schema.columns USING (table_name)
