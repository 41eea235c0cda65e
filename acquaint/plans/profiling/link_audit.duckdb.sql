WITH links (child_column, parent_column) AS (
    VALUES ('accounts.referrer_id', 'accounts.account_id'),
           ('account_updates.account_id', 'accounts.account_id'),
           ('payments.account_id', 'accounts.account_id'),
           ('activity_log.account_id', 'accounts.account_id'),
           ('payments.product_id', 'products.product_id'),
           ('activity_log.product_id', 'products.product_id'),
           ('accounts.channel_id', 'channels.channel_id')
), children (child_column, id) AS (
    SELECT 'accounts.referrer_id', referrer_id FROM accounts
    UNION ALL
    SELECT 'account_updates.account_id', account_id FROM account_updates
    UNION ALL
    SELECT 'payments.account_id', account_id FROM payments
    UNION ALL
    SELECT 'activity_log.account_id', account_id FROM activity_log
    UNION ALL
    SELECT 'payments.product_id', product_id FROM payments
    UNION ALL
    SELECT 'activity_log.product_id', product_id FROM activity_log
    UNION ALL
    SELECT 'accounts.channel_id', channel_id FROM accounts
), parents (parent_column, id) AS (
    SELECT 'accounts.account_id', account_id FROM accounts
    UNION ALL
    SELECT 'products.product_id', product_id FROM products
    UNION ALL
    SELECT 'channels.channel_id', channel_id FROM channels
), fans AS (
    SELECT child_column, children.id, count(*) AS row_count, count(parents.id) > 0 AS matched
    FROM children JOIN links USING (child_column) LEFT JOIN parents USING (parent_column, id)
    GROUP BY ALL
)
SELECT child_column,
       CAST(coalesce(sum(row_count) FILTER (id IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(coalesce(sum(row_count) FILTER (matched), 0) AS BIGINT) AS matched_rows,
       CAST(coalesce(sum(row_count) FILTER (id IS NOT NULL AND NOT matched), 0) AS BIGINT)
           AS orphan_rows,
       count(id) FILTER (NOT matched) AS orphan_values,
       (SELECT count(*) FROM parents WHERE parents.parent_column = links.parent_column)
           - count(id) FILTER (matched) AS unused_parents,
       coalesce(max(row_count) FILTER (matched), 0) AS max_fan_out
FROM links LEFT JOIN fans USING (child_column)
GROUP BY child_column, parent_column
