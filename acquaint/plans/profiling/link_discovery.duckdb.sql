WITH cells (name, id) AS (
    SELECT 'activity_log.event_id', event_id FROM activity_log
    UNION ALL
    SELECT 'activity_log.account_id', account_id FROM activity_log
    UNION ALL
    SELECT 'activity_log.product_id', product_id FROM activity_log
    UNION ALL
    SELECT 'activity_log.duration_ms', duration_ms FROM activity_log
    UNION ALL
    SELECT 'payments.payment_id', payment_id FROM payments
    UNION ALL
    SELECT 'payments.revision', revision FROM payments
    UNION ALL
    SELECT 'payments.account_id', account_id FROM payments
    UNION ALL
    SELECT 'payments.product_id', product_id FROM payments
    UNION ALL
    SELECT 'accounts.account_id', account_id FROM accounts
    UNION ALL
    SELECT 'accounts.channel_id', channel_id FROM accounts
    UNION ALL
    SELECT 'accounts.referrer_id', referrer_id FROM accounts
    UNION ALL
    SELECT 'account_updates.update_id', update_id FROM account_updates
    UNION ALL
    SELECT 'account_updates.account_id', account_id FROM account_updates
    UNION ALL
    SELECT 'products.product_id', product_id FROM products
    UNION ALL
    SELECT 'channels.channel_id', channel_id FROM channels
), sizes AS (
    SELECT name, count(DISTINCT id) AS value_count, count(id) AS row_count FROM cells GROUP BY name
), ids AS (
    SELECT DISTINCT * FROM cells JOIN sizes USING (name)
)
SELECT child.name AS child_column,
       parent.name AS parent_column,
       child.value_count AS child_values,
       count(*) AS matched_values,
       count(*) / child.value_count AS coverage
FROM ids child
JOIN ids parent ON child.id = parent.id AND child.name <> parent.name
WHERE parent.value_count = parent.row_count
GROUP BY child.name, parent.name, child.value_count
HAVING coverage >= 0.9
