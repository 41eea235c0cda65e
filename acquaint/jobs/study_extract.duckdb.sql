WITH RECURSIVE candidates AS (
    SELECT 'accounts' AS table_name, account_id AS row_id, account_id AS deciding_id FROM accounts
    UNION ALL SELECT 'account_updates', update_id, account_id FROM account_updates
    UNION ALL SELECT 'activity_log', event_id, coalesce(account_id, event_id) FROM activity_log
    UNION ALL SELECT 'payments', payment_id, coalesce(account_id, payment_id) FROM payments
), chosen AS (
    SELECT table_name, row_id FROM candidates
    WHERE CAST('0x' || left(sha256('study:' || deciding_id), 8) AS BIGINT) * 100 < 10 * 4294967296
), kept_payments AS (
    SELECT * FROM payments
    WHERE payment_id IN (SELECT row_id FROM chosen WHERE table_name = 'payments')
), named AS (
    SELECT row_id AS account_id FROM chosen WHERE table_name = 'accounts'
    UNION ALL SELECT account_id FROM kept_payments
), needed AS (
    SELECT account_id FROM named
    UNION SELECT referrer_id FROM needed JOIN accounts USING (account_id)
), kept AS (
    SELECT * FROM chosen WHERE table_name IN ('account_updates', 'activity_log')
    UNION ALL SELECT 'payments', payment_id FROM kept_payments
    UNION ALL SELECT 'accounts', account_id FROM accounts SEMI JOIN needed USING (account_id)
    UNION ALL SELECT 'products', product_id FROM products
    UNION ALL SELECT 'channels', channel_id FROM channels
)
SELECT table_name, row_id, count(*) AS row_count FROM kept GROUP BY ALL
