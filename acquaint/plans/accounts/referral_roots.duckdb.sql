WITH RECURSIVE trees AS (
    SELECT account_id, account_id AS root_id, 0 AS chain_depth
    FROM accounts
    WHERE referrer_id IS NULL OR referrer_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT a.account_id, t.root_id, t.chain_depth + 1
    FROM trees t JOIN accounts a ON a.referrer_id = t.account_id
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY root_id) AS tree_size FROM trees
)
SELECT account_id, root_id, chain_depth, tree_size
FROM accounts LEFT JOIN sized USING (account_id)
