WITH candidates (candidate) AS (
    VALUES ('accounts(display_name)'),
           ('account_updates(update_id)'),
           ('account_updates(account_id,changed_at)'),
           ('payments(payment_id)'),
           ('payments(payment_id,revision)'),
           ('activity_log(event_id)'),
           ('activity_log(account_id,occurred_at)')
), key_values (candidate, row_count, variants, complete) AS (
    SELECT 'accounts(display_name)', count(*), count(DISTINCT t),
           display_name IS NOT NULL
    FROM accounts t GROUP BY display_name
    UNION ALL
    SELECT 'account_updates(update_id)', count(*), count(DISTINCT t),
           update_id IS NOT NULL
    FROM account_updates t GROUP BY update_id
    UNION ALL
    SELECT 'account_updates(account_id,changed_at)', count(*), count(DISTINCT t),
           account_id IS NOT NULL AND changed_at IS NOT NULL
    FROM account_updates t GROUP BY account_id, changed_at
    UNION ALL
    SELECT 'payments(payment_id)', count(*), count(DISTINCT t),
           payment_id IS NOT NULL
    FROM payments t GROUP BY payment_id
    UNION ALL
    SELECT 'payments(payment_id,revision)', count(*), count(DISTINCT t),
           payment_id IS NOT NULL AND revision IS NOT NULL
    FROM payments t GROUP BY payment_id, revision
    UNION ALL
    SELECT 'activity_log(event_id)', count(*), count(DISTINCT t),
           event_id IS NOT NULL
    FROM activity_log t GROUP BY event_id
    UNION ALL
    SELECT 'activity_log(account_id,occurred_at)', count(*), count(DISTINCT t),
           account_id IS NOT NULL AND occurred_at IS NOT NULL
    FROM activity_log t GROUP BY account_id, occurred_at
)
SELECT candidate,
       CAST(coalesce(sum(row_count) FILTER (NOT complete), 0) AS BIGINT) AS null_key_rows,
       count(*) FILTER (complete) AS key_count,
       count(*) FILTER (complete AND row_count > 1) AS repeated_keys,
       count(*) FILTER (complete AND variants > 1) AS conflicting_keys,
       coalesce(max(row_count) FILTER (complete), 0) AS max_rows_per_key
FROM candidates LEFT JOIN key_values USING (candidate)
GROUP BY candidate
