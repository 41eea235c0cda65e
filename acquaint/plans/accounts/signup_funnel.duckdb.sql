WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
), signups AS (
    SELECT account_id, channel_id, created_at AS signup, created_at + INTERVAL 14 DAY AS deadline
    FROM accounts
    WHERE created_at >= TIMESTAMP '2024-01-01'
), viewed AS (
    SELECT *, (
        SELECT min(occurred_at) FROM activity_log e
        WHERE e.account_id = s.account_id AND event_name = 'view'
          AND occurred_at >= signup AND occurred_at < deadline
    ) AS first_view
    FROM signups s
), checked_out AS (
    SELECT *, (
        SELECT min(occurred_at) FROM activity_log e
        WHERE e.account_id = v.account_id AND event_name = 'checkout'
          AND occurred_at >= first_view AND occurred_at < deadline
    ) AS first_checkout
    FROM viewed v
), settled AS (
    SELECT *, (
        SELECT min(created_at) FROM paid p
        WHERE p.account_id = c.account_id AND created_at >= first_checkout AND created_at < deadline
    ) AS first_payment
    FROM checked_out c
)
SELECT channel_id,
       count(*) AS signups,
       count(first_view) AS viewed_accounts,
       count(first_checkout) AS checkout_accounts,
       count(first_payment) AS paid_accounts
FROM settled
GROUP BY channel_id
