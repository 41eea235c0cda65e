WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
), events AS (
    SELECT DISTINCT event_id, account_id, CAST(received_at AS DATE) AS day FROM activity_log
), activity AS (
    SELECT account_id, count(*) AS event_count, min(day) AS first_day, max(day) AS last_day
    FROM events GROUP BY ALL
), streaks AS (
    SELECT account_id, count(DISTINCT day) AS days
    FROM (
        SELECT *, day - CAST(dense_rank() OVER (PARTITION BY account_id ORDER BY day) AS INT) AS run
        FROM events
    )
    GROUP BY account_id, run
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY days DESC) = 1
), buying AS (
    SELECT account_id, count(*) AS paid_count, max(created_at) AS last_paid_at, sum(amount) AS total
    FROM paid GROUP BY ALL
), favourites AS (
    SELECT account_id, category
    FROM paid JOIN products USING (product_id)
    WHERE category IS NOT NULL
    GROUP BY account_id, category
    QUALIFY row_number() OVER (
        PARTITION BY account_id ORDER BY coalesce(sum(amount), 0) DESC, category
    ) = 1
), everyone AS (
    SELECT account_id FROM accounts
    UNION SELECT account_id FROM activity
    UNION SELECT account_id FROM buying
)
SELECT e.account_id,
       a.account_id IS NOT NULL AS is_listed,
       channel_name,
       coalesce(event_count, 0) AS event_count,
       first_day,
       last_day,
       CAST(coalesce(days, 0) AS INTEGER) AS longest_streak,
       coalesce(paid_count, 0) AS paid_count,
       last_paid_at,
       CAST(coalesce(total, 0) AS DECIMAL(22, 2)) AS revenue,
       category AS top_category
FROM everyone e
LEFT JOIN activity USING (account_id)
LEFT JOIN streaks USING (account_id)
LEFT JOIN buying USING (account_id)
LEFT JOIN favourites USING (account_id)
LEFT JOIN accounts a ON a.account_id = e.account_id
LEFT JOIN channels USING (channel_id)
WHERE e.account_id IS NOT NULL
