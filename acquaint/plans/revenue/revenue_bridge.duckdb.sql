WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
), paying AS (
    SELECT account_id, date_trunc('month', created_at) AS month, coalesce(sum(amount), 0) AS amount
    FROM paid
    GROUP BY ALL
), compared AS (
    SELECT coalesce(n.month, b.month + INTERVAL 1 MONTH) AS month,
           coalesce(b.amount, 0) AS was,
           coalesce(n.amount, 0) AS now,
           CASE WHEN coalesce(n.account_id, b.account_id) IS NULL THEN 'anonymous'
                WHEN n.month IS NULL THEN 'lost'
                WHEN n.month = min(n.month) OVER (PARTITION BY n.account_id) THEN 'gained'
                WHEN b.month IS NULL THEN 'regained'
                WHEN n.amount > b.amount THEN 'expanded'
                ELSE 'contracted' END AS kind
    FROM paying n
    FULL JOIN paying b
        ON n.account_id IS NOT DISTINCT FROM b.account_id AND n.month = b.month + INTERVAL 1 MONTH
)
SELECT CAST(month AS DATE) AS month_start,
       CAST(sum(was) AS DECIMAL(22, 2)) AS opening,
       CAST(sum(if(kind = 'gained', now - was, 0)) AS DECIMAL(22, 2)) AS gained,
       CAST(sum(if(kind = 'regained', now - was, 0)) AS DECIMAL(22, 2)) AS regained,
       CAST(sum(if(kind = 'expanded', now - was, 0)) AS DECIMAL(22, 2)) AS expanded,
       CAST(sum(if(kind = 'contracted', now - was, 0)) AS DECIMAL(22, 2)) AS contracted,
       CAST(sum(if(kind = 'lost', now - was, 0)) AS DECIMAL(22, 2)) AS lost,
       CAST(sum(if(kind = 'anonymous', now - was, 0)) AS DECIMAL(22, 2)) AS anonymous,
       CAST(sum(now) AS DECIMAL(22, 2)) AS closing
FROM compared
WHERE month <= (SELECT max(month) FROM paying)
GROUP BY month
