WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
), dated AS (
    SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month_start FROM paid
), kinds AS (
    SELECT *,
           CASE WHEN account_id IS NULL THEN 'anonymous'
                WHEN month_start = min(month_start) OVER (PARTITION BY account_id) THEN 'new'
                ELSE 'returning' END AS payer_kind
    FROM dated
)
SELECT month_start,
       payer_kind,
       count(*) AS payment_count,
       count(DISTINCT account_id) AS payer_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM kinds
GROUP BY ALL
