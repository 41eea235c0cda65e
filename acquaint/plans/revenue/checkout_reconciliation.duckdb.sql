WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
), findings AS (
    SELECT CAST(date_trunc('month', p.created_at) AS DATE) AS month_start,
           CASE WHEN p.account_id IS NULL THEN 'anonymous'
                WHEN e.event_id IS NULL THEN 'no_checkout'
                WHEN e.product_id <> p.product_id THEN 'other_product'
                ELSE 'matched' END AS finding,
           amount
    FROM paid p
    LEFT JOIN activity_log e ON e.account_id = p.account_id AND e.event_name = 'checkout'
        AND e.occurred_at BETWEEN p.created_at - INTERVAL 30 MINUTE AND p.created_at
    QUALIFY row_number() OVER (
        PARTITION BY p.payment_id
        ORDER BY e.product_id IS DISTINCT FROM p.product_id, e.occurred_at DESC, e.event_id DESC
    ) = 1
)
SELECT month_start,
       finding,
       count(*) AS payment_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM findings
GROUP BY ALL
