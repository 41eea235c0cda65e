WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
), attributed AS (
    SELECT CAST(date_trunc('month', p.created_at) AS DATE) AS month_start,
           CASE WHEN u.update_id IS NULL THEN a.plan_code
                WHEN u.change_kind <> 'delete' THEN u.plan_code END AS plan_code,
           p.amount
    FROM paid p
    LEFT JOIN accounts a ON a.account_id = p.account_id
    LEFT JOIN account_updates u ON u.account_id = p.account_id AND u.changed_at <= p.created_at
    QUALIFY row_number() OVER (
        PARTITION BY p.payment_id ORDER BY u.changed_at DESC, u.update_id DESC
    ) = 1
)
SELECT month_start,
       plan_code,
       count(*) AS payment_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM attributed
GROUP BY ALL
