WITH current_states AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
)
SELECT CAST(created_at AS DATE) AS created_day,
       pay_status,
       count(*) AS payment_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS total_amount
FROM current_states
GROUP BY ALL
