WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
)
SELECT payment_id,
       CAST(date_trunc('month', created_at) AS DATE) AS month_start,
       created_at,
       account_id,
       product_name,
       amount,
       remark
FROM paid LEFT JOIN products USING (product_id)
