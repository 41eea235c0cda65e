WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
)
SELECT ['both', 'category', 'channel_kind', 'total'][grouping(category, channel_kind) + 1]
           AS breakdown,
       category,
       channel_kind,
       count(*) AS payment_count,
       count(DISTINCT account_id) AS payer_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM paid
LEFT JOIN products USING (product_id)
LEFT JOIN accounts USING (account_id)
LEFT JOIN channels USING (channel_id)
GROUP BY CUBE (category, channel_kind)
HAVING count(*) > 0
