WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
), purchases AS (
    SELECT account_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM paid
    WHERE account_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY account_id, product_id
)
SELECT a.product_id AS product_a,
       b.product_id AS product_b,
       count(*) AS common_buyers,
       a.buyers AS buyers_a,
       b.buyers AS buyers_b,
       count(*) * (SELECT count(DISTINCT account_id) FROM purchases) / (a.buyers * b.buyers) AS lift
FROM purchases a
JOIN purchases b ON a.account_id = b.account_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
HAVING count(*) >= 2
