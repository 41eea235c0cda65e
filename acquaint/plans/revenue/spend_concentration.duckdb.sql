WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
), payers AS (
    SELECT account_id, CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS revenue
    FROM paid
    WHERE account_id IS NOT NULL
    GROUP BY account_id
    HAVING revenue > 0
)
SELECT account_id,
       revenue,
       row_number() OVER ranking AS spend_rank,
       CAST(ceil(10 * row_number() OVER ranking / count(*) OVER ()) AS INTEGER) AS spend_decile,
       CAST(sum(revenue) OVER ranking AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE)
           AS cumulative_share
FROM payers
WINDOW ranking AS (ORDER BY revenue DESC, account_id)
