WITH steps AS (
    SELECT lag(pay_status) OVER payment AS from_status,
           pay_status AS to_status,
           revision - lag(revision, 1, 0) OVER payment > 1 AS skips,
           received_at < lag(received_at) OVER payment AS overtakes,
           amount IS DISTINCT FROM lag(amount) OVER payment AS corrects
    FROM (SELECT DISTINCT * FROM payments)
    WINDOW payment AS (PARTITION BY payment_id ORDER BY revision)
)
SELECT from_status,
       to_status,
       count(*) AS step_count,
       count(*) FILTER (skips) AS with_gap,
       count(*) FILTER (overtakes) AS out_of_order,
       count(*) FILTER (corrects AND from_status IS NOT NULL) AS with_new_amount
FROM steps
GROUP BY from_status, to_status
