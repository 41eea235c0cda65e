-- Monthly revenue from new, returning and anonymous payers.

-- A payment is its highest revision; it counts if that one is paid.
CREATE TEMPORARY VIEW paid_payments AS
SELECT max_by(account_id, revision) AS account_id,
       max_by(created_at, revision) AS created_at,
       max_by(amount, revision) AS amount
FROM payments
GROUP BY payment_id
HAVING max_by(pay_status = 'paid', revision);

-- One row per payer and month, so the window sees months and not a busy payer's every payment.
CREATE TEMPORARY VIEW payer_months AS
SELECT *, min(month_start) OVER (PARTITION BY account_id) AS first_month
FROM (
    SELECT account_id,
           trunc(CAST(created_at AS DATE), 'month') AS month_start,
           count(*) AS payment_count,
           sum(amount) AS amount
    FROM paid_payments
    GROUP BY ALL
);

SELECT month_start,
       CASE
           WHEN account_id IS NULL THEN 'anonymous'
           WHEN month_start = first_month THEN 'new'
           ELSE 'returning'
       END AS payer_kind,
       sum(payment_count) AS payment_count,
       count(account_id) AS payer_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS revenue
FROM payer_months
GROUP BY ALL;
