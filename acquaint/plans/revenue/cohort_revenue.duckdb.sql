WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
), members AS (
    SELECT account_id,
           CAST(date_trunc('month', created_at) AS DATE) AS cohort_month,
           count(*) OVER (PARTITION BY date_trunc('month', created_at)) AS cohort_size
    FROM accounts
    WHERE created_at IS NOT NULL
), aged AS (
    SELECT cohort_month, date_diff('month', cohort_month, created_at) AS age, cohort_size,
           account_id, amount
    FROM members JOIN paid USING (account_id)
    WHERE created_at >= cohort_month
    UNION ALL
    SELECT cohort_month, 0, cohort_size, NULL, 0 FROM members
)
SELECT cohort_month,
       CAST(age AS INTEGER) AS month_number,
       cohort_size,
       count(DISTINCT account_id) AS payer_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS revenue,
       CAST(sum(sum(amount)) OVER (PARTITION BY cohort_month ORDER BY age) AS DOUBLE) / cohort_size
           AS value_per_signup,
       coalesce(cohort_month < (SELECT CAST(min(created_at) AS DATE) FROM payments), false)
           AS is_partly_observed
FROM aged
GROUP BY cohort_month, age, cohort_size
