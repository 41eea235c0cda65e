WITH members AS (
    SELECT account_id, CAST(date_trunc('week', created_at) AS DATE) AS cohort_week
    FROM accounts
    WHERE created_at IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week
), activity AS (
    SELECT cohort_week, (CAST(occurred_at AS DATE) - cohort_week) // 7 AS week_number, account_id
    FROM members JOIN activity_log USING (account_id)
    WHERE occurred_at >= cohort_week
    UNION ALL
    SELECT cohort_week, 0, NULL FROM cohorts
)
SELECT cohort_week,
       CAST(week_number AS INTEGER) AS week_number,
       cohort_size,
       count(DISTINCT account_id) AS active_accounts,
       count(DISTINCT account_id) / cohort_size AS retention
FROM activity JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_number, cohort_size
