WITH updates AS (
    SELECT DISTINCT account_id, changed_at, update_id,
           CASE WHEN change_kind <> 'delete' THEN plan_code END AS to_plan
    FROM account_updates
), moves AS (
    SELECT account_id,
           CAST(date_trunc('month', changed_at) AS DATE) AS month_start,
           lag(to_plan, 1, plan_code)
               OVER (PARTITION BY account_id ORDER BY changed_at, update_id) AS from_plan,
           to_plan
    FROM updates LEFT JOIN accounts USING (account_id)
)
SELECT month_start,
       from_plan,
       to_plan,
       count(*) AS change_count,
       count(DISTINCT account_id) AS account_count
FROM moves
WHERE from_plan IS DISTINCT FROM to_plan
GROUP BY ALL
