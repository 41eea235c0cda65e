WITH points AS (
    SELECT account_id, NULL::TIMESTAMP AS valid_from, true AS present,
           display_name, home_area, plan_code
    FROM accounts
    UNION ALL
    SELECT account_id, changed_at, change_kind <> 'delete', display_name, home_area, plan_code
    FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY update_id DESC) = 1
), changes AS (
    SELECT * FROM points
    WINDOW w AS (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
    QUALIFY present IS DISTINCT FROM lag(present) OVER w
         OR display_name IS DISTINCT FROM lag(display_name) OVER w
         OR home_area IS DISTINCT FROM lag(home_area) OVER w
         OR plan_code IS DISTINCT FROM lag(plan_code) OVER w
), ended AS (
    SELECT *,
           lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST)
               AS valid_to
    FROM changes
)
SELECT account_id,
       row_number() OVER (PARTITION BY account_id ORDER BY valid_from NULLS FIRST) AS period_number,
       valid_from, valid_to, display_name, home_area, plan_code
FROM ended
WHERE present
