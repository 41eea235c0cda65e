WITH deciding AS (
    SELECT * FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT account_id,
       created_at,
       channel_id,
       if(update_id IS NULL, a.display_name, u.display_name) AS display_name,
       if(update_id IS NULL, a.home_area, u.home_area) AS home_area,
       if(update_id IS NULL, a.plan_code, u.plan_code) AS plan_code,
       update_id AS last_update_id
FROM accounts a FULL JOIN deciding u USING (account_id)
WHERE change_kind IS DISTINCT FROM 'delete'
