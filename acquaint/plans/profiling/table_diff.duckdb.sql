WITH deciding AS (
    SELECT * FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
), cells AS (
    SELECT u.account_id,
           a.account_id IS NOT NULL AS in_old,
           change_kind <> 'delete' AS in_new,
           unnest(['display_name', 'home_area', 'plan_code']) AS column_name,
           unnest([a.display_name, a.home_area, a.plan_code]) AS old_value,
           unnest([u.display_name, u.home_area, u.plan_code]) AS set_value
    FROM deciding u LEFT JOIN accounts a ON a.account_id = u.account_id
)
SELECT account_id,
       column_name,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END
           AS difference,
       old_value,
       CASE WHEN in_new THEN set_value END AS new_value
FROM cells
WHERE in_old <> in_new OR in_old AND old_value IS DISTINCT FROM set_value
