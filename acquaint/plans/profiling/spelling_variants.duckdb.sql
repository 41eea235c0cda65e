WITH cells (source_column, spelling) AS (
    SELECT 'activity_log.platform', platform FROM activity_log
    UNION ALL
    SELECT 'payments.pay_method', pay_method FROM payments
    UNION ALL
    SELECT 'accounts.home_area', home_area FROM accounts
    UNION ALL
    SELECT 'account_updates.home_area', home_area FROM account_updates
), counted AS (
    SELECT source_column,
           spelling,
           translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS code,
           count(*) AS row_count
    FROM cells
    WHERE spelling IS NOT NULL
    GROUP BY ALL
)
SELECT source_column,
       spelling,
       first_value(spelling)
           OVER (PARTITION BY source_column, code ORDER BY row_count DESC, spelling)
           AS usual_spelling,
       row_count,
       row_count / sum(row_count) OVER (PARTITION BY source_column, code) AS code_share
FROM counted
QUALIFY spelling <> usual_spelling
