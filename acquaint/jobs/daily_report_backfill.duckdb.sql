WITH paid AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY revision DESC) = 1
        AND pay_status = 'paid'
), activity AS (
    SELECT CAST(received_at AS DATE) AS report_day,
           count(DISTINCT event_id) AS event_count,
           count(DISTINCT account_id) AS active_accounts
    FROM activity_log
    GROUP BY ALL
), days AS (
    SELECT CAST(unnest(generate_series(min(report_day), max(report_day), INTERVAL 1 DAY)) AS DATE)
        AS report_day
    FROM activity
)
SELECT report_day,
       coalesce(event_count, 0) AS event_count,
       coalesce(active_accounts, 0) AS active_accounts,
       (SELECT count(*) FROM accounts WHERE CAST(created_at AS DATE) = report_day) AS signups,
       (SELECT count(*) FROM accounts WHERE CAST(created_at AS DATE) <= report_day)
           AS total_accounts,
       (SELECT count(DISTINCT account_id) FROM paid WHERE CAST(created_at AS DATE) = report_day)
           AS payer_count,
       (SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) FROM paid
        WHERE CAST(created_at AS DATE) = report_day) AS revenue
FROM days LEFT JOIN activity USING (report_day)
