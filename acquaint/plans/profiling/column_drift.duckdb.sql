WITH cells (source_column, received_at, cell) AS (
    SELECT 'activity_log.event_name', received_at, event_name::VARCHAR FROM activity_log
    UNION ALL
    SELECT 'activity_log.platform', received_at, platform::VARCHAR FROM activity_log
    UNION ALL
    SELECT 'activity_log.product_id', received_at, product_id::VARCHAR FROM activity_log
    UNION ALL
    SELECT 'payments.pay_method', received_at, pay_method::VARCHAR FROM payments
    UNION ALL
    SELECT 'payments.pay_status', received_at, pay_status::VARCHAR FROM payments
    UNION ALL
    SELECT 'payments.product_id', received_at, product_id::VARCHAR FROM payments
    UNION ALL
    SELECT 'account_updates.plan_code', received_at, plan_code::VARCHAR FROM account_updates
), counts AS (
    SELECT source_column, CAST(date_trunc('month', received_at) AS DATE) AS month_start, cell,
           count(*) AS n
    FROM cells
    GROUP BY ALL
), sized AS (
    SELECT *,
           sum(n) OVER (PARTITION BY source_column, month_start) AS size,
           month_start = min(month_start) OVER (PARTITION BY source_column, cell) AS is_new
    FROM counts
), moved_on AS (
    SELECT * REPLACE (CAST(month_start + INTERVAL 1 MONTH AS DATE) AS month_start) FROM sized
)
SELECT s.source_column,
       s.month_start,
       CAST(s.size AS BIGINT) AS row_count,
       coalesce(sum(s.n) FILTER (s.cell IS NULL), 0) / s.size AS null_share,
       count(*) FILTER (s.is_new) AS new_values,
       (s.size * m.size - sum(least(s.n * m.size, coalesce(v.n, 0) * s.size))) / s.size / m.size
           AS shift
FROM sized s
LEFT JOIN (SELECT DISTINCT source_column, month_start, size FROM moved_on) m
    USING (source_column, month_start)
LEFT JOIN moved_on v ON v.source_column = s.source_column AND v.month_start = s.month_start
    AND v.cell IS NOT DISTINCT FROM s.cell
GROUP BY s.source_column, s.month_start, s.size, m.size
