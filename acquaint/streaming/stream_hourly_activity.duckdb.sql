SELECT date_trunc('hour', occurred_at) AS hour_start,
       event_name,
       count(DISTINCT event_id) AS event_count,
       count(DISTINCT account_id) AS account_count,
       count(DISTINCT event_id) FILTER (received_at > occurred_at + INTERVAL 1 HOUR) AS late_count
FROM activity_log
WHERE occurred_at IS NOT NULL
GROUP BY ALL
