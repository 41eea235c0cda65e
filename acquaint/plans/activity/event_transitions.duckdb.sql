WITH steps AS (
    SELECT lag(event_name) OVER account AS from_event, event_name AS to_event
    FROM (SELECT DISTINCT event_id, account_id, occurred_at, event_name FROM activity_log)
    WHERE account_id IS NOT NULL AND occurred_at IS NOT NULL
    WINDOW account AS (PARTITION BY account_id ORDER BY occurred_at, event_id)
    QUALIFY occurred_at <= lag(occurred_at) OVER account + INTERVAL 30 MINUTE
)
SELECT from_event,
       to_event,
       count(*) AS step_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS share
FROM steps
GROUP BY from_event, to_event
