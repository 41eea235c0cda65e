WITH timed AS (
    SELECT DISTINCT event_id, account_id, occurred_at, event_name, product_id
    FROM activity_log
    WHERE account_id IS NOT NULL AND occurred_at IS NOT NULL
), paused AS (
    SELECT *,
           occurred_at > INTERVAL 30 MINUTE
               + lag(occurred_at) OVER (PARTITION BY account_id ORDER BY occurred_at, event_id)
               AS after_pause
    FROM timed
), numbered AS (
    SELECT *,
           sum(if(after_pause, 1, 0))
               OVER (PARTITION BY account_id ORDER BY occurred_at, event_id) AS visit
    FROM paused
)
SELECT account_id,
       min(occurred_at) AS session_start,
       max(occurred_at) AS session_end,
       first(event_name ORDER BY occurred_at, event_id) AS first_event_name,
       last(event_name ORDER BY occurred_at, event_id) AS last_event_name,
       count(*) AS event_count,
       count(DISTINCT product_id) AS product_count
FROM numbered
GROUP BY account_id, visit
