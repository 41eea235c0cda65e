WITH counts AS (
    SELECT event_name, CAST(received_at AS DATE) AS day, count(DISTINCT event_id) AS n
    FROM activity_log
    GROUP BY ALL
), calendar AS (
    SELECT event_name,
           CAST(unnest((SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM counts))
                AS DATE) AS report_day
    FROM (SELECT DISTINCT event_name FROM counts)
), compared AS (
    SELECT report_day,
           calendar.event_name,
           coalesce(n, 0) AS event_count,
           CAST(median(coalesce(n, 0)) OVER weeks_before AS BIGINT) AS expected_count
    FROM calendar
    LEFT JOIN counts
        ON day = report_day AND counts.event_name IS NOT DISTINCT FROM calendar.event_name
    WINDOW weeks_before AS (
        PARTITION BY calendar.event_name, dayofweek(report_day) ORDER BY report_day
        ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER weeks_before = 3
), scored AS (
    SELECT *,
           (event_count - expected_count) / greatest(
               1, 1.4826 * median(abs(event_count - expected_count)) OVER (PARTITION BY event_name)
           ) AS score
    FROM compared
)
SELECT *, abs(score) > 3.5 AS is_unusual FROM scored
