WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM activity_log
), judged AS (
    SELECT *,
           CASE WHEN coalesce(event_name, '') = '' THEN 'no_name'
                WHEN occurred_at IS NULL THEN 'no_time'
                WHEN occurred_at > received_at + INTERVAL 5 MINUTE
                  OR occurred_at < received_at - INTERVAL 30 DAY THEN 'bad_clock'
                WHEN payload IS NOT NULL AND json_type(document) IS DISTINCT FROM 'OBJECT'
                    THEN 'bad_payload'
                ELSE 'ok' END AS outcome
    FROM parsed
), versions AS (
    SELECT event_id, CASE WHEN field.type = 'VARCHAR' THEN field.value ->> '$' END AS app_version
    FROM judged, json_each(document) AS field
    WHERE outcome = 'ok' AND field.key = 'app'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY field.id DESC) = 1
)
SELECT event_id,
       outcome,
       account_id,
       CASE WHEN outcome = 'ok' THEN CAST(occurred_at AS DATE) END AS event_day,
       CASE WHEN outcome = 'ok'
            THEN nullif(translate(trim(platform, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz'), '') END AS platform_name,
       app_version
FROM judged LEFT JOIN versions USING (event_id)
