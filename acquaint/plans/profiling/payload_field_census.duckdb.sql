WITH objects AS (
    SELECT DISTINCT event_id, received_at, payload
    FROM activity_log
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), fields AS (
    SELECT received_at, field.key AS field_name, field.type
    FROM objects, json_each(payload) AS field
    QUALIFY row_number() OVER (PARTITION BY event_id, field.key ORDER BY field.id DESC) = 1
)
SELECT field_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(type) END AS json_type,
       count(*) AS event_count,
       min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM fields
GROUP BY ALL
