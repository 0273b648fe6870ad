SELECT *, value >= 5000 AS is_large, ts::DATE AS event_day,
       CASE WHEN NOT json_valid(props) THEN NULL
            WHEN json_type(props, '$.k') NOT IN ('OBJECT', 'ARRAY') THEN props ->> '$.k' END AS k,
       event_type || ':' || k AS tag
FROM (SELECT * REPLACE (value * 100 AS value, upper(trim(event_type, ' ')) AS event_type) FROM events)
