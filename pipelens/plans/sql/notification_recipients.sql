-- Alert recipients of each latest usable config.
WITH latest AS (
    SELECT * FROM detail_responses
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, request_id DESC) = 1
),
u AS (
    SELECT pipeline_name, fetched_at, body FROM latest
    WHERE status_code < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
a AS (
    SELECT pipeline_name, 'email' AS kind, lower(trim(CASE WHEN json_type(body, '$.pipelineNotificationInfo.email') = 'VARCHAR' THEN json_extract_string(body, '$.pipelineNotificationInfo.email') END)) AS recipient, list_sort(list_distinct(coalesce(list_filter(list_transform(range(CAST(coalesce(CASE WHEN json_type(body, '$.pipelineNotificationInfo.notificationTypes') = 'ARRAY' THEN json_array_length(body, '$.pipelineNotificationInfo.notificationTypes') END, 0) AS BIGINT)), lambda i: CASE WHEN json_type(body, '$.pipelineNotificationInfo.notificationTypes[' || i || ']') = 'VARCHAR' THEN json_extract_string(body, '$.pipelineNotificationInfo.notificationTypes[' || i || ']') END), lambda x: x IS NOT NULL), []))) AS notification_types FROM u
    UNION ALL
    SELECT pipeline_name, 'error', lower(trim(CASE WHEN json_type(body, '$.pipelineNotificationInfo.errorEmail') = 'VARCHAR' THEN json_extract_string(body, '$.pipelineNotificationInfo.errorEmail') END)), list_sort(list_distinct(coalesce(list_filter(list_transform(range(CAST(coalesce(CASE WHEN json_type(body, '$.pipelineNotificationInfo.notificationTypes') = 'ARRAY' THEN json_array_length(body, '$.pipelineNotificationInfo.notificationTypes') END, 0) AS BIGINT)), lambda i: CASE WHEN json_type(body, '$.pipelineNotificationInfo.notificationTypes[' || i || ']') = 'VARCHAR' THEN json_extract_string(body, '$.pipelineNotificationInfo.notificationTypes[' || i || ']') END), lambda x: x IS NOT NULL), []))) FROM u
)
SELECT DISTINCT pipeline_name, kind, recipient, notification_types FROM a WHERE recipient IS NOT NULL AND recipient <> ''
