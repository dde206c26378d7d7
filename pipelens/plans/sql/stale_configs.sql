-- Jobs archived yet live, suspended, or not updated for 180 days before the last fetch.
WITH latest AS (
    SELECT * FROM detail_responses
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, request_id DESC) = 1
),
u AS (
    SELECT pipeline_name, fetched_at, body FROM latest
    WHERE status_code < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
t AS (
    SELECT pipeline_name, TRY_CAST(CASE WHEN json_type(body, '$.lastUpdatedDatetime') = 'VARCHAR' THEN json_extract_string(body, '$.lastUpdatedDatetime') END AS TIMESTAMPTZ) AS updated_at,
           CASE WHEN CASE WHEN json_type(body, '$.archived') = 'BOOLEAN' THEN CAST(json_extract(body, '$.archived') AS BOOLEAN) END AND CASE WHEN json_type(body, '$.live') = 'BOOLEAN' THEN CAST(json_extract(body, '$.live') AS BOOLEAN) END THEN 'archived_live'
                WHEN coalesce(CASE WHEN json_type(body, '$.scheduleSuspended') = 'BOOLEAN' THEN CAST(json_extract(body, '$.scheduleSuspended') AS BOOLEAN) END, false) OR coalesce(CASE WHEN json_type(body, '$.executionContext.schedulerInfo.scheduleSuspended') = 'BOOLEAN' THEN CAST(json_extract(body, '$.executionContext.schedulerInfo.scheduleSuspended') AS BOOLEAN) END, false) THEN 'suspended'
                WHEN TRY_CAST(CASE WHEN json_type(body, '$.lastUpdatedDatetime') = 'VARCHAR' THEN json_extract_string(body, '$.lastUpdatedDatetime') END AS TIMESTAMPTZ) < (SELECT max(fetched_at) FROM detail_responses) - INTERVAL 180 DAY THEN 'stale' END AS reason
    FROM u
)
SELECT * FROM t WHERE reason IS NOT NULL
