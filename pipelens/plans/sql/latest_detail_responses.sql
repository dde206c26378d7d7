-- Latest config response per job name.
SELECT pipeline_name, request_id, fetched_at, status_code, body FROM detail_responses
QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, request_id DESC) = 1
