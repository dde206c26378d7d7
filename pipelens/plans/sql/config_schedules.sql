-- Cron schedule of each latest usable config and its runs per day.
WITH latest AS (
    SELECT * FROM detail_responses
    QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, request_id DESC) = 1
),
u AS (
    SELECT pipeline_name, fetched_at, body FROM latest
    WHERE status_code < 400 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
s AS (
    SELECT pipeline_name, CASE WHEN json_type(body, '$.executionContext.schedulerInfo.calendar.minute') = 'VARCHAR' THEN json_extract_string(body, '$.executionContext.schedulerInfo.calendar.minute') END AS minute, CASE WHEN json_type(body, '$.executionContext.schedulerInfo.calendar.hour') = 'VARCHAR' THEN json_extract_string(body, '$.executionContext.schedulerInfo.calendar.hour') END AS hour, CASE WHEN json_type(body, '$.executionContext.schedulerInfo.calendar.dayOfMonth') = 'VARCHAR' THEN json_extract_string(body, '$.executionContext.schedulerInfo.calendar.dayOfMonth') END AS day_of_month,
           CASE WHEN json_type(body, '$.executionContext.schedulerInfo.calendar.month') = 'VARCHAR' THEN json_extract_string(body, '$.executionContext.schedulerInfo.calendar.month') END AS month, CASE WHEN json_type(body, '$.executionContext.schedulerInfo.calendar.dayOfWeek') = 'VARCHAR' THEN json_extract_string(body, '$.executionContext.schedulerInfo.calendar.dayOfWeek') END AS day_of_week,
           CASE WHEN json_type(body, '$.executionContext.schedulerInfo.timezone') = 'VARCHAR' THEN json_extract_string(body, '$.executionContext.schedulerInfo.timezone') END AS timezone, CASE WHEN json_type(body, '$.executionContext.schedulerInfo.scheduleSuspended') = 'BOOLEAN' THEN CAST(json_extract(body, '$.executionContext.schedulerInfo.scheduleSuspended') AS BOOLEAN) END AS suspended
    FROM u
)
SELECT *, CASE WHEN day_of_month = '*' AND month = '*' AND day_of_week = '*' AND list_bool_and(list_transform(string_split(minute, ','), lambda it: coalesce(regexp_full_match(it, '(\*|[0-9]+|[0-9]+-[0-9]+)(/[0-9]+)?') AND NOT regexp_full_match(it, '[0-9]+/[0-9]+') AND CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END >= 0 AND CASE WHEN split_part(it, '/', 1) = '*' THEN 59 WHEN contains(split_part(it, '/', 1), '-') THEN TRY_CAST(split_part(split_part(it, '/', 1), '-', 2) AS INTEGER) ELSE CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END END <= 59 AND CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END <= CASE WHEN split_part(it, '/', 1) = '*' THEN 59 WHEN contains(split_part(it, '/', 1), '-') THEN TRY_CAST(split_part(split_part(it, '/', 1), '-', 2) AS INTEGER) ELSE CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END END AND CASE WHEN contains(it, '/') THEN TRY_CAST(split_part(it, '/', 2) AS INTEGER) ELSE 1 END >= 1, false))) AND list_bool_and(list_transform(string_split(hour, ','), lambda it: coalesce(regexp_full_match(it, '(\*|[0-9]+|[0-9]+-[0-9]+)(/[0-9]+)?') AND NOT regexp_full_match(it, '[0-9]+/[0-9]+') AND CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END >= 0 AND CASE WHEN split_part(it, '/', 1) = '*' THEN 23 WHEN contains(split_part(it, '/', 1), '-') THEN TRY_CAST(split_part(split_part(it, '/', 1), '-', 2) AS INTEGER) ELSE CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END END <= 23 AND CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END <= CASE WHEN split_part(it, '/', 1) = '*' THEN 23 WHEN contains(split_part(it, '/', 1), '-') THEN TRY_CAST(split_part(split_part(it, '/', 1), '-', 2) AS INTEGER) ELSE CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END END AND CASE WHEN contains(it, '/') THEN TRY_CAST(split_part(it, '/', 2) AS INTEGER) ELSE 1 END >= 1, false)))
               THEN CAST(len(list_distinct(flatten(list_transform(string_split(minute, ','), lambda it: range(CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END, CASE WHEN split_part(it, '/', 1) = '*' THEN 59 WHEN contains(split_part(it, '/', 1), '-') THEN TRY_CAST(split_part(split_part(it, '/', 1), '-', 2) AS INTEGER) ELSE CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END END + 1, CASE WHEN contains(it, '/') THEN TRY_CAST(split_part(it, '/', 2) AS INTEGER) ELSE 1 END))))) * len(list_distinct(flatten(list_transform(string_split(hour, ','), lambda it: range(CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END, CASE WHEN split_part(it, '/', 1) = '*' THEN 23 WHEN contains(split_part(it, '/', 1), '-') THEN TRY_CAST(split_part(split_part(it, '/', 1), '-', 2) AS INTEGER) ELSE CASE WHEN split_part(it, '/', 1) = '*' THEN 0 ELSE TRY_CAST(split_part(split_part(it, '/', 1), '-', 1) AS INTEGER) END END + 1, CASE WHEN contains(it, '/') THEN TRY_CAST(split_part(it, '/', 2) AS INTEGER) ELSE 1 END))))) AS INTEGER) END AS runs_per_day
FROM s
