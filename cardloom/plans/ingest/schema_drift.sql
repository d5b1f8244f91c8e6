WITH steps AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev_date FROM api_responses GROUP BY run_date
    QUALIFY prev_date IS NOT NULL
),
typed AS (
    SELECT run_date AS day, field_name, string_agg(DISTINCT kind, ',' ORDER BY kind) AS types
    FROM sent_fields WHERE kind IS NOT NULL GROUP BY run_date, field_name
)
SELECT run_date, field_name,
    CASE WHEN old_types IS NULL THEN 'added' WHEN new_types IS NULL THEN 'removed' ELSE 'retyped' END AS drift,
    old_types, new_types
FROM (SELECT run_date, field_name, types AS old_types FROM steps JOIN typed ON day = prev_date)
FULL JOIN (SELECT run_date, field_name, types AS new_types FROM steps JOIN typed ON day = run_date)
    USING (run_date, field_name)
WHERE old_types IS DISTINCT FROM new_types
