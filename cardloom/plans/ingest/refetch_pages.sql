WITH crawls AS (
    SELECT run_date, feed_id, greatest(
        max(page_no),
        max((declared_total + declared - 1) // nullif(declared, 0)) FILTER (page_no = 1)
    ) AS expected
    FROM counted GROUP BY run_date, feed_id
),
held AS (
    SELECT run_date, feed_id, page_no::BIGINT AS page_no FROM counted WHERE elements IS NOT NULL AND page_no >= 1
    UNION ALL
    SELECT run_date, feed_id, 0 FROM crawls
)
SELECT run_date, feed_id, page_no + 1 AS first_page,
    coalesce(lead(page_no) OVER (PARTITION BY run_date, feed_id ORDER BY page_no) - 1, expected) AS last_page
FROM held JOIN crawls USING (run_date, feed_id)
QUALIFY first_page <= last_page
