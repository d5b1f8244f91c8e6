SELECT run_date, feed_id, page_no, count(*) AS n_attempts,
    max(response_id) FILTER (elements IS NOT NULL) AS usable_response_id,
    CASE
        WHEN count(elements) = 0 THEN 'failed'
        WHEN count(elements) = count(*) THEN 'steady'
        WHEN last(elements IS NULL ORDER BY response_id) THEN 'regressed'
        ELSE 'recovered'
    END AS outcome
FROM responses
GROUP BY run_date, feed_id, page_no
HAVING count(*) > 1
