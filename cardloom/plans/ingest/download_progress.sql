SELECT *, ((2000 * cards_so_far::HUGEINT + declared_total) // nullif(2 * declared_total, 0)) / 10 AS percent_done
FROM (
    SELECT run_date, feed_id, page_no,
        (sum(coalesce(declared, 0)) OVER (PARTITION BY run_date, feed_id ORDER BY page_no))::BIGINT AS cards_so_far,
        declared_total
    FROM counted
)
