SELECT * EXCLUDE response_id FROM sent_cards
WHERE response_id IN (
    SELECT max(response_id) FROM responses WHERE elements IS NOT NULL GROUP BY run_date, feed_id, page_no
)
