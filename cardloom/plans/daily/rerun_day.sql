WITH RECURSIVE used AS (
    SELECT * FROM responses
    WINDOW page AS (PARTITION BY run_date, feed_id, page_no)
    QUALIFY response_id = CASE
        WHEN run_date = (SELECT max(run_date) FROM api_responses) THEN max(response_id) OVER page
        ELSE min(response_id) OVER page
    END
),
linked AS (
    SELECT run_date, feed_id, response_id, next_url FROM used WHERE page_no = 1
    UNION
    SELECT u.run_date, u.feed_id, u.response_id, u.next_url
    FROM linked l JOIN used u ON u.run_date = l.run_date AND u.feed_id = l.feed_id AND u.url = l.next_url
)
SELECT run_date, name, subtypes, text, flavor, artist, multiverseid, imageurl
FROM sent_cards SEMI JOIN linked USING (response_id)
