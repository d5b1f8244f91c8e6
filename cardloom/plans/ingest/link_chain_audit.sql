WITH walked AS (SELECT * FROM counted LEFT JOIN reached USING (response_id))
SELECT p.run_date, p.feed_id, p.page_no, p.hops,
    CASE
        WHEN p.hops IS NULL THEN 'unreached'
        WHEN p.next_url IS NULL THEN 'end'
        WHEN count(t.page_no) = 0 THEN 'dangling'
        WHEN min(t.hops) <= p.hops THEN 'loop'
        ELSE 'continues'
    END AS outcome
FROM walked p
LEFT JOIN walked t ON t.run_date = p.run_date AND t.feed_id = p.feed_id AND t.url = p.next_url
GROUP BY p.run_date, p.feed_id, p.page_no, p.hops, p.next_url
