WITH earlier AS (
    SELECT c.* REPLACE (d.run_date AS run_date) FROM daily_cards c JOIN final_days d ON d.prev_date = c.run_date
)
SELECT run_date, multiverseid, name, prev_date,
    CASE WHEN o.text IS NULL THEN 'added' WHEN n.text IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    concat_ws(',',
        CASE WHEN o.subtypes <> n.subtypes THEN 'subtypes' END,
        CASE WHEN o.text <> n.text THEN 'text' END,
        CASE WHEN o.flavor <> n.flavor THEN 'flavor' END,
        CASE WHEN o.artist <> n.artist THEN 'artist' END,
        CASE WHEN o.imageurl <> n.imageurl THEN 'imageurl' END
    ) AS changed_fields
FROM earlier o
FULL JOIN daily_cards n USING (run_date, multiverseid, name)
JOIN final_days USING (run_date)
WHERE prev_date IS NOT NULL AND (change_kind <> 'changed' OR changed_fields <> '')
