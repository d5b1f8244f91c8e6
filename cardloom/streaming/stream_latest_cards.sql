SELECT name, subtypes, text, flavor, artist, multiverseid, imageurl,
    min(run_date) OVER card AS first_seen, max(run_date) OVER card AS last_seen
FROM daily_cards
WINDOW card AS (PARTITION BY multiverseid, name)
QUALIFY run_date = last_seen
