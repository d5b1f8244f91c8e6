SELECT run_date, multiverseid, name, problem, count(*) AS n_rows
FROM (
    SELECT *, unnest([
        CASE WHEN name = '' THEN 'no_name' END,
        CASE WHEN multiverseid = '' THEN 'no_id' END,
        CASE WHEN regexp_matches(multiverseid, '[^0-9]') THEN 'bad_id' END,
        CASE
            WHEN imageurl = '' THEN 'no_image'
            WHEN regexp_extract_all(imageurl, '[?&]multiverseid=([^&]*)', 1)[1] IS DISTINCT FROM multiverseid
                THEN 'wrong_image'
        END
    ]) AS problem
    FROM final_cards
)
WHERE problem IS NOT NULL GROUP BY ALL
