SELECT run_date, grouping(colors) = 1 AS is_total, coalesce(colors, '') AS color_set,
    count(*) AS n_cards, count(cost) AS n_costed, avg(cost) AS mean_cmc, median(cost) AS median_cmc
FROM (
    SELECT run_date, coalesce(array_to_string(list_sort(list_distinct(card.colors)), ', '), '') AS colors,
        CASE WHEN isfinite(card.cmc) THEN card.cmc END AS cost
    FROM raw_elements WHERE card IS NOT NULL
)
GROUP BY GROUPING SETS ((run_date, colors), (run_date))
