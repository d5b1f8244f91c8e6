SELECT term_id, run_date, count(row_id) AS n_hits,
    count(row_id) - lag(count(row_id)) OVER (PARTITION BY term_id ORDER BY run_date) AS hit_change
FROM (SELECT *, unnest((SELECT list(run_date) FROM final_days)) AS run_date FROM search_terms)
LEFT JOIN found_in_final USING (search_text, run_date)
GROUP BY term_id, run_date
