SELECT *, CASE WHEN kept THEN rows_before ELSE 0 END AS rows_after
FROM (
    SELECT layer, run_date, layer || strftime(run_date, '/%Y/%m/%d') AS folder, count(*) AS rows_before,
        max(run_date) OVER () - run_date < 7 OR run_date = max(run_date) OVER (PARTITION BY layer) AS kept
    FROM (SELECT 'raw' AS layer, run_date FROM raw_pages UNION ALL SELECT 'final', run_date FROM final_cards)
    GROUP BY layer, run_date
)
