SELECT run_date, feed_id, page_no, response_id, strftime(run_date, 'raw/%Y/%m/%d') AS folder,
    len(elements)::INTEGER AS n_cards
FROM counted JOIN reached USING (response_id)
