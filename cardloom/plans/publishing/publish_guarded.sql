WITH RECURSIVE turns AS (
    SELECT 0::BIGINT AS day_no, NULL::DATE AS run_date, NULL::BIGINT AS n_cards, NULL::BIGINT AS n_before,
        false AS published, count(*) AS n_after, NULL::DATE AS serving_date
    FROM served_cards
    UNION ALL
    SELECT d.day_no, d.run_date, d.n_cards, t.n_after, 10 * d.n_cards >= 9 * t.n_after AS passes,
        CASE WHEN passes THEN d.n_cards ELSE t.n_after END, CASE WHEN passes THEN d.run_date ELSE t.serving_date END
    FROM turns t JOIN final_days d ON d.day_no = t.day_no + 1
)
SELECT * EXCLUDE day_no FROM turns WHERE day_no > 0
