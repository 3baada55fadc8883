WITH prices AS (SELECT comic_id, 5 * title_letter_count::BIGINT AS expected_cost FROM mart_comics)
SELECT comic_id, cost_euros AS actual_cost, expected_cost
FROM mart_facts JOIN prices USING (comic_id)
WHERE actual_cost <> expected_cost
