SELECT CASE WHEN is_valid = 1 THEN 'Valid' ELSE 'Invalid' END AS status, count(*) AS batch_count, CAST((2 * (sum(CAST(round((yield_pct) * 1000000) AS HUGEINT))) * 10 + (count(yield_pct)) * 1000000) // NULLIF(2 * (count(yield_pct)) * 1000000, 0) AS DOUBLE) / 10 AS avg_yield_pct FROM b_accepted GROUP BY is_valid
