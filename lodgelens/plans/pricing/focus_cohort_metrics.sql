WITH e AS (
    SELECT greatest(r.pred_vnd, 0.0) AS p, r.actual AS a, r.route, o.is_high_route
    FROM @regression_error_rows@ r JOIN @route_with_override@ o USING (listing_id)
), x AS (
    SELECT '<10M' AS cohort, * FROM e WHERE a < 10000000
    UNION ALL SELECT '10M-30M', * FROM e WHERE a >= 10000000 AND a < 30000000
    UNION ALL SELECT '>=10M', * FROM e WHERE a >= 10000000
    UNION ALL SELECT '>=30M', * FROM e WHERE a >= 30000000
    UNION ALL SELECT '>=50M', * FROM e WHERE a >= 50000000
    UNION ALL SELECT '>=100M', * FROM e WHERE a >= 100000000
), names AS (
    SELECT * FROM (VALUES ('<10M'), ('10M-30M'), ('>=10M'), ('>=30M'), ('>=50M'), ('>=100M')) AS v(cohort)
), m AS (
    SELECT cohort, count(*) AS n,
        round(avg(abs(p - a)), 2) AS mae,
        round(100 * avg(abs(p - a) / a) FILTER (WHERE a > 0), 4) AS mape,
        round(quantile_cont(p / a, 0.5) FILTER (WHERE a > 0), 6) AS median_ratio,
        round(count(*) FILTER (WHERE is_high_route = 1) / greatest(count(*), 1), 6) AS route_recall,
        round(count(*) FILTER (WHERE route = '>30M_like') / greatest(count(*), 1), 6) AS subroute_recall,
        count(*) FILTER (WHERE is_high_route <> 1) AS route_misses
    FROM x GROUP BY cohort
)
SELECT names.cohort, coalesce(m.n, 0) AS n, m.mae, m.mape, m.median_ratio,
    coalesce(m.route_recall, 0.0)::DOUBLE AS route_recall,
    coalesce(m.subroute_recall, 0.0)::DOUBLE AS subroute_recall,
    coalesce(m.route_misses, 0) AS route_misses
FROM names LEFT JOIN m USING (cohort)
