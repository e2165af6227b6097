WITH e AS (
    SELECT s.p_high, s.pred_shared, s.pred_low, l.price_vnd AS a, lr.luxury_route_score AS score
    FROM regression_scores s
    JOIN (SELECT DISTINCT ON (listing_id) listing_id, price_vnd FROM listings) l USING (listing_id)
    LEFT JOIN @luxury_route_score@ lr USING (listing_id)
    WHERE s.split = 'test' AND l.price_vnd > 0 AND NOT isnan(l.price_vnd)
), g AS (
    SELECT p.v AS prob_cutoff, r.v AS rule_cutoff, k.v AS calibrated
    FROM (VALUES (0.10::DOUBLE), (0.15), (0.20), (0.25), (0.30)) p(v),
         (VALUES (2), (3), (4)) r(v), (VALUES (false), (true)) k(v)
), x AS (
    SELECT g.*, e.a, e.score, e.pred_shared, e.pred_low,
        e.p_high >= g.prob_cutoff OR coalesce(e.score >= g.rule_cutoff, false) AS high
    FROM g CROSS JOIN e
), y AS (
    SELECT x.*, CASE WHEN high THEN pred_shared ELSE pred_low END AS raw FROM x
), z AS (
    SELECT y.prob_cutoff, y.rule_cutoff, y.calibrated, y.a, y.high,
        greatest(CASE WHEN NOT y.calibrated OR NOT y.high THEN y.raw
                      WHEN coalesce(y.score >= y.rule_cutoff, false)
                          THEN greatest(greatest(y.raw * c.high_multiplier, c.mid_q10) * c.tail_multiplier, c.tail_q25)
                      ELSE greatest(y.raw * c.high_multiplier, c.mid_q10) END, 0.0) AS p
    FROM y CROSS JOIN @fit_calibration@ c
)
SELECT prob_cutoff, rule_cutoff::INTEGER AS rule_cutoff, calibrated, count(*) AS n,
    round(avg(abs(p - a)), 2) AS mae,
    round(100 * avg(abs(p - a) / a) FILTER (WHERE a < 10000000), 4) AS low_mape,
    round(count(*) FILTER (WHERE a >= 10000000 AND high) / greatest(count(*) FILTER (WHERE a >= 10000000), 1), 6) AS route_recall,
    count(*) FILTER (WHERE a >= 10000000 AND NOT high) AS route_misses,
    coalesce(round(quantile_cont(p / a, 0.5) FILTER (WHERE a >= 30000000), 6), 0.0) AS tail_median_ratio,
    count(*) FILTER (WHERE a >= 30000000 AND p / a < 0.5) AS tail_severe_count
FROM z GROUP BY prob_cutoff, rule_cutoff, calibrated
