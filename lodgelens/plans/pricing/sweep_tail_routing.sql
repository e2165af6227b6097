WITH e AS (
    SELECT s.p_high, s.p_tail, s.pred_low, s.pred_mid, s.pred_shared, s.pred_tail, l.price_vnd AS a,
        lr.luxury_route_score AS rscore, lt.luxury_tail_score AS tscore
    FROM regression_scores s
    JOIN (SELECT DISTINCT ON (listing_id) listing_id, price_vnd FROM listings) l USING (listing_id)
    LEFT JOIN @luxury_route_score@ lr USING (listing_id)
    LEFT JOIN @luxury_tail_score@ lt USING (listing_id)
    WHERE s.split = 'test' AND l.price_vnd > 0 AND NOT isnan(l.price_vnd)
), g AS (
    SELECT t.h AS high_cutoff, t.t AS tail_cutoff, t.s AS tail_score_cutoff, b.v AS blend, k.v AS calibration
    FROM (VALUES (0.20::DOUBLE, 0.15::DOUBLE, 5), (0.25, 0.20, 5), (0.30, 0.20, 6), (0.35, 0.25, 6)) t(h, t, s),
         (VALUES (0.0::DOUBLE), (0.35)) b(v), (VALUES ('none'), ('gated')) k(v)
), x AS (
    SELECT g.*, e.*,
        CASE WHEN NOT (e.p_high >= g.high_cutoff OR coalesce(e.rscore >= 4, false)) THEN '<10M'
             WHEN e.p_tail >= g.tail_cutoff OR coalesce(e.tscore >= g.tail_score_cutoff, false) THEN '>30M_like'
             ELSE '10M-30M_like' END AS route
    FROM g CROSS JOIN e
), y AS (
    SELECT x.*,
        CASE route WHEN '<10M' THEN pred_low WHEN '10M-30M_like' THEN pred_mid
             ELSE CASE WHEN pred_tail IS NULL OR blend = 0 THEN pred_shared
                       ELSE (1 - blend) * pred_shared + blend * pred_tail END END AS raw
    FROM x
), z AS (
    SELECT y.high_cutoff, y.tail_cutoff, y.tail_score_cutoff, y.blend, y.calibration, y.a, y.route,
        greatest(CASE WHEN y.calibration = 'gated' AND y.route IN ('10M-30M_like', '>30M_like')
                           AND y.p_tail >= y.tail_cutoff AND coalesce(y.tscore >= y.tail_score_cutoff, false)
                      THEN greatest(y.raw * c.tail_multiplier, c.tail_q25)
                      ELSE y.raw END, 0.0) AS p
    FROM y CROSS JOIN @fit_calibration@ c
)
SELECT high_cutoff, tail_cutoff, tail_score_cutoff::INTEGER AS tail_score_cutoff, blend, calibration,
    count(*) AS n,
    round(avg(abs(p - a)), 2) AS mae,
    round(100 * avg(abs(p - a) / a) FILTER (WHERE a >= 10000000 AND a < 30000000), 4) AS mid_mape,
    round(count(*) FILTER (WHERE a >= 10000000 AND route <> '<10M') / greatest(count(*) FILTER (WHERE a >= 10000000), 1), 6) AS route_recall,
    round(count(*) FILTER (WHERE a >= 30000000 AND route = '>30M_like') / greatest(count(*) FILTER (WHERE a >= 30000000), 1), 6) AS subroute_recall,
    coalesce(round(quantile_cont(p / a, 0.5) FILTER (WHERE a >= 30000000), 6), 0.0) AS tail_median_ratio,
    count(*) FILTER (WHERE a >= 30000000 AND p / a < 0.5) AS tail_severe_count
FROM z GROUP BY high_cutoff, tail_cutoff, tail_score_cutoff, blend, calibration
