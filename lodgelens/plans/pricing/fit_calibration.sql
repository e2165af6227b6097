WITH t AS (
    SELECT l.price_vnd AS price, r.pred_vnd AS pred
    FROM regression_scores s
    JOIN (SELECT DISTINCT ON (listing_id) listing_id, price_vnd FROM listings) l USING (listing_id)
    JOIN @routed_prediction@ r USING (listing_id)
    WHERE s.split = 'train' AND l.price_vnd > 0 AND NOT isnan(l.price_vnd)
)
SELECT
    coalesce(round(least(greatest(median(price / greatest(pred, 1.0)) FILTER (WHERE price >= 10000000), 1.0), 2.5), 6), 1.0)::DOUBLE AS high_multiplier,
    coalesce(round(least(greatest(median(price / greatest(pred, 1.0)) FILTER (WHERE price >= 30000000), 1.0), 2.5), 6), 1.0)::DOUBLE AS tail_multiplier,
    round(quantile_cont(price, 0.1) FILTER (WHERE price >= 10000000 AND price < 30000000), 2) AS mid_q10,
    round(quantile_cont(price, 0.1) FILTER (WHERE price >= 30000000), 2) AS tail_q10,
    round(quantile_cont(price, 0.25) FILTER (WHERE price >= 30000000), 2) AS tail_q25,
    round(quantile_cont(price, 0.4) FILTER (WHERE price >= 30000000), 2) AS tail_q40
FROM t
