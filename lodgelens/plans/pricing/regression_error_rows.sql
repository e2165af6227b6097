WITH l AS (
    SELECT DISTINCT ON (listing_id) listing_id, hotel_id, price_vnd FROM listings
)
SELECT s.listing_id, l.hotel_id, r.route, r.expert, l.price_vnd AS actual, r.pred_vnd,
    abs(r.pred_vnd - l.price_vnd) AS abs_error,
    CASE WHEN l.price_vnd <> 0 THEN 100 * abs(r.pred_vnd - l.price_vnd) / l.price_vnd END AS pct_error,
    r.pred_vnd - l.price_vnd AS signed_error,
    CASE WHEN l.price_vnd <> 0 THEN r.pred_vnd / l.price_vnd END AS ratio,
    r.pred_vnd < l.price_vnd AS is_under,
    CASE WHEN l.price_vnd <> 0 THEN r.pred_vnd / l.price_vnd END < 0.5 AS is_severe
FROM regression_scores s
JOIN l USING (listing_id)
JOIN @routed_prediction@ r USING (listing_id)
WHERE s.split = 'test' AND l.price_vnd IS NOT NULL AND NOT isnan(l.price_vnd)
