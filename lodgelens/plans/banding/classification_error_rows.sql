WITH pr AS (
    SELECT listing_id, experiment_name,
        (list_position(class_proba, list_max(class_proba)) - 1)::INTEGER AS pred_class
    FROM (SELECT DISTINCT ON (experiment_name, listing_id) * FROM class_scores) WHERE model_family = 'direct'
    UNION ALL SELECT listing_id, experiment_name, pred_class FROM @ordinal_decode@
    UNION ALL SELECT listing_id, experiment_name, pred_class FROM @hierarchy_decode@
), l AS (
    SELECT DISTINCT ON (listing_id) listing_id, price_vnd FROM listings
), j AS (
    SELECT pr.listing_id, pr.experiment_name, pr.pred_class,
        CASE WHEN l.price_vnd > 0 AND NOT isnan(l.price_vnd) THEN
            CASE WHEN l.price_vnd < 500000 THEN 0 WHEN l.price_vnd < 1000000 THEN 1
                 WHEN l.price_vnd < 2000000 THEN 2 WHEN l.price_vnd < 5000000 THEN 3 ELSE 4 END
        END::INTEGER AS actual_class
    FROM pr JOIN l USING (listing_id)
)
SELECT j.listing_id, j.experiment_name, j.actual_class, j.pred_class,
    abs(j.actual_class - j.pred_class)::INTEGER AS class_distance,
    (abs(j.actual_class - j.pred_class) <= 1)::INTEGER AS is_adjacent,
    (abs(j.actual_class - j.pred_class) >= 2)::INTEGER AS is_severe,
    c.confidence, c.margin, b.nearest_boundary_vnd, b.is_near_boundary
FROM j
JOIN @prediction_confidence@ c USING (listing_id, experiment_name)
LEFT JOIN @boundary_distance@ b USING (listing_id)
