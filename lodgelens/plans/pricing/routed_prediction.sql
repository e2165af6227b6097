SELECT s.listing_id, r.route,
    CASE r.route WHEN '<10M' THEN 'low' WHEN '10M-30M_like' THEN 'mid'
         ELSE CASE WHEN s.pred_tail IS NULL THEN 'shared' ELSE 'shared+tail' END END AS expert,
    CASE r.route WHEN '<10M' THEN s.pred_low WHEN '10M-30M_like' THEN s.pred_mid
         ELSE CASE WHEN s.pred_tail IS NULL THEN s.pred_shared
                   ELSE 0.65::DOUBLE * s.pred_shared + 0.35::DOUBLE * s.pred_tail END END AS pred_vnd
FROM regression_scores s
JOIN @route_luxury_tail@ r USING (listing_id)
