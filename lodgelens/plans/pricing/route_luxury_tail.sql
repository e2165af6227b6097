SELECT s.listing_id,
    CASE WHEN NOT (s.p_high >= 0.25 OR coalesce(lr.luxury_route_score >= 4, false)) THEN '<10M'
         WHEN s.p_tail >= 0.20 OR coalesce(lt.luxury_tail_score >= 5, false) THEN '>30M_like'
         ELSE '10M-30M_like' END AS route
FROM regression_scores s
LEFT JOIN @luxury_route_score@ lr USING (listing_id)
LEFT JOIN @luxury_tail_score@ lt USING (listing_id)
