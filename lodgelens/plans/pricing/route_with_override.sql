SELECT s.listing_id,
    (s.p_high >= 0.25 OR coalesce(lr.luxury_route_score >= 4, false))::INTEGER AS is_high_route,
    (s.p_high < 0.25 AND coalesce(lr.luxury_route_score >= 4, false))::INTEGER AS rule_override
FROM regression_scores s
LEFT JOIN @luxury_route_score@ lr USING (listing_id)
