SELECT r.listing_id,
    CASE WHEN o.is_high_route <> 1 THEN 'none'
         WHEN coalesce(lr.luxury_route_score >= 4, false) THEN 'high+tail'
         ELSE 'high' END AS calibration_group,
    CASE WHEN o.is_high_route <> 1 THEN r.pred_vnd
         WHEN coalesce(lr.luxury_route_score >= 4, false)
             THEN greatest(greatest(r.pred_vnd * c.high_multiplier, c.mid_q10) * c.tail_multiplier, c.tail_q25)
         ELSE greatest(r.pred_vnd * c.high_multiplier, c.mid_q10) END::DOUBLE AS calibrated_vnd
FROM @routed_prediction@ r
JOIN @route_with_override@ o USING (listing_id)
LEFT JOIN @luxury_route_score@ lr USING (listing_id)
CROSS JOIN @fit_calibration@ c
