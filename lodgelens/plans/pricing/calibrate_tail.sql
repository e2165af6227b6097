SELECT r.listing_id,
    CASE WHEN r.route = '>30M_like' THEN greatest(r.pred_vnd * c.tail_multiplier, c.tail_q25)
         ELSE r.pred_vnd END::DOUBLE AS calibrated_vnd
FROM @routed_prediction@ r CROSS JOIN @fit_calibration@ c
