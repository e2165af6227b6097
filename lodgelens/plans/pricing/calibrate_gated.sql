WITH g AS (
    SELECT r.listing_id, r.pred_vnd,
        r.route IN ('10M-30M_like', '>30M_like') AND s.p_tail >= 0.20
            AND coalesce(lt.luxury_tail_score >= 5, false) AS gate
    FROM @routed_prediction@ r
    JOIN regression_scores s USING (listing_id)
    LEFT JOIN @luxury_tail_score@ lt USING (listing_id)
)
SELECT g.listing_id,
    CASE WHEN gate THEN 'tail_gated' ELSE 'none' END AS calibration_group,
    CASE WHEN gate THEN greatest(g.pred_vnd * c.tail_multiplier, c.tail_q25) ELSE g.pred_vnd END::DOUBLE AS calibrated_vnd
FROM g CROSS JOIN @fit_calibration@ c
