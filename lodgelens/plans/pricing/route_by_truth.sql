SELECT s.listing_id, t.routing_segment,
    CASE t.routing_segment WHEN '<10M' THEN s.pred_low WHEN '10M-30M' THEN s.pred_mid
         WHEN '>30M' THEN CASE WHEN s.pred_tail IS NULL THEN s.pred_shared
                               ELSE 0.65::DOUBLE * s.pred_shared + 0.35::DOUBLE * s.pred_tail END
         END AS pred_vnd
FROM regression_scores s
JOIN @routing_labels@ t USING (listing_id)
