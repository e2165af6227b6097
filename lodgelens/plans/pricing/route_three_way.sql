SELECT listing_id,
    CASE WHEN p_segment[3] >= 0.25 THEN '>30M'
         WHEN p_segment[2] >= 0.35 THEN '10M-30M'
         ELSE '<10M' END AS route
FROM regression_scores
