WITH i AS (
    SELECT * FROM @impute_missing@
), s AS (
    SELECT stddev_pop(star_rating_clean) AS s1, stddev_pop(review_score) AS s2,
        stddev_pop(max_persons) AS s3, stddev_pop(amenities_count) AS s4
    FROM i WHERE split = 'train'
)
SELECT listing_id,
    CASE WHEN s1 = 0 OR s1 IS NULL THEN star_rating_clean ELSE star_rating_clean / s1 END AS star_rating_scaled,
    CASE WHEN s2 = 0 OR s2 IS NULL THEN review_score ELSE review_score / s2 END AS review_score_scaled,
    CASE WHEN s3 = 0 OR s3 IS NULL THEN max_persons ELSE max_persons / s3 END AS max_persons_scaled,
    CASE WHEN s4 = 0 OR s4 IS NULL THEN amenities_count ELSE amenities_count / s4 END AS amenities_count_scaled
FROM i CROSS JOIN s
