WITH j AS (
    SELECT l.listing_id, s.split,
        CASE WHEN isnan(l.star_rating) OR l.star_rating = 0 THEN NULL ELSE l.star_rating END AS star_rating_clean,
        CASE WHEN isnan(l.review_score) THEN NULL ELSE l.review_score END AS review_score,
        l.max_persons::DOUBLE AS max_persons, l.amenities_count::DOUBLE AS amenities_count,
        l.amenity_outdoor_pool, l.breakfast_included, l.city,
        CASE WHEN trim(l.district, ' ') IS NULL OR trim(l.district, ' ') IN ('-1', '-1.0', '') THEN 'Unknown'
             ELSE trim(l.district, ' ') END AS district_clean
    FROM (SELECT DISTINCT ON (listing_id) * FROM listings) l
    JOIN regression_scores s USING (listing_id)
), m AS (
    SELECT quantile_cont(star_rating_clean, 0.5) AS m1, quantile_cont(review_score, 0.5) AS m2,
        quantile_cont(max_persons, 0.5) AS m3, quantile_cont(amenities_count, 0.5) AS m4
    FROM j WHERE split = 'train'
)
SELECT listing_id, split,
    coalesce(star_rating_clean, m1) AS star_rating_clean, coalesce(review_score, m2) AS review_score,
    coalesce(max_persons, m3) AS max_persons, coalesce(amenities_count, m4) AS amenities_count,
    coalesce(amenity_outdoor_pool, 0)::INTEGER AS amenity_outdoor_pool,
    coalesce(breakfast_included, 0)::INTEGER AS breakfast_included,
    coalesce(city, 'Unknown') AS city, district_clean
FROM j CROSS JOIN m
