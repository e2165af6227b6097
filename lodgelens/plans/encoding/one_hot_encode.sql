WITH i AS (
    SELECT i.listing_id, i.split, i.city, i.district_clean, coalesce(l.property_type, 'Unknown') AS property_type
    FROM @impute_missing@ i
    JOIN (SELECT DISTINCT ON (listing_id) listing_id, property_type FROM listings) l USING (listing_id)
), x AS (
    SELECT listing_id, split, 'city' AS feature, city AS category FROM i
    UNION ALL SELECT listing_id, split, 'district_clean', district_clean FROM i
    UNION ALL SELECT listing_id, split, 'property_type', property_type FROM i
), vocab AS (
    SELECT DISTINCT feature, category FROM x WHERE split = 'train'
)
SELECT listing_id, feature, category, 1.0::DOUBLE AS value
FROM x SEMI JOIN vocab USING (feature, category)
