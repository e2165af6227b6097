WITH l AS (
    SELECT DISTINCT ON (listing_id) * FROM listings
), c AS (
    SELECT listing_id, hotel_id, block_id,
        CASE WHEN isnan(price_vnd) THEN NULL ELSE price_vnd END AS price_vnd,
        CASE WHEN isnan(star_rating) THEN NULL ELSE star_rating END AS stars,
        trim(district, ' ') AS d, room_name, crawled_at
    FROM l
)
SELECT listing_id, hotel_id, block_id, price_vnd,
    coalesce(price_vnd > 0, false) AS price_ok,
    CASE WHEN d IS NULL OR d IN ('-1', '-1.0', '') THEN 'Unknown' ELSE d END AS district_clean,
    CASE WHEN stars = 0 THEN NULL ELSE stars END AS star_rating_clean,
    coalesce(stars = 0, false)::INTEGER AS star_unknown,
    lower(coalesce(room_name, '')) AS room_name_norm,
    crawled_at
FROM c
