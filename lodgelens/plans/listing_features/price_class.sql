WITH v AS (
    SELECT DISTINCT ON (listing_id) listing_id, price_vnd
    FROM listings
    WHERE price_vnd > 0 AND NOT isnan(price_vnd)
), c AS (
    SELECT listing_id, price_vnd,
        CASE WHEN price_vnd < 500000 THEN 0 WHEN price_vnd < 1000000 THEN 1
             WHEN price_vnd < 2000000 THEN 2 WHEN price_vnd < 5000000 THEN 3 ELSE 4 END AS price_class_id
    FROM v
)
SELECT listing_id, price_vnd, price_class_id,
    ['budget', 'economy', 'mid_range', 'upscale', 'premium_luxury'][price_class_id + 1] AS price_class_label,
    CASE WHEN price_class_id <= 1 THEN 0 WHEN price_class_id = 2 THEN 1 ELSE 2 END AS stage_class
FROM c
