WITH v AS (
    SELECT DISTINCT ON (listing_id) listing_id, price_vnd
    FROM listings
    WHERE price_vnd > 0 AND NOT isnan(price_vnd)
), d AS (
    SELECT listing_id, price_vnd,
        CASE WHEN price_vnd < 500000 THEN 0 WHEN price_vnd < 1000000 THEN 1
             WHEN price_vnd < 2000000 THEN 2 WHEN price_vnd < 5000000 THEN 3 ELSE 4 END AS price_class_id,
        abs(price_vnd - 500000) AS d1, abs(price_vnd - 1000000) AS d2,
        abs(price_vnd - 2000000) AS d3, abs(price_vnd - 5000000) AS d4
    FROM v
), n AS (
    SELECT *,
        CASE WHEN d1 <= d2 AND d1 <= d3 AND d1 <= d4 THEN 500000.0
             WHEN d2 <= d3 AND d2 <= d4 THEN 1000000.0
             WHEN d3 <= d4 THEN 2000000.0 ELSE 5000000.0 END AS nearest_boundary_vnd
    FROM d
)
SELECT listing_id, price_class_id, nearest_boundary_vnd,
    abs(price_vnd - nearest_boundary_vnd) AS distance_to_boundary_vnd,
    (abs(price_vnd - nearest_boundary_vnd) <=
        [75000, 75000, 150000, 450000, 1000000][price_class_id + 1])::INTEGER AS is_near_boundary
FROM n
