WITH l AS (
    SELECT DISTINCT ON (listing_id) * FROM listings
), r AS (
    SELECT block_id, listing_id, hotel_id,
        CASE WHEN isnan(price_vnd) THEN NULL ELSE price_vnd END AS price_vnd, crawled_at,
        row_number() OVER (PARTITION BY block_id ORDER BY crawled_at DESC, listing_id DESC) AS rn,
        count(*) OVER (PARTITION BY block_id) AS versions
    FROM l
)
SELECT block_id, listing_id, hotel_id, price_vnd, crawled_at, versions FROM r WHERE rn = 1
