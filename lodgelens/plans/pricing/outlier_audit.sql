WITH v AS (
    SELECT DISTINCT ON (listing_id) listing_id, hotel_id, room_name, price_vnd FROM listings
    WHERE price_vnd > 0 AND NOT isnan(price_vnd)
), b AS (
    SELECT v.*,
        price_vnd >= 30000000 AS ge_30m,
        price_vnd >= 50000000 AS ge_50m,
        price_vnd >= 100000000 AS ge_100m,
        listing_id IN (SELECT listing_id FROM @top_priced_listings@) AS top_price,
        EXISTS (SELECT 1 FROM @top_distinct_errors@ te
                WHERE te.hotel_id = v.hotel_id AND te.room_name IS NOT DISTINCT FROM v.room_name
                  AND te.price_vnd = v.price_vnd) AS top_error
    FROM v
)
SELECT b.listing_id, b.hotel_id, b.price_vnd,
    concat_ws('|', CASE WHEN ge_30m THEN 'ge_30m' END, CASE WHEN ge_50m THEN 'ge_50m' END,
              CASE WHEN ge_100m THEN 'ge_100m' END, CASE WHEN top_price THEN 'top_price' END,
              CASE WHEN top_error THEN 'top_error' END) AS buckets,
    ((lt.luxury_tail_score >= 5)::INTEGER + (lr.luxury_route_score >= 3)::INTEGER
        + cf.strong_keyword + cf.five_star_luxury + cf.large_capacity_luxury)::INTEGER AS luxury_signal_count,
    sp.is_suspicious_price AS is_suspicious
FROM b
JOIN @luxury_tail_score@ lt USING (listing_id)
JOIN @luxury_route_score@ lr USING (listing_id)
JOIN @luxury_composite_flags@ cf USING (listing_id)
JOIN @suspicious_price_flag@ sp USING (listing_id)
WHERE ge_30m OR ge_50m OR ge_100m OR top_price OR top_error
