SELECT listing_id,
    CASE WHEN price_vnd IS NULL OR isnan(price_vnd) THEN 'Unknown'
         WHEN price_vnd >= 30000000 THEN '>30M'
         WHEN price_vnd >= 10000000 THEN '10M-30M'
         ELSE '<10M' END AS routing_segment,
    coalesce(price_vnd >= 10000000 AND NOT isnan(price_vnd), false)::INTEGER AS is_high,
    coalesce(price_vnd >= 30000000 AND NOT isnan(price_vnd), false)::INTEGER AS is_tail
FROM (SELECT DISTINCT ON (listing_id) listing_id, price_vnd FROM listings)
