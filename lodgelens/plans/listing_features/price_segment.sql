SELECT listing_id,
    CASE WHEN price_vnd IS NULL OR isnan(price_vnd) OR price_vnd < 0 THEN 'Unknown'
         WHEN price_vnd >= 30000000 THEN '>30M'
         WHEN price_vnd >= 10000000 THEN '10M-30M'
         WHEN price_vnd >= 3000000 THEN '3M-10M'
         WHEN price_vnd >= 1000000 THEN '1M-3M'
         ELSE '<1M' END AS price_segment
FROM (SELECT DISTINCT ON (listing_id) listing_id, price_vnd FROM listings)
