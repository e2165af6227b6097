SELECT listing_id,
    CASE WHEN price_vnd >= 30000000 THEN '>30M' WHEN price_vnd >= 10000000 THEN '10M-30M'
         ELSE '<10M' END AS routing_segment,
    CASE WHEN price_vnd >= 30000000 THEN 12.0 WHEN price_vnd >= 10000000 THEN 6.0
         ELSE 1.0 END::DOUBLE AS weight
FROM (SELECT DISTINCT ON (listing_id) listing_id, price_vnd FROM listings
      WHERE price_vnd > 0 AND NOT isnan(price_vnd))
