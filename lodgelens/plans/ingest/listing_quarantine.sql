SELECT DISTINCT ON (listing_id) listing_id, hotel_id, block_id,
  CASE WHEN isnan(price_vnd) THEN NULL ELSE price_vnd END AS price_vnd,
  CASE WHEN price_vnd IS NULL OR isnan(price_vnd) THEN 'missing' ELSE 'not_positive' END AS reason,
  CAST(ingested_at AS DATE) AS delivery_date
FROM listings
WHERE price_vnd IS NULL OR isnan(price_vnd) OR price_vnd <= 0
