WITH l AS (
    SELECT DISTINCT ON (listing_id) * FROM listings
), ok AS (
    SELECT coalesce(city, 'Unknown') AS city, CAST(crawled_at AS DATE) AS crawl_date, price_vnd
    FROM l
    WHERE ingested_at <= crawled_at + INTERVAL 172800 SECOND
      AND price_vnd > 0 AND NOT isnan(price_vnd)
)
SELECT city, crawl_date, count(*) AS listings, quantile_cont(price_vnd, 0.5) AS median_price,
    max(price_vnd) AS max_price
FROM ok GROUP BY city, crawl_date
