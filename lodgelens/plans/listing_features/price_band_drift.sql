WITH valid AS (
  SELECT DISTINCT ON (listing_id) listing_id, CAST(date_trunc('month', crawled_at) AS DATE) AS crawl_month
  FROM listings WHERE price_vnd > 0 AND NOT isnan(price_vnd)
), labels AS (
  SELECT * FROM (VALUES (0, 'budget'), (1, 'economy'), (2, 'mid_range'), (3, 'upscale'), (4, 'premium_luxury')) l(price_class_id, price_class_label)
), counted AS (
  SELECT crawl_month, price_class_id, count(*) AS listings
  FROM valid JOIN @price_class@ p USING (listing_id) GROUP BY ALL
), months AS (
  SELECT crawl_month, count(*) AS total FROM valid GROUP BY ALL
)
SELECT m.crawl_month, l.price_class_id, l.price_class_label, coalesce(c.listings, 0) AS listings,
  coalesce(c.listings, 0) / m.total AS share
FROM months m CROSS JOIN labels l LEFT JOIN counted c USING (crawl_month, price_class_id)
