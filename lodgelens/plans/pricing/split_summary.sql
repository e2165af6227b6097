WITH j AS (
    SELECT s.split, l.hotel_id, t.routing_segment
    FROM regression_scores s
    JOIN (SELECT DISTINCT ON (listing_id) listing_id, hotel_id FROM listings) l USING (listing_id)
    JOIN @routing_labels@ t USING (listing_id)
), x AS (
    SELECT 'all' AS scope, hotel_id, routing_segment FROM j
    UNION ALL SELECT split, hotel_id, routing_segment FROM j
), names AS (
    SELECT * FROM (VALUES ('all'), ('train'), ('test')) AS v(split)
), m AS (
    SELECT scope AS split, count(*) AS rows, count(DISTINCT hotel_id) AS hotels,
        count(*) FILTER (WHERE routing_segment = '<10M') AS rows_lt_10m,
        count(*) FILTER (WHERE routing_segment = '10M-30M') AS rows_10m_30m,
        count(*) FILTER (WHERE routing_segment = '>30M') AS rows_ge_30m
    FROM x GROUP BY scope
)
SELECT names.split, coalesce(rows, 0) AS rows, coalesce(hotels, 0) AS hotels,
    coalesce(rows_lt_10m, 0) AS rows_lt_10m, coalesce(rows_10m_30m, 0) AS rows_10m_30m,
    coalesce(rows_ge_30m, 0) AS rows_ge_30m
FROM names LEFT JOIN m USING (split)
