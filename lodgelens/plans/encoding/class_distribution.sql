WITH j AS (
    SELECT s.split,
        CASE WHEN l.price_vnd > 0 AND NOT isnan(l.price_vnd) THEN
            CASE WHEN l.price_vnd < 500000 THEN 0 WHEN l.price_vnd < 1000000 THEN 1
                 WHEN l.price_vnd < 2000000 THEN 2 WHEN l.price_vnd < 5000000 THEN 3 ELSE 4 END
        END::INTEGER AS price_class_id
    FROM (SELECT DISTINCT ON (listing_id) listing_id, price_vnd FROM listings) l
    JOIN regression_scores s USING (listing_id)
), x AS (
    SELECT 'all' AS scope, price_class_id FROM j UNION ALL SELECT split, price_class_id FROM j
), grid AS (
    SELECT sc.scope, b.v::INTEGER AS price_class_id,
        ['budget', 'economy', 'mid_range', 'upscale', 'premium_luxury'][b.v + 1] AS price_class_label
    FROM (VALUES ('all'), ('train'), ('test')) sc(scope), range(5) b(v)
), c AS (
    SELECT grid.scope, grid.price_class_id, grid.price_class_label, count(x.scope) AS rows
    FROM grid LEFT JOIN x USING (scope, price_class_id)
    GROUP BY grid.scope, grid.price_class_id, grid.price_class_label
)
SELECT scope, price_class_id, price_class_label, rows,
    round(CASE WHEN sum(rows) OVER (PARTITION BY scope) = 0 THEN 0.0
               ELSE rows / sum(rows) OVER (PARTITION BY scope) END, 6) AS share
FROM c
