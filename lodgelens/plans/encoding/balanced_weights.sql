WITH t AS (
    SELECT CASE WHEN l.price_vnd > 0 AND NOT isnan(l.price_vnd) THEN
            CASE WHEN l.price_vnd < 500000 THEN 0 WHEN l.price_vnd < 1000000 THEN 1
                 WHEN l.price_vnd < 2000000 THEN 2 WHEN l.price_vnd < 5000000 THEN 3 ELSE 4 END
        END::INTEGER AS price_class_id
    FROM (SELECT DISTINCT ON (listing_id) listing_id, price_vnd FROM listings) l
    JOIN regression_scores s USING (listing_id)
    WHERE s.split = 'train'
), c AS (
    SELECT price_class_id, count(*) AS rows FROM t GROUP BY price_class_id
)
SELECT price_class_id, rows,
    (sum(rows) OVER ()) / ((count(*) OVER ()) * rows)::DOUBLE AS weight
FROM c
