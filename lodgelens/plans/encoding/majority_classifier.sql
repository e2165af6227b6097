WITH j AS (
    SELECT l.listing_id, s.split,
        CASE WHEN l.price_vnd > 0 AND NOT isnan(l.price_vnd) THEN
            CASE WHEN l.price_vnd < 500000 THEN 0 WHEN l.price_vnd < 1000000 THEN 1
                 WHEN l.price_vnd < 2000000 THEN 2 WHEN l.price_vnd < 5000000 THEN 3 ELSE 4 END
        END::INTEGER AS band
    FROM (SELECT DISTINCT ON (listing_id) listing_id, price_vnd FROM listings) l
    JOIN regression_scores s USING (listing_id)
), c AS (
    SELECT b.v AS band, count(j.band) AS n
    FROM range(5) b(v) LEFT JOIN (SELECT band FROM j WHERE split = 'train') j ON j.band = b.v
    GROUP BY b.v
), m AS (
    SELECT (arg_max(band, n * 10 - band))::INTEGER AS majority,
        list(CASE WHEN total = 0 THEN 0.0 ELSE n / total END ORDER BY band)::DOUBLE[] AS proba
    FROM (SELECT *, sum(n) OVER () AS total FROM c)
)
SELECT j.listing_id, m.majority AS pred_class, m.proba AS class_proba
FROM j CROSS JOIN m WHERE j.split = 'test'
