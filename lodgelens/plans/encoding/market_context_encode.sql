WITH j AS (
    SELECT l.listing_id, s.split,
        CASE WHEN l.price_vnd > 0 AND NOT isnan(l.price_vnd) THEN
            CASE WHEN l.price_vnd < 500000 THEN 0 WHEN l.price_vnd < 1000000 THEN 1
                 WHEN l.price_vnd < 2000000 THEN 2 WHEN l.price_vnd < 5000000 THEN 3 ELSE 4 END
        END::DOUBLE AS band,
        coalesce(l.city, 'Unknown') AS city, coalesce(l.source_city, 'Unknown') AS source_city,
        coalesce(l.region, 'Unknown') AS region, coalesce(l.property_type, 'Unknown') AS property_type,
        coalesce(round(CASE WHEN isnan(l.star_rating) OR l.star_rating = 0 THEN NULL ELSE l.star_rating END, 2)::VARCHAR,
                 'Unknown') AS stars
    FROM (SELECT DISTINCT ON (listing_id) * FROM listings) l
    JOIN regression_scores s USING (listing_id)
), tr AS (
    SELECT * FROM j WHERE split = 'train'
), g AS (
    SELECT quantile_cont(band, 0.5) AS v FROM tr
)
SELECT j.listing_id,
    coalesce(a.v, g.v) AS city_median, coalesce(b.v, g.v) AS source_city_median,
    coalesce(c.v, g.v) AS region_median, coalesce(d.v, g.v) AS type_median,
    coalesce(e.v, g.v) AS stars_median, coalesce(f.v, g.v) AS city_type_median,
    coalesce(h.v, g.v) AS source_city_type_median, coalesce(i.v, g.v) AS city_stars_median,
    coalesce(k.v, g.v) AS type_stars_median, coalesce(m.v, g.v) AS city_mean
FROM j CROSS JOIN g
LEFT JOIN (SELECT city, quantile_cont(band, 0.5) AS v FROM tr GROUP BY city) a USING (city)
LEFT JOIN (SELECT source_city, quantile_cont(band, 0.5) AS v FROM tr GROUP BY source_city) b USING (source_city)
LEFT JOIN (SELECT region, quantile_cont(band, 0.5) AS v FROM tr GROUP BY region) c USING (region)
LEFT JOIN (SELECT property_type, quantile_cont(band, 0.5) AS v FROM tr GROUP BY property_type) d USING (property_type)
LEFT JOIN (SELECT stars, quantile_cont(band, 0.5) AS v FROM tr GROUP BY stars) e USING (stars)
LEFT JOIN (SELECT city, property_type, quantile_cont(band, 0.5) AS v FROM tr GROUP BY city, property_type) f USING (city, property_type)
LEFT JOIN (SELECT source_city, property_type, quantile_cont(band, 0.5) AS v FROM tr GROUP BY source_city, property_type) h USING (source_city, property_type)
LEFT JOIN (SELECT city, stars, quantile_cont(band, 0.5) AS v FROM tr GROUP BY city, stars) i USING (city, stars)
LEFT JOIN (SELECT property_type, stars, quantile_cont(band, 0.5) AS v FROM tr GROUP BY property_type, stars) k USING (property_type, stars)
LEFT JOIN (SELECT city, avg(band) AS v FROM tr GROUP BY city) m USING (city)
