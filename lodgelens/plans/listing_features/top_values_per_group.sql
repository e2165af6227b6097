WITH v AS (
    SELECT DISTINCT ON (listing_id) listing_id, property_type, source_city FROM listings
    WHERE price_vnd > 0 AND NOT isnan(price_vnd)
), c AS (
    SELECT coalesce(property_type, 'Unknown') AS property_type,
        coalesce(source_city, 'Unknown') AS value, count(*) AS n
    FROM v GROUP BY ALL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY property_type ORDER BY n DESC, value) AS rk FROM c
)
SELECT property_type, string_agg(value || ':' || n::VARCHAR, '; ' ORDER BY rk) AS top_values
FROM r WHERE rk <= 5 GROUP BY property_type
