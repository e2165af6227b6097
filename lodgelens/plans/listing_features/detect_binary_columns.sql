WITH u AS (
    UNPIVOT (SELECT COLUMNS('^amenity_')::DOUBLE FROM listings)
    ON COLUMNS(*) INTO NAME column_name VALUE v
), c AS (
    SELECT column_name, count(*) FILTER (WHERE v NOT IN (0, 1) OR isnan(v)) AS n FROM u GROUP BY ALL
), names AS (
    SELECT column_name FROM (DESCRIBE listings) WHERE column_name LIKE 'amenity\_%' ESCAPE '\'
)
SELECT names.column_name, coalesce(c.n, 0) = 0 AS is_binary, coalesce(c.n, 0)::BIGINT AS non_binary_rows
FROM names LEFT JOIN c USING (column_name)
