WITH d AS (
    SELECT l.listing_id, s.split,
        regexp_extract_all(lower(coalesce(l.room_name, '')), '[\p{L}\p{N}_]{2,}') AS tok
    FROM (SELECT DISTINCT ON (listing_id) listing_id, room_name FROM listings) l
    JOIN regression_scores s USING (listing_id)
), t AS (
    SELECT listing_id, split, unnest(tok) AS term FROM d
    UNION ALL
    SELECT listing_id, split, tok[i] || ' ' || tok[i + 1]
    FROM (SELECT listing_id, split, tok, unnest(range(1, len(tok))) AS i FROM d WHERE len(tok) >= 2)
), c AS (
    SELECT listing_id, split, term, count(*) AS tf FROM t GROUP BY listing_id, split, term
), n AS (
    SELECT count(*) AS n FROM d WHERE split = 'train'
), vocab AS (
    SELECT term, ln((1 + n.n) / (1 + df)) + 1 AS idf
    FROM (SELECT term, count(*) AS df, sum(tf) AS total FROM c WHERE split = 'train' GROUP BY term) v
    CROSS JOIN n
    WHERE df >= 3
    ORDER BY total DESC, term
    LIMIT 200
), w AS (
    SELECT c.listing_id, c.term, c.tf * vocab.idf AS raw FROM c JOIN vocab USING (term)
)
SELECT listing_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY listing_id)) AS weight FROM w
