WITH crawls AS (
    SELECT block_id, crawled_at, hotel_id, price_vnd FROM listings
    WHERE price_vnd > 0 AND NOT isnan(price_vnd)
    QUALIFY row_number() OVER (PARTITION BY block_id, crawled_at ORDER BY listing_id DESC) = 1
), marked AS (
    SELECT *, lag(price_vnd) OVER (PARTITION BY block_id ORDER BY crawled_at) AS before FROM crawls
), numbered AS (
    SELECT *, sum((before IS NULL OR before <> price_vnd)::INTEGER) OVER (PARTITION BY block_id ORDER BY crawled_at) AS period FROM marked
), periods AS (
    SELECT block_id, period, min(crawled_at) AS valid_from, arg_min(hotel_id, crawled_at) AS hotel_id, any_value(price_vnd) AS price_vnd,
        count(*) AS crawls
    FROM numbered GROUP BY block_id, period
)
SELECT block_id, valid_from, lead(valid_from) OVER w AS valid_to, hotel_id, price_vnd, crawls,
    price_vnd / lag(price_vnd) OVER w - 1 AS price_change
FROM periods WINDOW w AS (PARTITION BY block_id ORDER BY period)
