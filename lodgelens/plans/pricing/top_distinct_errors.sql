WITH l AS (
    SELECT DISTINCT ON (listing_id) listing_id, hotel_id, room_name, price_vnd FROM listings
), e AS (
    SELECT l.hotel_id, l.room_name, l.price_vnd,
        greatest(abs(s.pred_low - l.price_vnd), abs(s.pred_mid - l.price_vnd),
                 abs(s.pred_shared - l.price_vnd), abs(s.pred_tail - l.price_vnd)) AS err
    FROM regression_scores s JOIN l USING (listing_id)
), g AS (
    SELECT hotel_id, room_name, price_vnd, max(err) AS max_abs_error
    FROM e GROUP BY hotel_id, room_name, price_vnd
)
SELECT row_number() OVER (ORDER BY max_abs_error DESC, hotel_id, room_name NULLS FIRST, price_vnd)::INTEGER AS rank,
    hotel_id, room_name, price_vnd, max_abs_error
FROM g
ORDER BY rank
LIMIT 50
