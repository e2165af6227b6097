SELECT row_number() OVER (ORDER BY price_vnd DESC, listing_id)::INTEGER AS rank,
    listing_id, hotel_id, room_name, price_vnd
FROM (SELECT DISTINCT ON (listing_id) listing_id, hotel_id, room_name, price_vnd FROM listings
      WHERE price_vnd > 0 AND NOT isnan(price_vnd))
ORDER BY price_vnd DESC, listing_id
LIMIT 50
