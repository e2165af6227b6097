SELECT listing_id, ln(1 + price_vnd) AS log_price,
    exp(least(greatest(ln(1 + price_vnd), 0), ln(1 + 1e9))) - 1 AS price_back
FROM (SELECT DISTINCT ON (listing_id) listing_id, price_vnd FROM listings
      WHERE price_vnd > 0 AND NOT isnan(price_vnd))
