SELECT * FROM @recommend_requests@
