"""Structured Streaming jobs over listing and request arrivals."""

from lodgelens.streaming.listing_prices import listing_price_stream
from lodgelens.streaming.request_answers import recommend_request_stream

__all__ = ["listing_price_stream", "recommend_request_stream"]
