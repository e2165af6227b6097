"""lodgelens: Spark jobs for pricing and recommending hotel rooms.

The package cleans large tables of room listings, derives rule features,
fits and evaluates routed price regressors and price-band classifiers,
audits outliers and prediction errors, and turns free-text stay requests
into ranked, explained recommendations. Everything is expressed as
DataFrame transformations so that Catalyst plans the work.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
