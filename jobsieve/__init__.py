"""Vacancy analytics on Spark.

Turns landed career pages, RSS feeds and JSON API responses into a ranked,
deduplicated store of job vacancies, and reports on the quality of every
source.  All work is expressed as DataFrame transformations so that Catalyst
plans it and the cluster runs it; see ``README.md`` for the module map.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
