"""Spark jobs over wildlife occurrence records.

The package turns an aggregator's export of species sightings (plus the small
status lists and trait sheets that go with it) into taxonomic summaries,
watchlist and threatened-species registers, recent-survey extracts, sighting
timelines, data-quality audits and spatial analyses. Every job is a plain
DataFrame plan: Catalyst prunes the scans, pushes filters down and plans
partial aggregation; no Python runs per row.
"""

__version__ = "0.1.0"
