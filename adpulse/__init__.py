"""adpulse: ad-campaign analytics on Spark DataFrames.

Reports over impressions, clicks, campaigns, advertisers, users and locations:
click-through rates, spend, cost per click and per thousand impressions,
revenue by location, engaged users and budget consumption over a time window,
plus the data-quality, layout, ingest, export and streaming jobs around them.
"""

from adpulse.functions.window import ReportWindow, DEFAULT_WINDOW
from adpulse.sources.tables import AdTables, load_tables, scan_table

__all__ = ["ReportWindow", "DEFAULT_WINDOW", "AdTables", "load_tables", "scan_table"]
