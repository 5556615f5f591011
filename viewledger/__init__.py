"""A Spark warehouse for daily crawls of video channels.

API response pages are flattened into a Parquet lake, loaded into staging tables, modelled as a
star schema, validated, and aggregated into dashboard measures and reports.
"""

__version__ = "0.1.0"
