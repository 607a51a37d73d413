"""Spark-native lakehouse for workout data.

Raw activity, athlete and gear records land as JSON pages (bronze); they are
cleaned, deduplicated and joined into one enriched activity table (silver);
daily, monthly, per-sport and record summaries are computed from it (gold) and
published to a serving database.  Every step is a DataFrame function, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
