"""Port-congestion analytics on Spark.

The package turns landed feed responses (port operations, bilateral trade,
event exports and weather) into a day-partitioned Parquet lake, builds a star
schema over it, scores a daily strain index per port, and answers reports and
data-quality checks.  Every step is a DataFrame function, so Catalyst plans,
prunes and distributes the work.
"""

from freight_signals.config import StrainConfig

__all__ = ["StrainConfig"]
