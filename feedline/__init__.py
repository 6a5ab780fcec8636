"""feedline: clean, deduplicate and land JSON event feeds with Spark.

Raw topic records (web hits, sales, social posts) are parsed against
declared schemas, bad records go to a dead-letter table with a reason,
good ones are cleaned, deduplicated by feed key, packed into one common
envelope and written as partitioned Parquet, in batch or with Structured
Streaming.  See README.md for the job catalogue.
"""

from feedline.spec import FEEDS, SALES, SOCIAL, WEB, FeedSpec, feed

__all__ = ["FEEDS", "SALES", "SOCIAL", "WEB", "FeedSpec", "feed"]
