"""chatlens: monthly analytics for customer-support chat exports on Apache Spark.

Load chat exports into one canonical typed table (``chatlens.sources``), compute
reports as DataFrame functions (``chatlens.operators``) and publish them as Parquet
per client and month (``chatlens.plans``).
"""

__version__ = "0.1.0"
