"""ledgerloom: load multi-table bank export feeds into analytics tables with Spark.

The library splits text exports that hold many header- and footer-delimited
tables, types them against a registry of declared schemas (or detects the
types), writes them by overwrite or append, and builds the bank's reports,
change histories and streaming jobs on top of the loaded tables.  Every job is
a DataFrame plan; nothing is collected to the driver beyond small metadata.
"""

__all__ = ["registry"]
