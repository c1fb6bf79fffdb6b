"""dockyard: a Spark-native intake engine for a retail store's data files.

Files of products, orders and order items land in a storage bucket.  dockyard
gates them (route by folder, pick the reader by suffix, check the header),
quarantines bad files, deduplicates, validates and types the rows, upserts them
by key into curated Parquet tables, archives the inputs, keeps an audit trail
and registers the tables for Spark SQL -- in batch or as notifications stream
in.  Every step is a DataFrame transformation planned by Catalyst.
"""

__version__ = "0.1.0"
