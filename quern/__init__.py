"""quern: text statistics, keyed aggregation, ranking, multi-format ETL and stream
analytics, written as plain PySpark DataFrame / SQL / Structured Streaming jobs.

Subpackages
-----------
functions  column expressions (tokenising, strict integer parsing, record parsers)
operators  DataFrame -> DataFrame building blocks (counts, joins, ranking, extensions)
sources    readers and writers: text, JSON, Parquet, catalog tables, JDBC
plans      end-to-end batch jobs over the raw tables
streaming  Structured Streaming jobs: parsing, filtering, windows, running state
"""

__version__ = "0.1.0"
