"""DataFrame -> DataFrame building blocks.  They take column names and parameters and
return lazy DataFrames, so the same operator serves a table, a stream or a
``foreachBatch`` body."""
