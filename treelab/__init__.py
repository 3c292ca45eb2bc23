"""Decision-tree analytics on tabular data with the Spark DataFrame and pyspark.ml APIs."""
