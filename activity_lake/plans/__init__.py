"""Jobs over the raw tables of one source folder.

Each public job takes a SparkSession and the folder holding the landed raw
tables (`activity_records.parquet`, ...) and returns a DataFrame. Jobs that
write tables write them under the lake folder of that source, inside the
cluster's shared `spark.checkpoint.dir`.
"""
