"""End-to-end jobs. Each job function takes a SparkSession and the folder of the
landed tables and returns a DataFrame; jobs that write take or create their
output folders under the session's shared folder."""
