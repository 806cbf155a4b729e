"""End-to-end jobs. Each takes a SparkSession and the folder of input tables
and returns a lazy DataFrame (jobs that write also leave their output there)."""
