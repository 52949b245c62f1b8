"""Built-in jobs for a web shop's data exports and the logs of its database fleet.

Each job takes a SparkSession and the directory of input tables, and returns a DataFrame.
Jobs that write tables also take ``out_dir``, which defaults to a new directory per run under
``spark.checkpoint.dir``. Rerunning with the same ``out_dir`` resumes an interrupted run.
"""
