"""Jobs over the source tables. Each job is a function of ``(spark, root)``, where ``root`` is
the folder holding the Parquet source tables, and returns a DataFrame.

Where a job's result can be stated in plain SQL, the module also holds that SQL as a
constant named after the job; it reads the source tables as views under their own names
and serves as an independent check of the Spark job.
"""
