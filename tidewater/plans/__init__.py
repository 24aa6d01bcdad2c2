"""Ready-made jobs bound to concrete tables.

Each public function takes ``(spark, data_dir)`` -- the folder holding the
Parquet tables -- and returns a DataFrame.  Jobs that write (extracts,
topics, sink tables, stream outputs) write below the session's checkpoint
folder and return what they wrote, read back.  Where a job's result can be
stated in SQL, the module carries that SQL as a constant next to it; the
tests compare the two.
"""
