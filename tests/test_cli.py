"""The command-line runner finds the jobs and writes a result."""

import os

from tidewater.__main__ import jobs, main


def test_run_writes_parquet(spark, data_root, scratch):
    assert main(["count_questions_2008_2009", os.path.join(data_root, "sf0.001"), scratch]) == 0
    assert spark.read.parquet(scratch).count() == 1
