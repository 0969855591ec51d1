"""The command-line runner writes a job's result where it is told."""

from __future__ import annotations

import os

from thermograph.__main__ import main


def test_cli_writes_a_job_result(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "ranking")
    main(["warming_ranking", os.path.join(data_root, "sf0.001"), "--output", out])
    written = spark.read.parquet(out)
    assert written.columns == ["position", "name", "delta_temp"]
    assert written.count() > 0
