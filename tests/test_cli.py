"""The command-line runner lists the jobs and writes a job's result."""

from __future__ import annotations

import tempfile

from dockflow.__main__ import main
from dockflow.plans import JOBS


def test_list_names_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.split()
    assert listed == sorted(JOBS) and "system_summary" in listed


def test_job_result_is_written(spark, root_small):
    out = tempfile.mkdtemp(prefix="dockflow-cli-") + "/summary"
    main(["summary_panel", root_small, "--out", out])
    written = spark.read.parquet(out)
    assert written.count() == JOBS["summary_panel"](spark, root_small).count() > 0
