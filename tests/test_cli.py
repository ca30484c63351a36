"""The command-line runner."""

import contextlib
import io
import os
import tempfile

from rentscope.__main__ import main


def run(argv):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        code = main(argv)
    return code, out.getvalue()


def test_lists_jobs_with_descriptions():
    code, text = run(["--list"])
    lines = dict(line.split(None, 1) for line in text.splitlines())
    assert code == 0 and "monthly_collections" in lines and "property_scorecard" in lines
    assert all(desc.strip() for desc in lines.values())


def test_writes_a_job_result(spark, small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "monthly")
    code, _ = run(["monthly_collections", small, "--out", out, "--master", "local[2]"])
    assert code == 0
    assert spark.read.parquet(out).count() == 42
