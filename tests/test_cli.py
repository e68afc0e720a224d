"""The command-line runner shows a job's result."""

import os
import subprocess
import sys


def test_runs_a_job_from_the_command_line(data_root):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    result = subprocess.run(
        [sys.executable, "-m", "pulseboard", "kpi_summary", "--data", os.path.join(data_root, "sf0.001"), "--app", "tixhub"],
        cwd=repo,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "total" in result.stdout and "sessions" in result.stdout and "users" in result.stdout
