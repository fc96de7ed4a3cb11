"""Where jobs put their output when the caller names no folder."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from touchline import workspace

SCRIPT = """
import sys
from pyspark.sql import SparkSession
from touchline.workspace import ensure_checkpoint_dir
builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
if len(sys.argv) > 1:
    builder = builder.config("spark.checkpoint.dir", sys.argv[1])
spark = builder.getOrCreate()
print("ROOT=" + ensure_checkpoint_dir(spark))
"""


def _root(*args: str) -> str:
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(workspace.__file__))))
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT, *args], capture_output=True, text=True, timeout=300, env=env, check=True
    ).stdout
    return next(line for line in out.splitlines() if line.startswith("ROOT="))[5:]


def test_local_session_without_a_setting_gets_a_temporary_folder():
    root = _root()
    assert "touchline-checkpoints-" in root or "checkpoint" in root


def test_configured_checkpoint_folder_is_used():
    configured = tempfile.mkdtemp(prefix="touchline-configured-")
    assert configured in _root(configured)


def test_fresh_folders_are_new_and_under_the_checkpoint_directory(spark):
    first, second = workspace.fresh_folder(spark, "x"), workspace.fresh_folder(spark, "x")
    root = workspace.checkpoint_root(spark)
    assert first != second and first.startswith(root) and not workspace.path_exists(spark, first)
