"""Session helpers: sizing for large inputs and the shared work folder."""

from __future__ import annotations

import os
import subprocess
import sys

from ledgerspark.session import checkpoint_root, scale_settings, work_dir


def test_scale_settings_size_partitions_to_the_input():
    small = scale_settings(10 * 1024 ** 2)
    assert small["spark.sql.shuffle.partitions"] == "8"
    big = scale_settings(100 * 1024 ** 4)
    assert int(big["spark.sql.shuffle.partitions"]) == 100_000
    mid = scale_settings(1024 ** 4)
    assert int(mid["spark.sql.shuffle.partitions"]) == 4096
    assert int(mid["spark.sql.adaptive.advisoryPartitionSizeInBytes"]) == 128 * 1024 ** 2


def test_work_dirs_are_fresh_folders_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert os.path.isdir(a.removeprefix("file:"))


def test_writing_jobs_run_in_a_new_process_without_a_checkpoint_folder(small_dir, scratch):
    code = ("import sys; from ledgerspark import build_session; from ledgerspark.plans import exports;"
            "print('rows', exports.report_single_csv_export(build_session(master='local[2]', shuffle_partitions=2), sys.argv[1]).count())")
    env = {k: v for k, v in os.environ.items() if k != "SPARK_CONF_DIR"} | {"SPARK_CONF_DIR": scratch, "PYTHONPATH": os.getcwd()}
    done = subprocess.run([sys.executable, "-c", code, small_dir], env=env, capture_output=True, text=True, timeout=240)
    assert "rows" in done.stdout, done.stderr[-2000:]
