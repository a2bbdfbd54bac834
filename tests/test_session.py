"""Session helpers: the shared folder fallback and size-checked broadcasts."""

from __future__ import annotations

import tempfile

from deskpulse.session import broadcast_if_small, prepare_session, run_dir, shared_dir


def test_shared_dir_from_setting_or_warehouse(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == configured.rstrip("/")
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(shared_dir(spark))


def test_shared_dir_falls_back_to_warehouse():
    import os
    import subprocess
    import sys

    # A separate process whose Spark reads no defaults file, so no checkpoint folder is set.
    conf_dir, warehouse = tempfile.mkdtemp(), tempfile.mkdtemp()
    code = (
        "from pyspark.sql import SparkSession\n"
        "from deskpulse.session import shared_dir\n"
        f"s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false')"
        f".config('spark.sql.warehouse.dir', '{warehouse}').getOrCreate()\n"
        "print(shared_dir(s))\n"
        "print(s.sparkContext._jsc.sc().getCheckpointDir().isDefined())\n"
    )
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir)
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300, env=env,
                         cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    assert out.returncode == 0, out.stderr[-2000:]
    lines = out.stdout.strip().splitlines()
    assert lines[-2] == f"{warehouse}/_deskpulse_checkpoints" and lines[-1] == "True"


def test_groups_of_a_union_are_whole(spark):
    prepare_session(spark)
    one, other = (spark.range(n).repartition(8, "id") for n in (100, 50))
    assert one.union(other).groupBy("id").count().count() == 100


def test_broadcast_only_below_the_bound(spark):
    small = spark.range(10)
    assert "broadcast" in str(broadcast_if_small(small, 10)._jdf.queryExecution().logical()).lower()
    assert broadcast_if_small(small, 9) is small


def test_prepare_session_turns_off_estimated_broadcasts(spark):
    prepare_session(spark)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
