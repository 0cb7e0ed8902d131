"""Tests for sharing a SparkSession between threads."""

import time
from functools import partial

import pytest

from wardlake.session import run_concurrently, temporary_settings


def test_concurrent_overrides_restore_original_config(spark):
    original_conf = spark.conf.getAll

    def override_shuffle_partitions(num_partitions):
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions), "a.b": "c"}
        ):
            time.sleep(num_partitions / 50)
            return int(spark.conf.get("spark.sql.shuffle.partitions"))

    assert run_concurrently(
        spark, [partial(override_shuffle_partitions, n) for n in (1, 2, 3)]
    ) == [1, 2, 3]
    assert spark.conf.getAll == original_conf


def test_run_concurrently_waits_for_remaining_jobs_before_raising(spark):
    finished = []

    def run_slow_job():
        time.sleep(0.2)
        finished.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_job])
    assert finished
