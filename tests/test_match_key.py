"""Tests for null-safe joins on record IDs."""

import re

from tests.test_physical_plans import get_physical_plan
from wardlake.operators.joins import join_null_safe


def test_null_safe_join_sorts_by_key_hash_and_matches_null_keys(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = spark.createDataFrame(
        [("LR00000001", 1), ("LR00000002", 2), (None, 3)], ["id", "n"]
    )
    right_df = spark.createDataFrame([("LR00000002", 20), (None, 30)], ["id", "m"])
    joined_df = join_null_safe(left_df, right_df, "id", "left")
    assert re.findall(r"Sort \[(\w+)", get_physical_plan(joined_df)) == [
        "xxhash64",
        "xxhash64",
    ]
    assert {row.n: row.m for row in joined_df.collect()} == {1: None, 2: 20, 3: 30}
