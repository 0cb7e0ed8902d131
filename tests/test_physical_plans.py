"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from wardlake.cleaning import recipes
from wardlake.cleaning.cells import clean
from wardlake.operators import joins
from wardlake.operators.sketches import stratified_sample
from wardlake.reports import diagnoses, patients, risk
from wardlake.sources.folder import SourceFolder
from wardlake.tables import open_tables


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def only_deliberate_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def test_partial_deduplication_runs_before_the_only_shuffle(spark, odd_sources):
    plan = get_physical_plan(open_tables(spark, odd_sources).lab_results())
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert "Python" not in plan


def test_unused_columns_are_pruned(spark, odd_sources):
    plan = get_physical_plan(patients.patient_diagnosis_summary(spark, odd_sources))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert "icd10_code" in read_schema
    assert not re.search("notes|severity|received_at", read_schema)


def test_patient_master_scans_each_source_once_without_joins(spark, odd_sources):
    plan = get_physical_plan(open_tables(spark, odd_sources).patient_master())
    assert plan.count("FileScan") == 6
    assert "Join " not in plan


@pytest.mark.parametrize(
    "report",
    [diagnoses.chapter_frequency, risk.high_risk_diabetes, risk.high_risk_oncology],
)
def test_lookups_are_broadcast_hash_joins(spark, odd_sources, report):
    assert re.findall(r"\w+Join\b", get_physical_plan(report(spark, odd_sources))) == [
        "BroadcastHashJoin"
    ]


def test_large_lookup_is_not_broadcast(spark, odd_sources, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(
        risk.high_risk_diabetes(spark, odd_sources)
    )


def test_skew_join_splits_hot_key_between_aggregations_on_the_join_key(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS patient", "xxhash64(id) AS reading"
    )
    patients_df = spark.range(90_000).selectExpr("id DIV 2 AS patient").distinct()
    max_readings_df = (
        joins.join_skewed(facts_df, patients_df, "patient")
        .groupBy("patient")
        .agg(F.max("reading"))
    )
    assert len(max_readings_df.collect()) == 30_001
    assert "skew=true" in get_physical_plan(max_readings_df)


def test_larger_source_still_uses_a_single_shuffle(spark, data_root):
    assert (
        get_physical_plan(open_tables(spark, data_root / "sf0.1").lab_results()).count(
            "Exchange"
        )
        == 1
    )


def test_cleaning_and_audit_normalize_unicode_once_per_field(spark, odd_sources):
    recipe = recipes.LAB_RESULTS
    audited_df = clean(
        SourceFolder(spark, odd_sources).read(recipe.dataset), recipe, count_issues=True
    )
    assert get_physical_plan(audited_df).count("java_method(") == len(recipe.fields)


@pytest.mark.parametrize(
    "recipe", [recipes.LAB_RESULTS, recipes.DIAGNOSES, recipes.MEDICATIONS]
)
def test_cleaning_codegen_stays_within_jit_method_size_limit(
    spark, odd_sources, capsys, recipe
):
    raw_df = SourceFolder(spark, odd_sources).read(recipe.dataset)
    clean(raw_df, recipe, count_issues=True).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM interprets methods above this bytecode size instead of JIT-compiling them.
    assert max(map(int, method_sizes)) <= 8000


def test_large_stratified_sample_presamples_each_partition(spark):
    df = spark.range(10).selectExpr("id", "id < 3 AS rare")
    assert re.search(
        r"hashpartitioning\(rare\S+ _task",
        get_physical_plan(stratified_sample(df, "rare", "id", 2000)),
    )


def test_salted_lookup_balances_hot_key_across_partitions_without_aqe(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    skewed_df = spark.range(9000).selectExpr(
        "id AS node", "IF(id % 3 = 0, 0, id) AS reached"
    )
    lookup_df = spark.range(6000).selectExpr("id AS reached", "id + 1 AS next")
    joined_df = joins.lookup_salted(skewed_df, lookup_df, "reached", spread_by="node")
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count("*"), count("next")).collect()
    )
    assert max(row_count for _, row_count, _ in partition_counts) < 1.3 * 9000 / 8
    assert sum(match_count for *_, match_count in partition_counts) == 7000
