"""Variant call analytics: clinical significance, call quality and threshold sensitivity."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, inline, when

from wardlake.cleaning.reliable_calls import DEFAULT_CALL_RULE, ReliableCallRule
from wardlake.operators.joins import broadcast_if_small

# Clinical significance labels, matched exactly.
PATHOGENIC = ("Pathogenic", "Likely Pathogenic")
BENIGN = ("Benign", "Likely Benign")

# Composite key that identifies a variant across calls.
VARIANT_KEY = ("chromosome", "position", "ref_allele", "alt_allele")

SWEEP_DEPTHS = (10, 20, 30, 50, 100)
SWEEP_FREQUENCY_BANDS = ((0.02, 0.98), (0.05, 0.95), (0.1, 0.9))


def is_classified_pathogenic() -> Column:
    """Return a predicate that matches calls classified as pathogenic or likely pathogenic."""
    return col("clinical_significance").isin(*PATHOGENIC)


def get_quality_scatter_points(variants: DataFrame) -> DataFrame:
    """Return each call's read depth and allele frequency, with an ``is_pathogenic`` flag.

    The flag is for plotting and deliberately uses a loose substring match on the clinical
    significance, so it is also true for 'Non-pathogenic'.
    """
    return variants.selectExpr(
        "variant_id",
        "read_depth",
        "allele_frequency",
        "contains(lower(clinical_significance), 'pathogenic') AS is_pathogenic",
    )


def compute_quality_histogram(variants: DataFrame) -> DataFrame:
    """Count calls in 2D bins of 10 reads by 0.05 allele frequency.

    Read depths of 1,000 or more fall into the last depth bin.
    """
    return (
        get_quality_scatter_points(variants)
        .groupBy(
            expr("int(floor(least(read_depth / 10, 100))) AS depth_bin"),
            expr("int(floor(20 * allele_frequency)) AS frequency_bin"),
        )
        .agg(
            expr("count(*) AS variant_count"),
            expr("count_if(is_pathogenic) AS pathogenic_count"),
        )
    )


def sweep_thresholds(
    calls: DataFrame,
    genes: DataFrame,
    min_depths: Sequence[int] = SWEEP_DEPTHS,
    frequency_bands: Sequence[tuple[float, float]] = SWEEP_FREQUENCY_BANDS,
) -> DataFrame:
    """Count passing calls, their pathogenic subset and at-risk patients per depth and band.

    ``calls`` must be deduplicated but not filtered for reliability. All threshold combinations are
    evaluated in one pass, and only the few pathogenic calls in tracked genes are grouped by patient.
    """
    tracked_genes = broadcast_if_small(
        genes.selectExpr("gene", "true AS is_tracked").distinct()
    )
    is_pathogenic = is_classified_pathogenic()
    patient_aggs, total_aggs = [], []
    for i, (min_depth, (min_frequency, max_frequency)) in enumerate(
        product(min_depths, frequency_bands)
    ):
        rule = ReliableCallRule(
            read_depth_min=min_depth,
            allele_frequency_min=min_frequency,
            allele_frequency_max=max_frequency,
        )
        is_reliable = rule.meets_thresholds()
        patient_aggs.append(count_if(is_reliable).alias(f"reliable_{i}"))
        patient_aggs.append(
            count_if(is_reliable & is_pathogenic).alias(f"pathogenic_{i}")
        )
        total_aggs.append(
            f"""struct(
            {min_depth} AS min_depth, {min_frequency}D AS min_frequency, {max_frequency}D AS max_frequency,
            coalesce(sum(reliable_{i}), 0) AS reliable_count,
            coalesce(sum(pathogenic_{i}), 0) AS pathogenic_count,
            count_if(candidate IS NOT NULL AND pathogenic_{i} > 0) AS risk_patient_count)"""
        )
    return (
        calls.filter(DEFAULT_CALL_RULE.is_annotated())
        .join(tracked_genes, "gene", "left")
        .groupBy(
            when(is_pathogenic & col("is_tracked"), col("patient_id")).alias(
                "candidate"
            )
        )
        .agg(*patient_aggs)
        .selectExpr(f"array({', '.join(total_aggs)}) AS settings")
        .select(inline("settings"))
    )
