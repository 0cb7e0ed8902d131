"""Reports on reliable variant calls."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import genomics
from wardlake.models.pathogenicity import predict_pathogenicity
from wardlake.operators.sketches import frequent_keys, stratified_sample
from wardlake.tables import open_tables


def variant_quality_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reliable call's read depth and allele frequency for the quality scatter plot."""
    return genomics.get_quality_scatter_points(open_tables(spark, data_dir).variants())


def variant_quality_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of variant quality, for cohorts too large for a scatter plot."""
    return genomics.compute_quality_histogram(open_tables(spark, data_dir).variants())


def sample_variant_quality_points(
    spark: SparkSession, data_dir: str, per_stratum: int = 500
) -> DataFrame:
    """Return a deterministic, weighted sample of quality points, stratified by pathogenicity."""
    points_df = variant_quality_points(spark, data_dir)
    return stratified_sample(points_df, "is_pathogenic", "variant_id", per_stratum)


def approx_recurrent_variants(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Return variants that make up at least ``share`` of reliable calls, with estimated counts."""
    recurrent_df = frequent_keys(
        open_tables(spark, data_dir).variants(), genomics.VARIANT_KEY, share
    )
    return recurrent_df.withColumnRenamed("approx_count", "approx_call_count")


def predict_variant_pathogenicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reliable call for pathogenicity, to prioritize uncertain variants for review."""
    return predict_pathogenicity(open_tables(spark, data_dir).variants())
