"""Datasets for the six standard charts. Rendering is left to a plotting tool."""

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import chapters, demographics, genomics, labs
from wardlake.functions.dates import DEFAULT_AS_OF
from wardlake.operators.joins import union_all
from wardlake.plans.summary import (
    METRICS_TABLE,
    analytics_summary,
    read_summary_section,
)
from wardlake.session import run_concurrently
from wardlake.storage.lake import LAB_RESULTS, PATIENT_MASTER, VARIANTS, Lake
from wardlake.storage.table import Table


@dataclass(frozen=True)
class Chart:
    """A chart's dataset and the column summed as a control total for completeness checks."""

    name: str
    rows: Callable[[Lake, dt.date], DataFrame]
    control_column: str

    def table(self, lake: Lake) -> Table:
        """Return the table that stores the chart's dataset."""
        return lake.consumption("charts", self.name)


def _read_registered_patients(lake: Lake) -> DataFrame:
    return lake.refined(PATIENT_MASTER).read().filter("has_patient_demographics")


def _build_age_histogram(lake: Lake, as_of: dt.date) -> DataFrame:
    return demographics.compute_age_histogram(_read_registered_patients(lake), as_of)


def _build_chapter_frequency(lake: Lake, _: dt.date) -> DataFrame:
    counts_df = read_summary_section(
        lake, "chapters", "chapter_name", "diagnosis_count"
    )
    return chapters.with_frequency_rank(
        counts_df.selectExpr(
            "chapter_name", "bigint(diagnosis_count) AS diagnosis_count"
        )
    )


def _build_lab_box_plots(lake: Lake, _: dt.date) -> DataFrame:
    return labs.compute_five_point_summary(
        read_summary_section(lake, "lab_statistics", "test_name", *labs.PERCENTILES)
    )


def _build_call_quality_points(lake: Lake, _: dt.date) -> DataFrame:
    return genomics.get_quality_scatter_points(lake.refined(VARIANTS).read())


def _build_site_shares(lake: Lake, _: dt.date) -> DataFrame:
    counts_df = read_summary_section(lake, "sites", "site", "patient_count")
    return demographics.with_site_percentages(
        counts_df.selectExpr("site", "bigint(patient_count) AS patient_count")
    )


def _build_age_correlations(lake: Lake, as_of: dt.date) -> DataFrame:
    return labs.compute_age_correlations(
        _read_registered_patients(lake), lake.refined(LAB_RESULTS).read(), as_of
    )


CHARTS = (
    Chart("age_histogram", _build_age_histogram, "patient_count"),
    Chart("chapter_frequency", _build_chapter_frequency, "diagnosis_count"),
    Chart("key_lab_five_point_summary", _build_lab_box_plots, "median"),
    Chart("variant_quality_points", _build_call_quality_points, "read_depth"),
    Chart("site_comparison", _build_site_shares, "patient_count"),
    Chart("age_lab_correlation", _build_age_correlations, "pair_count"),
)


def export_charts(
    spark: SparkSession, lake_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Overwrite an existing lake's chart datasets; return their row counts and control totals."""
    lake = Lake.at(spark, lake_dir)

    def export_chart(chart: Chart) -> DataFrame:
        table = chart.table(lake)
        table.replace(chart.rows(lake, as_of))
        return table.read().selectExpr(
            f"'{chart.name}' AS chart",
            "count(*) AS row_count",
            f"double(coalesce(sum({chart.control_column}), 0)) AS control_total",
        )

    return union_all(
        run_concurrently(spark, [partial(export_chart, chart) for chart in CHARTS])
    )


def chart_data_export(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Run ``export_charts``, first building the refined tables and summary if any are missing."""
    lake = Lake.at(spark, lake_dir)
    refined_tables = map(lake.refined, (PATIENT_MASTER, LAB_RESULTS, VARIANTS))
    if not all(
        table.is_complete()
        for table in (*refined_tables, lake.consumption(METRICS_TABLE))
    ):
        analytics_summary(spark, source_dir, lake.root, as_of)
    return export_charts(spark, lake.root, as_of)
