"""Patient demographics: age, sex and site distributions.

Ages are aggregated in whole days. Their cardinality is bounded (about 213,000 values for the
accepted year range), so an exact median uses bounded memory regardless of the number of patients.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from wardlake.cleaning.recipes import UNKNOWN, UNKNOWN_SEX
from wardlake.functions.dates import DAYS_PER_YEAR, age_in_days, age_in_years

AGE_BINS = 30


def ages(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Return each patient's age in days and years, without filtering out implausible ages."""
    return patients.select(
        "patient_id",
        "date_of_birth",
        "sex",
        "site",
        age_in_days("date_of_birth", as_of).alias("age_days"),
        age_in_years("date_of_birth", as_of).alias("age_years"),
    )


def summarize_demographics(patients: DataFrame, as_of: dt.date) -> DataFrame:
    """Return one row with the patient count, age statistics to two decimals and counts by sex."""
    age_stats_sql = {
        "mean": "sum(age_days * count) / sum(count) FILTER (WHERE age_days IS NOT NULL)",
        "median": "percentile(age_days, 0.5, count)",
        "min": "min(age_days)",
        "max": "max(age_days)",
    }
    sex_codes = {"female": "F", "male": "M", "unknown_sex": UNKNOWN_SEX}
    counts = ages(patients, as_of).groupBy("age_days", "sex").count()
    return counts.selectExpr(
        "coalesce(sum(count), 0) AS total_patient_count",
        *(
            f"round({sql} / {DAYS_PER_YEAR}D, 2) AS age_{name}"
            for name, sql in age_stats_sql.items()
        ),
        *(
            f"coalesce(sum(count) FILTER (WHERE sex = '{code}'), 0) AS {name}_count"
            for name, code in sex_codes.items()
        ),
    )


def site_label() -> Column:
    """Return the hospital site for reporting, replacing nulls with ``UNKNOWN``."""
    return coalesce("site", lit(UNKNOWN)).alias("site")


def count_patients_by_site(patients: DataFrame) -> DataFrame:
    """Count patients per hospital site."""
    return patients.groupBy(site_label()).agg(expr("count(*) AS patient_count"))


def with_site_percentages(site_counts: DataFrame) -> DataFrame:
    """Add each site's percentage to ``count_patients_by_site`` output. Scans the input twice."""
    total = site_counts.agg(F.sum("patient_count")).scalar()
    return site_counts.withColumn(
        "patient_percent", expr("100 * patient_count") / total
    )


def compute_age_histogram(
    patients: DataFrame, as_of: dt.date, num_bins: int = AGE_BINS
) -> DataFrame:
    """Count patients per equal-width age bin, with the overall mean and median age.

    Empty bins are included, and the last bin includes the maximum age. If all ages are equal, the
    bins span one year centred on that age. Bins are assigned using integer arithmetic on days to
    avoid floating-point errors at bin edges.
    """
    age_counts = (
        ages(patients, as_of).dropna(subset="age_days").groupBy("age_days").count()
    )
    age_stats = age_counts.agg(
        expr("min(age_days) AS youngest"),
        expr("max(age_days) - min(age_days) AS span"),
        expr(f"sum(age_days * count) / sum(count) / {DAYS_PER_YEAR}D AS age_mean"),
        expr(f"percentile(age_days, 0.5, count) / {DAYS_PER_YEAR}D AS age_median"),
        expr("collect_list(struct(age_days, count)) AS days"),
    )
    bin_index_sql = f"IF(span = 0, {num_bins // 2}, least((day.age_days - youngest) * {num_bins} DIV span, {num_bins - 1}))"
    return (
        age_stats.filter("span IS NOT NULL")
        .selectExpr(
            "*",
            f"youngest / {DAYS_PER_YEAR}D - IF(span = 0, 0.5D, 0) AS origin",
            f"IF(span = 0, 1, span / {DAYS_PER_YEAR}D) / {num_bins} AS width",
            f"explode(sequence(0, {num_bins - 1})) AS bin_no",
        )
        .selectExpr(
            "bin_no",
            "origin + bin_no * width AS bin_start",
            "origin + (bin_no + 1) * width AS bin_end",
            f"aggregate(days, 0L, (n, day) -> n + IF({bin_index_sql} = bin_no, day.count, 0))"
            " AS patient_count",
            "age_mean",
            "age_median",
        )
    )
