"""Map ICD-10 diagnosis codes to chapters by code range and compute chapter-level metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    lit,
    regexp_replace,
    regexp_substr,
    row_number,
    split,
    transform,
    upper,
)

from wardlake.functions.dates import year_label
from wardlake.functions.text import collect_sorted_set
from wardlake.operators.grouping import aggregate_per_id

UNMAPPED = "Unmapped"

# A HyperLogLog sketch with 2^14 registers estimates distinct counts with a 0.8% standard error.
_SKETCH_PRECISION = 14


def code_prefix(code: Column) -> Column:
    """Extract the leading letter and two digits, ignoring case and punctuation; null if absent."""
    normalized_code = regexp_replace(upper(code), "[^A-Z0-9]", "")
    return regexp_substr(normalized_code, lit(r"^[A-Z]\d\d"))


def normalize_chapter_ranges(chapters: DataFrame) -> DataFrame:
    """Rewrite ranges ending in a letter (O00-O9A to O00-O99), which otherwise match nothing."""
    normalized_range = regexp_replace("code_range", r"(?<=-[A-Z]\d)[A-Z]$", "9")
    return chapters.withColumn("code_range", normalized_range)


def with_chapters(diagnoses: DataFrame, chapters: DataFrame) -> DataFrame:
    """Add ``code_prefix``, ``is_mapped`` (whether it falls in a range) and ``chapter_name``."""
    # Always safe to broadcast: the lookup has at most 26 * 100 prefixes.
    lookup = broadcast(_build_prefix_lookup(chapters))
    return (
        diagnoses.withColumn("code_prefix", code_prefix(col("icd10_code")))
        .join(lookup, "code_prefix", "left")
        .withColumns(
            {
                "is_mapped": expr("_chapter IS NOT NULL"),
                "chapter_name": coalesce("_chapter", lit(UNMAPPED)),
            }
        )
        .drop("_chapter")
    )


def count_diagnoses_by_chapter(mapped_diagnoses: DataFrame) -> DataFrame:
    """Count diagnoses per chapter."""
    return mapped_diagnoses.groupBy("chapter_name").agg(
        expr("count(*) AS diagnosis_count")
    )


def with_frequency_rank(chapter_counts: DataFrame) -> DataFrame:
    """Rank chapters by descending diagnosis count, breaking ties by name.

    Expects ``count_diagnoses_by_chapter`` output, which has at most one row per code prefix, so
    the unpartitioned window stays small.
    """
    rank_window = Window.orderBy(desc("diagnosis_count"), "chapter_name")
    return chapter_counts.withColumn("frequency_rank", row_number().over(rank_window))


def collect_chapters_per_patient(mapped_diagnoses: DataFrame) -> DataFrame:
    """Collect each patient's distinct chapters into a sorted array."""
    return aggregate_per_id(
        mapped_diagnoses,
        "patient_id",
        collect_sorted_set("chapter_name").alias("chapter_names"),
    )


def find_comorbidity_pairs(mapped_diagnoses: DataFrame) -> DataFrame:
    """Return pairs of chapters that co-occur in patients, with patient counts and lift.

    Patients are pre-aggregated by distinct chapter set, and pairs are generated within each set.
    The chapter lookup bounds both the set size and the input to the window functions.
    """
    valid_diagnoses = mapped_diagnoses.filter(
        f"patient_id IS NOT NULL AND chapter_name != '{UNMAPPED}'"
    )
    chapter_sets = (
        collect_chapters_per_patient(valid_diagnoses)
        .groupBy(expr("chapter_names AS names"))
        .count()
    )
    # Self-pairs (j = 0) give the patient count per chapter. The first pair of each set
    # (i = 0, j = 0) counts that set's patients once for the overall total.
    pair_counts = (
        chapter_sets.selectExpr("*", "posexplode(names) AS (i, chapter_a)")
        .selectExpr(
            "*", "posexplode(slice(names, i + 1, size(names))) AS (j, chapter_b)"
        )
        .groupBy("chapter_a", "chapter_b")
        .agg(
            expr("sum(count) AS patient_count"),
            expr("sum(count) FILTER (WHERE j = 0) AS chapter_patients"),
            expr("sum(count) FILTER (WHERE i = 0 AND j = 0) AS set_patients"),
        )
    )
    return (
        pair_counts.selectExpr(
            "chapter_a",
            "chapter_b",
            "patient_count",
            "sum(chapter_patients) OVER (PARTITION BY chapter_a) AS patients_a",
            "sum(chapter_patients) OVER (PARTITION BY chapter_b) AS patients_b",
            "sum(set_patients) OVER () AS patients",
        )
        .filter("chapter_a != chapter_b")
        .withColumn("lift", expr("patient_count / patients_a * patients / patients_b"))
        .drop("patients")
    )


def find_unmapped_codes(mapped_diagnoses: DataFrame) -> DataFrame:
    """Return codes that match no range, with the reason and their diagnosis and patient counts."""
    reason_sql = """
        CASE WHEN icd10_code IS NULL THEN 'missing'
             WHEN code_prefix IS NULL THEN 'malformed'
             ELSE 'no_range'
        END AS reason"""
    return (
        mapped_diagnoses.filter("NOT is_mapped")
        .groupBy("icd10_code", "code_prefix", expr(reason_sql))
        .agg(
            expr("count(*) AS diagnosis_count"),
            expr("count(DISTINCT patient_id) AS patient_count"),
        )
    )


def estimate_distinct_patients(mapped_diagnoses: DataFrame) -> DataFrame:
    """Estimate distinct patients per chapter and year, merging HLL sketches for an 'all' rollup."""
    yearly_sketches = (
        mapped_diagnoses.filter("patient_id IS NOT NULL")
        .groupBy("chapter_name", year_label("diagnosis_date").alias("year"))
        .agg(
            expr("count(*) AS diagnoses"),
            hll_sketch_agg("patient_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    return (
        yearly_sketches.withColumn(
            "diagnosis_year", expr("explode(array(year, 'all'))")
        )
        .groupBy("chapter_name", "diagnosis_year")
        .agg(
            expr("sum(diagnoses) AS diagnosis_count"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_patient_count"),
        )
    )


def _build_prefix_lookup(chapters: DataFrame) -> DataFrame:
    """Expand code ranges to one row per prefix, so a hash join can replace a range join.

    Where ranges overlap, the one with the highest ``row_seq`` takes precedence.
    """
    bounds = transform(split("code_range", "-"), code_prefix)
    ordinals = transform(
        bounds, lambda bound: F.ascii(bound) * 100 + bound.substr(2, 2).cast("int")
    )
    sequence_sql = "IF(size(ends) = 2 AND ends[0] <= get(ends, 1), sequence(ends[0], ends[1]), NULL)"
    return (
        chapters.withColumn("ends", ordinals)
        .withColumn("ordinal", explode(expr(sequence_sql)))
        .groupBy(
            expr("chr(ordinal DIV 100) || lpad(ordinal % 100, 2, '0') AS code_prefix")
        )
        .agg(expr("max_by(chapter_name, row_seq) AS _chapter"))
    )
