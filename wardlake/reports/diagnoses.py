"""Reports on diagnoses and their ICD-10 chapters."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics import chapters
from wardlake.tables import open_tables


def diagnosis_chapter_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each diagnosis to its ICD-10 chapter by code range, or to 'Unmapped' if none matches."""
    return _read_diagnoses_with_chapters(spark, data_dir).select(
        "diagnosis_id", "patient_id", "icd10_code", "code_prefix", "chapter_name"
    )


def chapter_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank chapters by diagnosis count."""
    return chapters.with_frequency_rank(
        chapters.count_diagnoses_by_chapter(
            _read_diagnoses_with_chapters(spark, data_dir)
        )
    )


def patient_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chapters in which each patient has a diagnosis."""
    return chapters.collect_chapters_per_patient(
        _read_diagnoses_with_chapters(spark, data_dir)
    )


def chapter_comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of chapters that co-occur in the same patients, with their lift."""
    return chapters.find_comorbidity_pairs(
        _read_diagnoses_with_chapters(spark, data_dir)
    )


def unmapped_diagnosis_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List diagnosis codes that match no chapter, so the codes or ranges can be corrected."""
    return chapters.find_unmapped_codes(_read_diagnoses_with_chapters(spark, data_dir))


def approx_patients_per_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count per chapter, by year and across all years."""
    return chapters.estimate_distinct_patients(
        _read_diagnoses_with_chapters(spark, data_dir)
    )


def _read_diagnoses_with_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    return chapters.with_chapters(tables.diagnoses(), tables.chapters())
