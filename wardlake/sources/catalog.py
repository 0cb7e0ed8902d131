"""Catalog of the expected input datasets and their declared schemas."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SUPPORTED_FORMATS = ("csv", "json", "parquet")

# A row's input position and arrival time. Rows with the same row_seq are replayed duplicates.
# Readers derive both columns from file metadata when a dataset does not include them.
LINEAGE_TYPES = {"row_seq": LongType(), "received_at": TimestampNTZType()}
LINEAGE_COLUMNS = tuple(LINEAGE_TYPES)


@dataclass(frozen=True)
class Dataset:
    """A dataset's name and schema. Column names match the source files; tables use lowercase."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        """The names of the required columns."""
        return [name for name in self.schema.names if name not in self.optional]

    @property
    def table_schema(self) -> StructType:
        """The table schema: declared columns in lowercase, followed by the lineage columns."""
        return StructType(
            [*_lowercase_field_names(self.schema), *_struct(*LINEAGE_TYPES.items())]
        )


def _lowercase_field_names(data_type: DataType) -> DataType:
    if not isinstance(data_type, StructType):
        return data_type
    return _struct(
        *(
            (field.name.lower(), _lowercase_field_names(field.dataType))
            for field in data_type
        )
    )


def _struct(*columns: str | tuple[str, DataType]) -> StructType:
    """Build a schema from column names or (name, type) pairs. The default type is string."""
    typed_columns = (
        (column, StringType()) if isinstance(column, str) else column
        for column in columns
    )
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_columns]
    )


ALPHA_PATIENTS = Dataset(
    "site_alpha_patients",
    _struct(
        "patient_id",
        "first_name",
        "last_name",
        "date_of_birth",
        "sex",
        "blood_group",
        "admission_dt",
        "discharge_dt",
        "contact_phone",
        "contact_email",
        "site",
    ),
)
BETA_PATIENTS = Dataset(
    "site_beta_patients",
    _struct(
        "patientID",
        ("name", _struct("given", "family")),
        "birthDate",
        "gender",
        "bloodType",
        ("encounter", _struct("admissionDate", "dischargeDate", "facility")),
        ("contact", _struct("phone", "email")),
    ),
)
LAB_RESULTS = Dataset(
    "site_gamma_lab_results",
    _struct(
        "lab_result_id",
        "patient_ref",
        "site_name",
        "test_name",
        "test_value",
        "test_unit",
        "collection_date",
        "ordering_physician",
    ),
)
DIAGNOSES = Dataset(
    "diagnoses_icd10",
    _struct(
        "diagnosis_id",
        "patient_id",
        "icd10_code",
        "diagnosis_date",
        "is_primary",
        "severity",
        "status",
        "notes",
    ),
)
MEDICATIONS = Dataset(
    "medications_log",
    _struct(
        "medication_id",
        "patient_id",
        "medication_name",
        "dosage",
        "route",
        "frequency",
        "start_date",
        "end_date",
        "status",
    ),
    optional=("dosage",),
)
VARIANTS = Dataset(
    "genomics_variants",
    _struct(
        "variant_id",
        "patient_ref",
        "gene",
        "chromosome",
        ("position", LongType()),
        "ref_allele",
        "alt_allele",
        "variant_type",
        ("allele_frequency", DoubleType()),
        ("read_depth", DoubleType()),
        "clinical_significance",
        ("sample_date", TimestampNTZType()),
    ),
)
NOTES = Dataset(
    "clinical_notes_metadata",
    _struct(
        "note_id",
        "patient_id",
        "note_date",
        "note_type",
        "author",
        "word_count",
        "is_addendum",
        "parent_note_id",
    ),
    optional=("patient_id", "note_type", "author", "word_count", "parent_note_id"),
)
SOURCE_DATASETS = (
    ALPHA_PATIENTS,
    BETA_PATIENTS,
    LAB_RESULTS,
    DIAGNOSES,
    MEDICATIONS,
    VARIANTS,
    NOTES,
)
# A third site, with manually entered dates. Only its own refine job reads it.
DELTA_PATIENTS = Dataset("site_delta_patients", ALPHA_PATIENTS.schema)

LAB_RANGES = Dataset(
    "lab_test_ranges",
    _struct(
        "test_name",
        "unit",
        ("normal_low", DoubleType()),
        ("normal_high", DoubleType()),
        ("critical_low", DoubleType()),
        ("critical_high", DoubleType()),
    ),
    optional=("unit", "normal_low", "normal_high"),
)
GENES = Dataset(
    "gene_reference",
    _struct(
        "gene",
        "full_name",
        ("associated_cancers", ArrayType(StringType())),
        "chromosome",
    ),
    optional=("full_name", "chromosome"),
)
CHAPTERS = Dataset("icd10_chapters", _struct("code_range", "chapter_name"))
REFERENCE_DATASETS = (LAB_RANGES, GENES, CHAPTERS)

# In JSON, each is a single object keyed by its first column instead of an array of records.
KEYED_DATASETS = (LAB_RANGES, GENES)

# Small files from external clinics, one row per delivered file version.
DELIVERED_FILES = Dataset("source_files", _struct("file_path", "content"))
