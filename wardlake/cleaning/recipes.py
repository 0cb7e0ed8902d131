"""Declarative column-level cleaning rules for each source."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto

from pyspark.sql import Column
from pyspark.sql.functions import lit

from wardlake.functions.dates import year_label
from wardlake.operators.dedup import DeduplicationRule
from wardlake.sources import catalog
from wardlake.sources.catalog import LINEAGE_COLUMNS, Dataset

# Defaults for missing values.
UNKNOWN = "Unknown"
UNKNOWN_STATE = "unknown"
UNKNOWN_SEX = "U"
NO_CONTACT = "Not Available"


class FieldType(Enum):
    """The target type that a value is parsed into after text normalization."""

    TEXT = auto()
    DATE = auto()
    DAY_FIRST_DATE = auto()
    FLAG = auto()
    NUMBER = auto()
    INTEGER = auto()


class UndeclaredColumnPolicy(Enum):
    """How to handle source columns that a recipe doesn't declare."""

    KEPT = auto()
    AUDITED_ONLY = auto()
    IGNORED = auto()


@dataclass(frozen=True)
class Field:
    """One output column: normalized, parsed, recoded, then filled with ``default`` where null.

    ``recode`` is a SQL expression with ``{0}`` as the placeholder for the parsed value. Day-first
    parsing applies only to dash-separated dates unless ``slash_day_first`` is set. ``free_form``
    enables fallback parsing for dates that match no fixed format.
    """

    name: str
    kind: FieldType = FieldType.TEXT
    source: tuple[str, ...] = ()
    recode: str | None = None
    default: str | None = None
    slash_day_first: bool = False
    free_form: bool = False

    @property
    def is_date(self) -> bool:
        """Whether the field is parsed into a timestamp."""
        return self.kind in (FieldType.DATE, FieldType.DAY_FIRST_DATE)

    @property
    def path(self) -> tuple[str, ...]:
        """The source column name, followed by the nested field name for struct columns."""
        return self.source or (self.name,)


@dataclass(frozen=True)
class DateOptions:
    """Date parsing overrides for columns given as ``column`` or ``dataset.column``.

    ``day_first`` columns are parsed day-first with both slash and dash separators. ``free_form``
    columns fall back to best-effort parsing for values that match no fixed format.
    """

    day_first: Collection[str] = ()
    free_form: Collection[str] = ()

    def __post_init__(self) -> None:
        for name in (*self.day_first, *self.free_form):
            if not any(
                name in r.names_of(f)
                for r in ALL_RECIPES
                for f in r.fields
                if f.is_date
            ):
                raise ValueError(f"{name} is no date column of a source")


@dataclass(frozen=True)
class Recipe:
    """Cleaning rules for one dataset. The first field is the record id."""

    dataset: Dataset
    fields: tuple[Field, ...]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    undeclared: UndeclaredColumnPolicy = UndeclaredColumnPolicy.KEPT

    @property
    def duplicates(self) -> DeduplicationRule:
        """The deduplication rule: keep the most complete row per id, or the earliest on a tie."""
        return DeduplicationRule(
            self.fields[0].name, ("row_seq",), (*LINEAGE_COLUMNS, *self.derived)
        )

    def names_of(self, column: Field) -> set[str]:
        """Return the field's unqualified and dataset-qualified names, as used in options."""
        return {column.name, f"{self.dataset.name}.{column.name}"}

    def with_dates(self, options: DateOptions) -> "Recipe":
        """Return a copy of the recipe with the date options applied."""

        def apply_options(column: Field) -> Field:
            if self.names_of(column).intersection(options.day_first):
                column = replace(
                    column, kind=FieldType.DAY_FIRST_DATE, slash_day_first=True
                )
            if self.names_of(column).intersection(options.free_form):
                column = replace(column, free_form=True)
            return column

        return replace(self, fields=tuple(map(apply_options, self.fields)))


_UPPER = "upper({0})"
_LOWER = "lower({0})"
_SEX_FROM_LETTER = "IF({0} IN ('M', 'F'), {0}, NULL)"
_SEX_FROM_WORD = "CASE lower({0}) WHEN 'male' THEN 'M' WHEN 'female' THEN 'F' END"

ALPHA_PATIENTS = Recipe(
    catalog.ALPHA_PATIENTS,
    (
        Field("patient_id"),
        Field("first_name"),
        Field("last_name"),
        Field("date_of_birth", FieldType.DATE),
        Field("sex", recode=_SEX_FROM_LETTER, default=UNKNOWN_SEX),
        Field("blood_group", default=UNKNOWN),
        Field("admission_date", FieldType.DATE, source=("admission_dt",)),
        Field("discharge_date", FieldType.DATE, source=("discharge_dt",)),
        Field("contact_phone", default=NO_CONTACT),
        Field("contact_email", default=NO_CONTACT),
        Field("site"),
    ),
    derived={"source_dataset": lambda: lit(catalog.ALPHA_PATIENTS.name)},
    undeclared=UndeclaredColumnPolicy.AUDITED_ONLY,
)
BETA_PATIENTS = Recipe(
    catalog.BETA_PATIENTS,
    (
        Field("patient_id", source=("patientid",)),
        Field("first_name", source=("name", "given")),
        Field("last_name", source=("name", "family")),
        Field("date_of_birth", FieldType.DATE, source=("birthdate",)),
        Field("sex", source=("gender",), recode=_SEX_FROM_WORD, default=UNKNOWN_SEX),
        Field("blood_group", source=("bloodtype",), default=UNKNOWN),
        Field(
            "admission_date",
            FieldType.DAY_FIRST_DATE,
            source=("encounter", "admissiondate"),
        ),
        Field(
            "discharge_date",
            FieldType.DAY_FIRST_DATE,
            source=("encounter", "dischargedate"),
        ),
        Field("contact_phone", source=("contact", "phone"), default=NO_CONTACT),
        Field("contact_email", source=("contact", "email"), default=NO_CONTACT),
        Field("site", source=("encounter", "facility")),
    ),
    derived={"source_dataset": lambda: lit(catalog.BETA_PATIENTS.name)},
    undeclared=UndeclaredColumnPolicy.IGNORED,
)
LAB_RESULTS = Recipe(
    catalog.LAB_RESULTS,
    (
        Field("lab_result_id"),
        Field("patient_id", source=("patient_ref",)),
        Field("site", source=("site_name",), default=UNKNOWN),
        Field("test_name", recode=_UPPER),
        Field("test_value", FieldType.NUMBER),
        Field("test_unit"),
        Field("collection_date", FieldType.DATE),
        Field("ordering_physician", default=UNKNOWN),
    ),
    derived={"collection_year": lambda: year_label("collection_date")},
)
DIAGNOSES = Recipe(
    catalog.DIAGNOSES,
    (
        Field("diagnosis_id"),
        Field("patient_id"),
        Field("icd10_code"),
        Field("diagnosis_date", FieldType.DATE),
        Field("is_primary", FieldType.FLAG),
        Field("severity", default=UNKNOWN_STATE),
        Field("status", default=UNKNOWN_STATE),
        Field("notes", default=""),
    ),
)
MEDICATIONS = Recipe(
    catalog.MEDICATIONS,
    (
        Field("medication_id"),
        Field("patient_id"),
        Field("medication_name"),
        Field("dosage"),
        Field("route", recode=_LOWER),
        Field("frequency", recode=_LOWER),
        Field("start_date", FieldType.DATE),
        Field("end_date", FieldType.DATE),
        Field("status", recode=_LOWER, default=UNKNOWN_STATE),
    ),
)
VARIANTS = Recipe(
    catalog.VARIANTS,
    (
        Field("variant_id"),
        Field("patient_id", source=("patient_ref",)),
        Field("gene"),
        Field("chromosome"),
        Field("position", FieldType.INTEGER),
        Field("ref_allele"),
        Field("alt_allele"),
        Field("variant_type"),
        Field("allele_frequency", FieldType.NUMBER),
        Field("read_depth", FieldType.NUMBER),
        Field("clinical_significance", default=UNKNOWN),
        Field("sample_date", FieldType.DATE),
    ),
)
NOTES = Recipe(
    catalog.NOTES,
    (
        Field("note_id"),
        Field("patient_id"),
        Field("note_date", FieldType.DATE),
        Field("note_type"),
        Field("author"),
        Field("word_count"),
        Field("is_addendum", FieldType.FLAG),
        Field("parent_note_id"),
    ),
)

SITE_RECIPES = (ALPHA_PATIENTS, BETA_PATIENTS)
ALL_RECIPES = (*SITE_RECIPES, LAB_RESULTS, DIAGNOSES, MEDICATIONS, VARIANTS, NOTES)

DELTA_PATIENTS = replace(
    ALPHA_PATIENTS,
    dataset=catalog.DELTA_PATIENTS,
    derived={"source_dataset": lambda: lit(catalog.DELTA_PATIENTS.name)},
)

DEFAULT_DATE_OPTIONS = DateOptions()
MANUAL_ENTRY_DATE_OPTIONS = DateOptions(
    day_first=("admission_date", "discharge_date"),
    free_form=("date_of_birth", "admission_date", "discharge_date"),
)

PATIENT_COLUMNS = (*(column.name for column in ALPHA_PATIENTS.fields), "source_dataset")

# Completeness ties go to the site whose dataset name sorts first. This is a total ordering, so one
# pass over both sites is equivalent to deduplicating each site and then merging.
PATIENT_DEDUP_RULE = DeduplicationRule(
    "patient_id", ("source_dataset", "row_seq"), LINEAGE_COLUMNS
)
