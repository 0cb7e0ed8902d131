"""Quality filter that separates reliable variant calls from sequencing noise."""

from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, expr

# Annotations required to interpret a variant call.
CORE_ANNOTATIONS = (
    "patient_id",
    "gene",
    "chromosome",
    "position",
    "ref_allele",
    "alt_allele",
    "variant_type",
    "clinical_significance",
    "sample_date",
)
# Assembled human chromosomes, excluding scaffolds and alternative naming conventions.
CHROMOSOMES = tuple(f"chr{name}" for name in (*range(1, 23), "X", "Y", "M"))


@dataclass(frozen=True)
class ReliableCallRule:
    """Inclusive thresholds for a reliable call. Use a new ``version`` when changing thresholds."""

    version: str = "v1"
    read_depth_min: float = 30
    allele_frequency_min: float = 0.05
    allele_frequency_max: float = 0.95
    required_fields: tuple[str, ...] = CORE_ANNOTATIONS
    valid_chromosomes: tuple[str, ...] = CHROMOSOMES

    def is_reliable(self) -> Column:
        """Return whether a call meets all criteria. The result is never null."""
        return self.is_annotated() & self.meets_thresholds()

    def is_annotated(self) -> Column:
        """Return whether a call has all required fields and a valid chromosome."""
        has_required_fields = expr(
            " AND ".join(f"{name} IS NOT NULL" for name in self.required_fields)
        )
        return has_required_fields & ~self._bad_chromosome()

    def meets_thresholds(self) -> Column:
        """Return whether read depth and allele frequency are non-null and within the thresholds."""
        return ~(self._bad_depth() | self._bad_frequency())

    def rejections(self, variants: DataFrame) -> DataFrame:
        """Return the calls that fail the rule, each with all of its rejection reasons."""
        missing_fields = (
            expr(f"IF({name} IS NULL, '{name}', NULL)") for name in self.required_fields
        )
        return variants.filter(~self.is_reliable()).select(
            "variant_id",
            "patient_id",
            "row_seq",
            array_compact(array(*missing_fields)).alias("missing_fields"),
            self._bad_depth().alias("bad_depth"),
            self._bad_frequency().alias("bad_frequency"),
            self._bad_chromosome().alias("bad_chromosome"),
        )

    def describe(self) -> dict[str, Any]:
        """Return the rule's version, description and criteria for the quality report."""
        criteria = asdict(self)
        return {
            "rule_version": criteria.pop("version"),
            "description": "A call is kept if enough reads cover it, its allele frequency lies "
            "inside the band, and it is fully annotated on an assembled chromosome.",
            "criteria": criteria,
        }

    def _bad_depth(self) -> Column:
        return expr(f"(read_depth >= {self.read_depth_min}D) IS NOT TRUE")

    def _bad_frequency(self) -> Column:
        bounds_sql = f"{self.allele_frequency_min}D AND {self.allele_frequency_max}D"
        return expr(f"(allele_frequency BETWEEN {bounds_sql}) IS NOT TRUE")

    def _bad_chromosome(self) -> Column:
        chromosomes_sql = ", ".join(map(repr, self.valid_chromosomes))
        return expr(f"(chromosome IN ({chromosomes_sql})) IS FALSE")


DEFAULT_CALL_RULE = ReliableCallRule()
