"""Data lake layout.

raw/          immutable copy of each source as first delivered; lookups under reference/
refined/      the seven cleaned tables
consumption/  the analytics summary, patient-level lists and chart data
reference/    the lookup tables used by the latest refresh
quality/      one audit record per dataset, and the quality report
staging/      registrations per site, all variant calls, records parsed from delivered files
streams/      checkpoints and outputs of the streaming jobs
"""

import logging
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wardlake.sources import catalog
from wardlake.sources.catalog import DELIVERED_FILES, REFERENCE_DATASETS, Dataset
from wardlake.storage import files
from wardlake.storage.append_only import AppendOnlyTable
from wardlake.storage.merging import MergeableTable
from wardlake.storage.scratch import get_shared_dir
from wardlake.storage.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefinedTable:
    """Definition of a refined-zone table. Files are sorted by ``cluster_by``, then by ``key``."""

    name: str
    key: str
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()


PATIENTS = RefinedTable("patients", "patient_id")
PATIENT_MASTER = RefinedTable("patient_master", "patient_id")
LAB_RESULTS = RefinedTable(
    "lab_results", "lab_result_id", "collection_year", ("collection_date",)
)
DIAGNOSES = RefinedTable("diagnoses", "diagnosis_id")
MEDICATIONS = RefinedTable("medications", "medication_id")
VARIANTS = RefinedTable("genomics_variants", "variant_id")
NOTES = RefinedTable("clinical_notes_metadata", "note_id")
REFINED_TABLES = (
    PATIENTS,
    PATIENT_MASTER,
    LAB_RESULTS,
    DIAGNOSES,
    MEDICATIONS,
    VARIANTS,
    NOTES,
)
# The third site's registrations are stored separately, outside patients and patient_master.
DELTA_PATIENTS = RefinedTable("delta_patients", "patient_id")

# Datasets whose refined table retains every record along with its lineage.
_REFINED_TABLES_BY_SOURCE = {
    catalog.LAB_RESULTS.name: LAB_RESULTS,
    catalog.DIAGNOSES.name: DIAGNOSES,
    catalog.MEDICATIONS.name: MEDICATIONS,
    catalog.NOTES.name: NOTES,
}


@dataclass(frozen=True)
class Lake:
    """Tables and directories under a lake root, which can be any path or URI writable by Spark."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, lake_dir: str | None) -> "Lake":
        """Return the lake at ``lake_dir`` or, if None, a new empty lake in the shared directory."""
        if lake_dir is None:
            lake_dir = files.ManagedFolder(spark, get_shared_dir(spark), "lake").path
            logger.info("No lake folder was given; writing to %s", lake_dir)
        return cls(spark, str(lake_dir))

    def path(self, *parts: str) -> str:
        """Build a path under the lake root."""
        return files.join(self.root, *parts)

    def raw(self, dataset: Dataset) -> Table:
        """Return the raw-zone table for a dataset."""
        zone = "raw/reference" if dataset in REFERENCE_DATASETS else "raw"
        return Table(self.spark, self.path(zone, dataset.name))

    def landed_files(self) -> AppendOnlyTable:
        """Return the table storing the first version of each file delivered by external clinics."""
        return AppendOnlyTable(
            self.spark, self.path("raw", DELIVERED_FILES.name), "file_path"
        )

    def refined(self, table: RefinedTable) -> MergeableTable:
        """Return a cleaned table from the refined zone."""
        path = self.path("refined", table.name)
        sort_by = (*table.cluster_by, table.key)
        return MergeableTable(self.spark, path, sort_by, table.partition_by)

    def records(self, dataset: Dataset) -> MergeableTable:
        """Return a source's deduplicated records, which incoming records are compared against.

        Some sources use a staging table because the refined zone drops unreliable variant calls
        and registrations superseded by another site's.
        """
        if dataset.name in _REFINED_TABLES_BY_SOURCE:
            return self.refined(_REFINED_TABLES_BY_SOURCE[dataset.name])
        return MergeableTable(self.spark, self.path("staging", "records", dataset.name))

    def reference(self, dataset: Dataset) -> Table:
        """Return the current version of a lookup table. The raw-zone copy may be older."""
        return Table(self.spark, self.path("reference", dataset.name))

    def consumption(self, *parts: str) -> Table:
        """Return a published table from the consumption zone."""
        return Table(self.spark, self.path("consumption", *parts))
