"""Cleaned clinical tables, computed from a source directory or read from an existing lake."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlake.analytics.master import build_master
from wardlake.cleaning import recipes
from wardlake.cleaning.cells import clean
from wardlake.cleaning.reliable_calls import DEFAULT_CALL_RULE, ReliableCallRule
from wardlake.operators.joins import union_all
from wardlake.session import run_concurrently
from wardlake.sources import catalog
from wardlake.sources.folder import SourceFolder
from wardlake.storage import files
from wardlake.storage import lake as layout
from wardlake.storage.lake import Lake


class ClinicalTables(ABC):
    """Interface to the input tables of all reports. Tables are returned as lazy DataFrames."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def refined(self, table: layout.RefinedTable) -> DataFrame:
        """Return one of the seven cleaned tables."""

    @abstractmethod
    def lookup(self, dataset: catalog.Dataset) -> DataFrame:
        """Return one of the three manually maintained lookup tables, without cleaning its text."""

    def several(self, *tables: layout.RefinedTable) -> list[DataFrame]:
        """Return multiple cleaned tables, listing files and reading schemas concurrently."""
        return run_concurrently(
            self.spark, [partial(self.refined, table) for table in tables]
        )

    def patients(self) -> DataFrame:
        """Return one row per non-null patient ID registered at a site."""
        return self.refined(layout.PATIENTS).filter("patient_id IS NOT NULL")

    def patient_master(self) -> DataFrame:
        """Return one wide row per patient found in any source."""
        return self.refined(layout.PATIENT_MASTER)

    def lab_results(self) -> DataFrame:
        """Return one row per lab result."""
        return self.refined(layout.LAB_RESULTS)

    def diagnoses(self) -> DataFrame:
        """Return one row per diagnosis."""
        return self.refined(layout.DIAGNOSES)

    def medications(self) -> DataFrame:
        """Return one row per prescription."""
        return self.refined(layout.MEDICATIONS)

    def variants(self) -> DataFrame:
        """Return one row per reliable variant call."""
        return self.refined(layout.VARIANTS)

    def notes(self) -> DataFrame:
        """Return one row per clinical note."""
        return self.refined(layout.NOTES)

    def lab_ranges(self) -> DataFrame:
        """Return the normal and critical limits for each lab test."""
        return self.lookup(catalog.LAB_RANGES)

    def genes(self) -> DataFrame:
        """Return the tracked genes and their associated cancers."""
        return self.lookup(catalog.GENES)

    def chapters(self) -> DataFrame:
        """Return the code ranges of the diagnosis chapters."""
        return self.lookup(catalog.CHAPTERS)


# Cleaning specs for the refined tables that have a single source.
CLEANING_SPECS_BY_TABLE = {
    layout.LAB_RESULTS: recipes.LAB_RESULTS,
    layout.DIAGNOSES: recipes.DIAGNOSES,
    layout.MEDICATIONS: recipes.MEDICATIONS,
    layout.VARIANTS: recipes.VARIANTS,
    layout.NOTES: recipes.NOTES,
}
# Input tables for ``build_master``, in argument order.
PATIENT_MASTER_INPUTS = (
    layout.PATIENTS,
    layout.LAB_RESULTS,
    layout.DIAGNOSES,
    layout.MEDICATIONS,
    layout.VARIANTS,
)


class SourceTables(ClinicalTables):
    """Tables cleaned on the fly. Only the columns that a query needs are read and cleaned."""

    def __init__(
        self, sources: SourceFolder, call_rule: ReliableCallRule = DEFAULT_CALL_RULE
    ) -> None:
        super().__init__(sources.spark)
        self.sources = sources
        self.call_rule = call_rule

    def cleaned(self, spec: recipes.Recipe) -> DataFrame:
        """Read and clean all raw rows of a source."""
        return clean(self.sources.read(spec.dataset), spec)

    def survivors(self, spec: recipes.Recipe) -> DataFrame:
        """Clean and deduplicate a source, keeping the preferred row for each record."""
        return spec.duplicates.survivors(self.cleaned(spec))

    def site_patients(self) -> DataFrame:
        """Return the registrations from all sites, one row per site and patient ID."""
        return self._of_all_sites(self.survivors)

    def refined(self, table: layout.RefinedTable) -> DataFrame:
        if table == layout.PATIENT_MASTER:
            return build_master(*self.several(*PATIENT_MASTER_INPUTS))
        if table == layout.PATIENTS:
            patients_df = recipes.PATIENT_DEDUP_RULE.survivors(
                self._of_all_sites(self.cleaned)
            )
            return patients_df.select(*recipes.PATIENT_COLUMNS)
        deduped_df = self.survivors(CLEANING_SPECS_BY_TABLE[table])
        return (
            deduped_df.filter(self.call_rule.is_reliable())
            if table == layout.VARIANTS
            else deduped_df
        )

    def lookup(self, dataset: catalog.Dataset) -> DataFrame:
        return self.sources.read(dataset)

    def _of_all_sites(
        self, load_site: Callable[[recipes.Recipe], DataFrame]
    ) -> DataFrame:
        jobs = [partial(load_site, spec) for spec in recipes.SITE_RECIPES]
        return union_all(run_concurrently(self.spark, jobs))


class LakeTables(ClinicalTables):
    """Tables persisted to the lake by a refresh."""

    def __init__(self, lake: Lake) -> None:
        super().__init__(lake.spark)
        self.lake = lake

    def refined(self, table: layout.RefinedTable) -> DataFrame:
        return self.lake.refined(table).read()

    def lookup(self, dataset: catalog.Dataset) -> DataFrame:
        return self.lake.reference(dataset).read()


def open_tables(spark: SparkSession, data_dir: str) -> ClinicalTables:
    """Open ``data_dir`` as a lake if it has a refined zone, otherwise as a source directory."""
    lake = Lake(spark, str(data_dir))
    if files.exists(spark, lake.path("refined")):
        return LakeTables(lake)
    return SourceTables(SourceFolder(spark, data_dir))
