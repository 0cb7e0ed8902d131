"""Clinical rule tests on synthetic patients, with results computed by hand rather than by SQL."""

import datetime as dt
from itertools import combinations

import pytest

from tests.comparison import collect_sorted_rows
from tests.made_up import make_alpha_patient, make_raw_df
from tests.metrics import collect_stage_metrics
from wardlake.analytics import chapters, demographics, linkage
from wardlake.cleaning import recipes
from wardlake.cleaning.cells import clean
from wardlake.reports import patients, risk
from wardlake.sources import catalog
from wardlake.tables import open_tables


@pytest.fixture(scope="module")
def tables(spark, odd_sources):
    return open_tables(spark, odd_sources)


def clean_alpha_patients(spark, rows):
    return clean(
        make_raw_df(spark, catalog.ALPHA_PATIENTS, rows), recipes.ALPHA_PATIENTS
    )


def test_deduplication_keeps_most_complete_record_without_merging(tables):
    by_id = {row.patient_id: row for row in tables.patients().collect()}
    assert (by_id["p1"].first_name, by_id["p1"].sex) == ("Renée", "U")
    assert by_id["fuller at beta"].source_dataset == "site_beta_patients"
    assert by_id["fuller at beta"].contact_phone == "Not Available"
    assert by_id["tie"].source_dataset == "site_alpha_patients"
    assert {"P1", "007"} <= by_id.keys()


def test_master_has_nulls_when_patient_is_missing_from_source(tables):
    by_id = {row.patient_id: row for row in tables.patient_master().collect()}
    assert len(by_id["p1"]) == 30
    assert (by_id["p1"].medication_count, by_id["p1"].active_medication_count) == (3, 3)
    assert by_id["p1"].medications == "VELORIX | Velorix"
    assert by_id["p1"].lab_sites == "Unknown"
    assert by_id["no cancers"].lab_result_count is None
    assert not by_id["no cancers"].has_patient_demographics
    assert None not in by_id


def test_variant_quality_filter_runs_after_deduplication(tables):
    variant_ids = {row.variant_id for row in tables.variants().collect()}
    assert variant_ids == {"v1", "v2", "v5", "v6", "v7", None}


def test_chapter_mapping_uses_last_valid_range(tables):
    def get_chapter_names(ranges_df):
        mapped_df = chapters.with_chapters(tables.diagnoses(), ranges_df)
        return dict(collect_sorted_rows(mapped_df, "code_prefix", "chapter_name"))

    strict_mapping = {
        "A10": "Wide",
        "B05": "Later",
        "B99": "Wide",
        "Q10": "Unmapped",
        None: "Unmapped",
    }
    assert get_chapter_names(tables.chapters()) == strict_mapping
    normalized_ranges_df = chapters.normalize_chapter_ranges(tables.chapters())
    assert get_chapter_names(normalized_ranges_df) == strict_mapping | {
        "Q10": "Unreadable end"
    }


def test_age_bounds_include_0_and_120(spark, odd_sources):
    anomalies_df = risk.anomaly_age_out_of_bounds(spark, odd_sources)
    assert collect_sorted_rows(anomalies_df, "patient_id") == [
        ("over 120",),
        ("unborn",),
    ]


def test_addendum_thread_statuses(spark, odd_sources):
    notes = patients.note_addendum_threads(spark, odd_sources).collect()
    threads = {row[0]: row[1:] for row in notes}
    assert threads["n20"] == ("n0", 20, "complete")
    assert threads["after dangling"] == ("dangling", 1, "orphaned")
    assert threads["not an addendum"] == ("not an addendum", 0, "complete")
    assert threads["self"] == threads["into loop"] == (None, None, "cycle")


def test_histogram_centers_identical_ages_in_one_year_range(spark):
    same_age_df = clean_alpha_patients(
        spark, [make_alpha_patient("a"), make_alpha_patient("b")]
    )
    bins = (
        demographics.compute_age_histogram(same_age_df, dt.date(1984, 3, 5))
        .orderBy("bin_no")
        .collect()
    )
    assert [row.patient_count for row in bins] == [0] * 15 + [2] + [0] * 14
    assert (bins[0].bin_start, bins[-1].bin_end) == pytest.approx((3.5, 4.5))


def test_linkage_tolerates_single_discrepancies(spark):
    base_patient = {
        "first_name": "Marelia",
        "last_name": "Voskander",
        "date_of_birth": "1980-01-12",
    }
    match_cases = {
        "accent and case": {"first_name": "MARÉLIA"},
        "lost letter": {"last_name": "Voskandr"},
        "wrong letter": {"first_name": "Narelia"},
        "swapped letters": {"last_name": "Voksander"},
        "swapped names": {"first_name": "Voskander", "last_name": "Marelia"},
        "wrong year": {"date_of_birth": "1981-01-12"},
        "next day": {"date_of_birth": "1980-01-13"},
        "day for month": {"date_of_birth": "1980-12-01"},
        "married": {"last_name": "Tull", "contact_phone": "1"},
        "no birth date": {"date_of_birth": None, "contact_phone": "1"},
    }
    non_match_cases = {
        "namesake": {"date_of_birth": "1955-07-20"},
        "same birthday": {"first_name": "Odo", "last_name": "Brill"},
        "housemate": {
            "first_name": "Odo",
            "date_of_birth": "1950-02-02",
            "contact_phone": "1",
        },
        "nameless": {"first_name": None, "last_name": None},
    }
    candidates = [
        make_alpha_patient(name, **base_patient | overrides)
        for name, overrides in (match_cases | non_match_cases).items()
    ]
    rows = [make_alpha_patient("0", **base_patient, contact_phone="1"), *candidates]
    matches = linkage.find_probable_matches(clean_alpha_patients(spark, rows)).collect()
    assert {
        row.patient_id_b for row in matches if row.patient_id_a == "0"
    } == match_cases.keys()
    assert (
        not {patient_id for row in matches for patient_id in row[:2]}
        & non_match_cases.keys()
    )
    assert all(linkage.MIN_SCORE <= row.match_score <= 1 for row in matches)


def test_identical_profiles_link_only_to_lowest_id(spark):
    rows = [make_alpha_patient(f"{i:04d}") for i in range(2000)]
    matches_df = linkage.find_probable_matches(clean_alpha_patients(spark, rows))
    expected = [("0000", f"{i:04d}") for i in range(1, 2000)]
    assert collect_sorted_rows(matches_df, "patient_id_a", "patient_id_b") == expected


@pytest.mark.parametrize("tile_profiles", [3, 256])
def test_each_pair_in_large_block_is_scored_once(spark, monkeypatch, tile_profiles):
    monkeypatch.setattr(linkage, "TILE_PROFILES", tile_profiles, raising=False)
    # Synthetic patients who share a name and differ only in birth month.
    ids = [f"{month:02d}" for month in range(1, 13)]
    rows = [
        make_alpha_patient(month, date_of_birth=f"1980-{month}-20") for month in ids
    ]
    matches_df = linkage.find_probable_matches(clean_alpha_patients(spark, rows))
    assert collect_sorted_rows(matches_df, "patient_id_a", "patient_id_b") == list(
        combinations(ids, 2)
    )


def test_same_name_patients_link_only_to_probable_matches(spark):
    shared_name = {"first_name": "Alex", "last_name": "Smith"}
    rows = [
        make_alpha_patient(
            "A", **shared_name, sex="F", date_of_birth="1940-03-05", contact_phone="1"
        ),
        make_alpha_patient(
            "B", **shared_name, sex="M", date_of_birth="1990-03-05", contact_phone="2"
        ),
        make_alpha_patient("C", **shared_name, sex="M", date_of_birth="1991-03-05"),
        make_alpha_patient("D", first_name="ab" * 10_000),
        make_alpha_patient("E", first_name="ab" * 5000 + "c" + "ab" * 5000),
    ]
    matches_df = linkage.find_probable_matches(clean_alpha_patients(spark, rows))
    assert collect_sorted_rows(matches_df, "patient_id_a", "patient_id_b") == [
        ("B", "C"),
        ("D", "E"),
    ]


def test_profiles_are_not_replicated_to_singleton_blocks(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    # Use hashes for names and contact details so that no two synthetic patients are similar.
    unrelated_df = spark.range(3000).selectExpr(
        "string(id) AS patient_id",
        *(f"md5('{name}' || id) AS {name}" for name in ("first_name", "last_name")),
        *(
            f"md5('{name}' || id) AS {name}"
            for name in ("contact_phone", "contact_email")
        ),
        "TIMESTAMP_NTZ '1980-03-05' AS date_of_birth",
        "'F' AS sex",
    )
    matches = []
    stages = collect_stage_metrics(
        spark,
        lambda: matches.extend(linkage.find_probable_matches(unrelated_df).collect()),
    )
    assert matches == []
    assert (
        sum(stage.shuffleWriteBytes() + stage.outputBytes() for stage in stages)
        < 3000 * 2000
    )
