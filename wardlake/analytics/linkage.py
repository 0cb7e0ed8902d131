"""Fuzzy record linkage to find patient IDs that probably belong to the same person.

Candidate pairs must share a blocking key. Each blocking rule tolerates one kind of error:

* one insertion, deletion, substitution or adjacent transposition in either name, or swapped
  first and last names;
* a birth date with the wrong year, month or day, with day and month swapped, or off by one day;
* a completely different or missing birth date or single name, provided a phone or email matches.

Exact duplicates are paired with the smallest ID in their group, which then represents the group.
The remaining profiles are compared within each block, after pruning on a cheap upper bound of the
match score. This is quadratic in the number of distinct profiles per block, so large blocks are
split into tiles that are distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    expr,
    monotonically_increasing_id,
    size,
)

from wardlake.analytics.identity import contacts
from wardlake.cleaning.recipes import UNKNOWN_SEX
from wardlake.functions.text import normalize_name
from wardlake.operators.graph import link_to_min_node
from wardlake.operators.joins import join_skewed, union_all
from wardlake.storage.scratch import materialize

# Weight of each similarity in the match score. Null similarities default to 0.5, and
# conflicting sex or contact values have negative similarity, which penalizes the match.
WEIGHTS = {
    "first_name_similarity": 0.25,
    "last_name_similarity": 0.25,
    "birth_date_similarity": 0.3,
    "sex_similarity": 0.05,
    "contact_similarity": 0.15,
}
MIN_SCORE = 0.7
# Approximate maximum number of profiles on each side of a tile. Does not affect results.
TILE_PROFILES = 256
# Names beyond this Levenshtein distance have zero similarity. A transposition costs two edits.
MAX_NAME_EDITS = 2

_MISTYPED_DATE_SIMILARITY = "0.7D / greatest(abs(year(a.born) - year(b.born)), 1)"


def find_probable_matches(
    patients: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return matching ID pairs, smaller ID first, with similarities and a 0-1 ``match_score``."""
    profiles = materialize(
        patients.select(
            expr("patient_id AS node"),
            normalize_name("first_name").alias("given"),
            normalize_name("last_name").alias("family"),
            expr("date(date_of_birth) AS born"),
            expr(f"nullif(sex, '{UNKNOWN_SEX}') AS sex"),
            contacts().alias("contacts"),
        ).withColumn(
            "kinds", expr("transform(contacts, one -> substring_index(one, ':', 1))")
        )
    )
    profile_hash = expr(
        "sha2(to_json(struct(given, family, born, sex, contacts)), 256) AS block"
    )
    exact_duplicates = materialize(
        link_to_min_node(
            profiles.filter(size(_blocking_keys()) > 0).select("node", profile_hash)
        )
    )
    duplicate_pairs = join_skewed(
        exact_duplicates.join(profiles.selectExpr("node", "struct(*) AS b"), "node"),
        profiles.selectExpr("node AS lesser", "struct(*) AS a"),
        "lesser",
    )
    candidate_pairs = _generate_candidate_pairs(
        profiles.join(exact_duplicates, "node", "left_anti"), min_score
    )
    id_exprs = (
        "least(a.node, b.node) AS patient_id_a",
        "greatest(a.node, b.node) AS patient_id_b",
    )
    return (
        union_all([duplicate_pairs.select("a", "b"), candidate_pairs])
        .selectExpr(
            *id_exprs,
            *(f"{sql} AS {name}" for name, sql in _similarities_sql().items()),
        )
        .withColumn(
            "match_score", expr(f"round({_score({name: name for name in WEIGHTS})}, 6)")
        )
        .filter(col("match_score") >= min_score)
    )


def _generate_candidate_pairs(profiles: DataFrame, min_score: float) -> DataFrame:
    """Return unique profile pairs (``a``, ``b``) that share a block and may reach ``min_score``."""
    salted_profiles = (
        _with_shared_blocks(profiles.filter("node IS NOT NULL"))
        .selectExpr("profile", "shared.block AS blocks", "inline(shared)")
        .withColumn("parts", expr(f"ceil(count / {TILE_PROFILES})"))
        .withColumn("part", expr("pmod(xxhash64(profile.node), parts)"))
    )
    # Set the partition count explicitly: tiles need far more compute than their byte size suggests.
    num_partitions = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_keys = ["block", "low", "high"]
    left = salted_profiles.selectExpr(
        "profile AS a",
        "blocks",
        "block",
        "part AS low",
        "explode(sequence(part, parts - 1)) high",
    ).repartition(num_partitions, *tile_keys)
    right = salted_profiles.selectExpr(
        "profile AS b",
        "blocks AS others",
        "block",
        "explode(sequence(0L, part)) low",
        "part high",
    ).repartition(num_partitions, *tile_keys)
    # The tolerance accounts for rounding in the final score.
    can_reach_min_score = (
        expr(_score(_similarity_upper_bounds_sql())) >= min_score - 1e-6
    )
    is_min_shared_block = expr("block = array_min(array_intersect(blocks, others))")
    return (
        left.join(right.hint("merge"), tile_keys)
        .filter(
            expr("low < high OR a.node < b.node")
            & can_reach_min_score
            & is_min_shared_block
        )
        .select("a", "b")
    )


def _with_shared_blocks(profiles: DataFrame) -> DataFrame:
    """Return each ``profile`` that shares a block, with a ``shared`` array of (block, count).

    Most blocks are singletons, so a surrogate key replaces the full profile until they are
    filtered out.
    """
    indexed_profiles = materialize(
        profiles.select(
            monotonically_increasing_id().alias("number"),
            expr("struct(*) AS profile"),
            array_distinct(_blocking_keys()).alias("blocks"),
        )
    )
    block_members = indexed_profiles.selectExpr("number", "explode(blocks) AS block")
    block_sizes = block_members.groupBy("block").count().filter("count > 1")
    # Force sort-merge joins: the planner underestimates the exploded rows, which must not be broadcast.
    shared_blocks = (
        join_skewed(block_members, block_sizes.hint("merge"), "block")
        .groupBy("number")
        .agg(expr("collect_list(struct(block, count)) AS shared"))
    )
    return materialize(
        indexed_profiles.join(shared_blocks.hint("merge"), "number").select(
            "profile", "shared"
        )
    )


def _blocking_keys() -> Column:
    """Return a profile's hashed blocking keys, omitting any that depend on a null value."""
    sorted_names_sql = (
        "IF(given < family, given || ' ' || family, family || ' ' || given)"
    )
    key_exprs = (
        _keys(
            _first_last_letters_sql("given"),
            "'given ' || item || ' ' || family || born",
        ),
        _keys(_first_last_letters_sql("family"), "'family ' || item || born || given"),
        _keys(_date_variants_sql("born"), f"'born ' || {sorted_names_sql} || item"),
        _keys("contacts", f"'names ' || {sorted_names_sql} || item"),
        _keys("contacts", "'given ' || given || born || item"),
        _keys("contacts", "'family ' || family || born || item"),
    )
    return expr(f"array_compact(concat({', '.join(key_exprs)}))")


def _keys(array_sql: str, key: str) -> str:
    """Build SQL for one key per array ``item``, hashed immediately to save memory on long names."""
    # xxhash64(NULL) is not null, so without nullif all incomplete profiles would share one block.
    return f"transform({array_sql}, item -> nullif(xxhash64({key}), xxhash64(NULL)))"


def _first_last_letters_sql(name: str) -> str:
    """Build SQL for a name's first and last letters. A single typo preserves one or swaps them."""
    return f"array_distinct(array(left({name}, 1), right({name}, 1)))"


def _date_variants_sql(date: str) -> str:
    """Build SQL for date variants that overlap if and only if two dates are at most one error apart."""
    year, month, day = (f"{part}({date})" for part in ("year", "month", "day"))
    return f"""array(
        ' ?-' || {month} || '-' || {day},
        ' ' || {year} || '-?-' || {day},
        ' ' || {year} || '-' || {month} || '-?',
        ' ' || {year} || ' ' || least({month}, {day}) || ' ' || greatest({month}, {day}),
        ' near ' || unix_date({date}),
        ' near ' || (unix_date({date}) + 1))"""


def _score(similarities: dict[str, str]) -> str:
    return " + ".join(
        f"{weight}D * coalesce({similarities[name]}, 0.5D)"
        for name, weight in WEIGHTS.items()
    )


def _similarity_upper_bounds_sql() -> dict[str, str]:
    """Build SQL for each similarity's upper bound, skipping edit distances and date variants."""
    return _similarities_sql() | {
        "first_name_similarity": "1D",
        "last_name_similarity": "1D",
        "birth_date_similarity": f"IF(a.born = b.born, 1D, {_MISTYPED_DATE_SIMILARITY})",
    }


def _similarities_sql() -> dict[str, str]:
    def name_similarity_sql(name: str) -> str:
        edit_distance_sql = (
            f"nullif(levenshtein(a.{name}, b.{name}, {MAX_NAME_EDITS}), -1)"
        )
        return f"""
            CASE WHEN a.{name} = b.{name} OR a.given = b.family AND a.family = b.given THEN 1D
                 WHEN a.{name} != b.{name}
                 THEN coalesce(1 - {edit_distance_sql} / greatest(length(a.{name}), length(b.{name})), 0D)
            END"""

    fuzzy_date_match_sql = f"arrays_overlap({_date_variants_sql('a.born')}, {_date_variants_sql('b.born')})"
    return {
        "first_name_similarity": name_similarity_sql("given"),
        "last_name_similarity": name_similarity_sql("family"),
        "birth_date_similarity": f"""
            CASE WHEN a.born = b.born THEN 1D
                 WHEN {fuzzy_date_match_sql} THEN {_MISTYPED_DATE_SIMILARITY}
                 WHEN a.born != b.born THEN 0D END""",
        "sex_similarity": "CASE WHEN a.sex = b.sex THEN 1D WHEN a.sex != b.sex THEN -1D END",
        "contact_similarity": """
            CASE WHEN arrays_overlap(a.contacts, b.contacts) THEN 1D
                 WHEN arrays_overlap(a.kinds, b.kinds) THEN -0.25D END""",
    }
