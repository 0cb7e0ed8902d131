"""Patient identity resolution: find cross-site conflicts and cluster IDs of the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit, nullif, struct

from wardlake.cleaning.recipes import ALPHA_PATIENTS, NO_CONTACT, PATIENT_DEDUP_RULE
from wardlake.operators.graph import connected_components, link_to_min_node
from wardlake.operators.joins import join_skewed, union_all
from wardlake.storage.scratch import materialize

# Patient-level (not encounter-level) fields, which should be consistent across sites.
PERSONAL_FIELDS = (
    "first_name",
    "last_name",
    "date_of_birth",
    "sex",
    "blood_group",
    "contact_phone",
    "contact_email",
)


def find_site_conflicts(site_patients: DataFrame) -> DataFrame:
    """Report the surviving source, conflicting fields and lost fields for IDs found at both sites.

    Lost fields are those populated only in the record that deduplication drops. ``site_patients``
    must have one row per site and patient ID. Default values are treated as null.
    """
    defaults = {field.name: field.default for field in ALPHA_PATIENTS.fields}
    non_default_values = (
        nullif(name, lit(defaults[name])).alias(name) for name in PERSONAL_FIELDS
    )
    record = struct(
        PATIENT_DEDUP_RULE.precedence(site_patients),
        "source_dataset",
        *non_default_values,
    )

    def list_fields_where(condition_template: str) -> Column:
        field_exprs = (
            f"IF({condition_template.format(name)}, '{name}', NULL)"
            for name in PERSONAL_FIELDS
        )
        return expr(f"array_compact(array({', '.join(field_exprs)}))")

    return (
        site_patients.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.min(record).alias("kept"), F.max(record).alias("other"))
        .filter("kept.source_dataset != other.source_dataset")
        .select(
            "patient_id",
            expr("kept.source_dataset AS kept_source"),
            list_fields_where("kept.{0} != other.{0}").alias("conflicting_fields"),
            list_fields_where("kept.{0} IS NULL AND other.{0} IS NOT NULL").alias(
                "lost_fields"
            ),
        )
    )


def contacts() -> Column:
    """Return a patient's phone and email as a normalized array, omitting missing values."""
    return expr(f"""array_compact(array(
        'tel:' || nullif(contact_phone, '{NO_CONTACT}'),
        'mailto:' || lower(nullif(contact_email, '{NO_CONTACT}'))))""")


def cluster_patients_by_contact(patients: DataFrame) -> DataFrame:
    """Cluster patients who share a birth date and are transitively linked by phone or email.

    The cluster ID is the smallest patient ID in the connected component. Only linked patients
    enter the graph, and a contact shared by n patients adds just n - 1 edges, so placeholder phone
    numbers do not cause a quadratic edge count.
    """
    nodes = materialize(
        patients.select(
            expr("patient_id AS node"),
            expr("string(date(date_of_birth)) AS birth_day"),
            contacts().alias("contacts"),
        )
    )
    block_members = (
        nodes.filter("birth_day IS NOT NULL")
        .withColumn("contact", explode("contacts"))
        .selectExpr("node", "birth_day || contact AS block")
    )
    non_root_nodes = connected_components(link_to_min_node(block_members))
    cluster_sizes = non_root_nodes.groupBy("lesser").agg(expr("count(*) + 1 AS size"))
    clustered_nodes = union_all(
        [
            join_skewed(non_root_nodes, cluster_sizes, "lesser"),
            cluster_sizes.selectExpr("*", "lesser AS node"),
        ]
    )
    return nodes.join(clustered_nodes, "node", "left").selectExpr(
        "node AS patient_id",
        "coalesce(lesser, node) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )
