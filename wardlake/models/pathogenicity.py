"""Score unclassified variant calls with a model trained on classified ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from wardlake.analytics.genomics import BENIGN, is_classified_pathogenic
from wardlake.models.classifier import TRAIN, score_rows

# Classified calls sampled in or after this year are held out as the test set.
TEST_SAMPLES_FROM_YEAR = 2025

_L2_PENALTY = 2.0


def predict_pathogenicity(
    variants: DataFrame, test_start_year: int = TEST_SAMPLES_FROM_YEAR
) -> DataFrame:
    """Return each call's ``split``, ``known_pathogenic`` label (if any) and ``pathogenic_score``.

    Features are the gene, variant type, frameshift status, allele length change and allele
    frequency.
    """
    is_benign = col("clinical_significance").isin(*BENIGN)
    labelled = variants.withColumns(
        {
            "known_pathogenic": when(is_classified_pathogenic(), True).when(
                is_benign, False
            ),
            "length_change": expr("abs(length(alt_allele) - length(ref_allele))"),
        }
    )
    examples = labelled.selectExpr(
        "variant_id",
        f"""CASE WHEN known_pathogenic IS NULL THEN 'unlabelled'
                 WHEN year(sample_date) >= {test_start_year} THEN 'test'
                 ELSE '{TRAIN}'
            END AS split""",
        "known_pathogenic",
        """array(
            'gene ' || upper(gene),
            'type ' || lower(variant_type),
            'frameshift ' || (length_change % 3 != 0),
            'size ' || ceil(log2(length_change + 1)),
            'frequency ' || floor(allele_frequency * 10)
        ) AS features""",
    )
    return score_rows(examples, "known_pathogenic", "pathogenic_score", _L2_PENALTY)
