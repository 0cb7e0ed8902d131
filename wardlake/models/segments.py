"""Cluster patients into segments by care utilization."""

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, collect_set, expr, row_number, size

from wardlake.operators.joins import join_skewed
from wardlake.storage.scratch import materialize

CARE_COUNT_COLUMNS = (
    "lab_result_count",
    "diagnosis_count",
    "medication_count",
    "reliable_variant_count",
)
SEGMENTS = 5

_MAX_INITIALIZATIONS = 20


def segment_patients(
    patient_master: DataFrame, num_segments: int = SEGMENTS
) -> DataFrame:
    """Return each patient's ``segment`` and ``center_distance`` from k-means on log care counts.

    Many patients share the same four counts, so only distinct points are clustered, weighted by
    patient count. This optimizes the same objective on a small fraction of the rows.
    """
    coordinates = ", ".join(
        f"log1p(coalesce({name}, 0)) AS {name}" for name in CARE_COUNT_COLUMNS
    )
    patients = materialize(
        patient_master.selectExpr("patient_id", f"struct({coordinates}) AS point")
    )
    points = materialize(patients.groupBy("point").count().selectExpr("*", "point.*"))
    assignments = _assign_segments(points, num_segments)
    centers = assignments.groupBy("segment").agg(
        *(
            expr(f"sum({name} * count) / sum(count) AS mean_{name}")
            for name in CARE_COUNT_COLUMNS
        )
    )
    squared_distance = _squared_distance_sql(
        f"mean_{name}" for name in CARE_COUNT_COLUMNS
    )
    # Broadcast the centers, which have only one row per segment.
    point_segments = assignments.join(broadcast(centers), "segment").selectExpr(
        "point", "segment", f"sqrt({squared_distance}) AS center_distance"
    )
    return join_skewed(patients, point_segments, "point").drop("point")


def _assign_segments(points: DataFrame, num_segments: int) -> DataFrame:
    """Assign each point a ``segment``, leaving no segment empty if there are enough points."""
    if points.count() <= num_segments:
        return points.withColumn(
            "segment", row_number().over(Window.orderBy("point")) - 1
        )
    vectors = VectorAssembler(
        inputCols=list(CARE_COUNT_COLUMNS), outputCol="features"
    ).transform(points)
    for attempt in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=num_segments,
            weightCol="count",
            predictionCol="segment",
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=40,
            tol=1e-3,
        ).fit(vectors)
        assignments = points.withColumn(
            "segment", _nearest_center(model.clusterCenters())
        )
        # A poor initialization can leave a cluster empty.
        if assignments.agg(size(collect_set("segment"))).first()[0] == num_segments:
            return assignments
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_INITIALIZATIONS} starts"
    )


def _nearest_center(centers: Iterable[Iterable[float]]) -> Column:
    """Return an expression for the index of the cluster center nearest to each point."""
    candidates = ", ".join(
        f"struct({_squared_distance_sql(f'{x}D' for x in center)} AS distance, {index} AS segment)"
        for index, center in enumerate(centers)
    )
    return expr(f"array_min(array({candidates})).segment")


def _squared_distance_sql(center: Iterable[str]) -> str:
    pairs = zip(CARE_COUNT_COLUMNS, center, strict=True)
    return " + ".join(f"pow({name} - {coordinate}, 2)" for name, coordinate in pairs)
