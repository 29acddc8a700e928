"""K-means clustering of answer patterns using MLlib.

Short rating scales produce many duplicates, so the model is fitted on all distinct points, weighted by row count.
"""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.errors import VoxtallyError
from voxtally.functions.basics import constant
from voxtally.session import background_actions
from voxtally.sources.scratch import materialize

# A single initialization can converge to a poor local optimum, so keep the best of several runs.
NUM_INITIALIZATIONS = 5
MAX_ITERATIONS = 500


@dataclass(frozen=True, eq=False)
class Segmentation:
    """A fitted model (None for fewer than two distinct points) and the exact centroid of each segment."""

    model: KMeansModel | None
    centres: list[list[float] | None]

    def assign(self, df: DataFrame, features_col: str) -> DataFrame:
        """Add each row's ``segment`` and its Euclidean ``distance`` from that segment's centroid."""
        assigned = (
            _assign_clusters(self.model, df, features_col)
            if self.model
            else df.withColumn("segment", F.lit(0))
        )
        centroid = F.get(constant(self.centres, "array<array<double>>"), "segment")
        squared_diffs = F.zip_with(
            features_col, centroid, lambda a, b: (a - b) * (a - b)
        )
        return assigned.withColumn(
            "distance",
            F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)),
        )


def _assign_clusters(model: KMeansModel, df: DataFrame, features_col: str) -> DataFrame:
    return model.transform(
        df.withColumn("_vector", array_to_vector(features_col))
    ).drop("_vector")


def fit_segments(
    df: DataFrame, features_col: str, num_segments: int, seed: int = 0
) -> Segmentation:
    """Cluster a numeric array column. All segments are used if there are at least ``num_segments`` distinct points."""
    point_counts = df.groupBy(F.col(features_col).alias("point")).agg(
        F.count("*").alias("times")
    )
    points = materialize(point_counts.sortWithinPartitions("point"))
    if len(first_rows := points.take(2)) < 2:
        return Segmentation(None, [row.point for row in first_rows])
    vectors = points.withColumn("_vector", array_to_vector("point"))

    def fit(run: int) -> tuple[int, float, int, KMeansModel]:
        column_params = {
            "featuresCol": "_vector",
            "weightCol": "times",
            "predictionCol": "segment",
        }
        model = KMeans(
            k=num_segments,
            seed=seed * NUM_INITIALIZATIONS + run,
            initSteps=4,
            maxIter=MAX_ITERATIONS,
            **column_params,
        ).fit(vectors)
        return (
            model.summary.clusterSizes.count(0),
            model.summary.trainingCost,
            run,
            model,
        )

    with background_actions(df.sparkSession) as submit:
        futures = [submit(fit, run) for run in range(NUM_INITIALIZATIONS)]
    *_, best_model = min(future.result() for future in futures)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        raise VoxtallyError(
            f"The segments were still changing after {MAX_ITERATIONS} steps"
        )

    num_features = len(best_model.clusterCenters()[0])
    means = F.array(
        *(
            F.expr(f"sum(point[{index}] * times) / sum(times)")
            for index in range(num_features)
        )
    )
    centroids = dict(
        _assign_clusters(best_model, points, "point")
        .groupBy("segment")
        .agg(means)
        .collect()
    )
    return Segmentation(
        best_model, [centroids.get(segment) for segment in range(num_segments)]
    )
