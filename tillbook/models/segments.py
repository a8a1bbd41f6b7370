"""K-means customer segmentation on per-card recency, frequency and monetary (RFM) features."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)
from pyspark.sql.types import ArrayType, BooleanType, DoubleType

from tillbook.models.fitting import MAX_ITERATIONS, settled, build_training_vectors
from tillbook.reports.spend import card_activity
from tillbook.rules import DEFAULT_AS_OF
from tillbook.schemas import make_schema
from tillbook.session import create_local_dataframe, materialize, new_scratch_path
from tillbook.sources.tables import ChainTables
from tillbook.sources.versioned import VersionedTable

RFM_COLUMNS = ("idle_days", "purchases", "spend")
_VECTOR_TYPE = ArrayType(DoubleType())
SEGMENT_MODEL_SCHEMA = make_schema(
    means=_VECTOR_TYPE,
    scales=_VECTOR_TYPE,
    centres=ArrayType(_VECTOR_TYPE),
    converged=BooleanType(),
)


def _log_features() -> list[Column]:
    return [log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS]


def _standardized_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (feature - mean) * scale
        for feature, mean, scale in zip(_log_features(), means, scales)
    ]


class SegmentModel:
    """RFM feature scaling parameters and cluster centroids, persisted under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.parameters = VersionedTable(spark, root, SEGMENT_MODEL_SCHEMA)

    def fit(self, cards: DataFrame, num_segments: int = 5) -> None:
        """Fit the model and persist it with its ``converged`` flag. Segments are numbered by ascending spend."""
        row_count, means, stddevs = cards.agg(
            count("*"),
            array(*map(avg, _log_features())),
            array(*map(stddev_pop, _log_features())),
        ).first()
        means = [settled(mean or 0) for mean in means]
        scales = [
            1 / stddev if stddev else 0.0
            for stddev in (settled(stddev or 0) for stddev in stddevs)
        ]
        centroids = [[0.0] * len(RFM_COLUMNS)]
        converged = True
        if row_count:
            vectors = build_training_vectors(
                cards, row_count, _standardized_features(means, scales)
            )
            model = KMeans(
                k=num_segments, seed=0, maxIter=MAX_ITERATIONS, tol=5e-3
            ).fit(vectors)
            centroids = sorted(
                ([*map(settled, centroid)] for centroid in model.clusterCenters()),
                key=lambda c: c[::-1],
            )
            converged = model.summary.numIter < MAX_ITERATIONS
        self.parameters.overwrite(
            create_local_dataframe(
                cards.sparkSession,
                [(means, scales, centroids, converged)],
                SEGMENT_MODEL_SCHEMA,
            )
        )

    def segment(self) -> Column:
        """Return a column with the index of the nearest persisted centroid."""
        means, scales, centroids, _ = self.parameters.read().first()
        features = _standardized_features(means, scales)
        distances = [
            sum((feature - coord) ** 2 for feature, coord in zip(features, centroid))
            for centroid in centroids
        ]
        candidates = [
            struct(distance.alias("distance"), lit(index).alias("number"))
            for index, distance in enumerate(distances)
        ]
        return array_min(array(*candidates))["number"]


def card_segments(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Fit and persist a five-segment model, then use the persisted model to assign each card a segment."""
    activity = card_activity(ChainTables(spark, data_dir).purchases, as_of)
    cards = materialize(activity.select("card_number", *RFM_COLUMNS), "card-activity")
    model = SegmentModel(spark, new_scratch_path(spark, "segment-model"))
    model.fit(cards)
    return cards.withColumn("segment", model.segment())
