"""The demand model: MLlib's gradient-boosted trees, with squared error on ln(1 + demand)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expm1, lit, posexplode

from shelfcast.config import SEED
from shelfcast.operators.encoding import FeatureEncoder
from shelfcast.runtime import checkpoint
from shelfcast.schemas import MONTHLY_KEY

# Estimated number of training rows that can be cached in one core's share of cluster memory.
_CACHED_ROWS_PER_CORE = 1_000_000


@dataclass(frozen=True)
class TreeParams:
    """Tree hyperparameters. Trees grow level-wise, to the depth that ``max_leaves`` allows.

    Each level requires a pass over the training data, so the defaults use shallow trees with a
    higher learning rate to compensate. Split candidates come from ``bins`` quantiles per feature.
    With too few bins, the largest series, which dominate the error in units, get the same forecast.
    """

    rounds: int = 100
    learning_rate: float = 0.2
    max_leaves: int = 8
    min_leaf_rows: int = 20
    feature_fraction: float = 1.0
    row_fraction: float = 1.0
    bins: int = 256
    seed: int = SEED

    def regressor(self) -> GBTRegressor:
        """Build an MLlib estimator with these hyperparameters."""
        return GBTRegressor(
            maxIter=self.rounds,
            # MLlib fits each tree to the gradient of the squared error: twice the residual.
            stepSize=self.learning_rate / 2,
            maxDepth=int(math.log2(self.max_leaves)),
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy=str(float(self.feature_fraction)),
            subsamplingRate=self.row_fraction,
            maxBins=self.bins,
            seed=self.seed,
        )


DEFAULT_TREE_PARAMS = TreeParams()


@dataclass(frozen=True)
class DemandModel:
    """A fitted GBT model and its feature encoder. ``trees`` is None for an empty training set."""

    trees: GBTRegressionModel | None
    train_rows: int
    settings: TreeParams = DEFAULT_TREE_PARAMS
    encoding: FeatureEncoder = FeatureEncoder()

    def forecast(self, df: DataFrame) -> DataFrame:
        """Add ``forecast`` in demand units, unclipped. It is null only if there are no trees."""
        if self.trees is None:
            return df.withColumn("forecast", lit(None).cast("double"))
        predictions = self.trees.transform(self.encoding.encode(df))
        return predictions.select(*df.columns, expm1("prediction").alias("forecast"))

    def rmse_by_round(self, df: DataFrame) -> list[float]:
        """Compute the log-scale RMSE after each boosting round in a single pass over ``df``."""
        losses = self.trees.evaluateEachIteration(self.encoding.examples(df), "squared")
        return [math.sqrt(loss) for loss in losses]

    def gain_shares(self) -> dict[str, float]:
        """Return feature importances as each feature's share of the squared error reduction."""
        if self.trees is None:
            return dict.fromkeys(self.encoding.inputs, 0.0)
        return dict(
            zip(self.encoding.inputs, self.trees.featureImportances.toArray().tolist())
        )


class TrainingSet:
    """Training data that is partitioned, sorted and checkpointed once for reuse across fits.

    The input is read twice, so materialize it first.

    MLlib samples rows by partition and position. The layout depends only on the data, so a seeded
    fit is reproducible across clusters, alongside concurrent fits and after executor loss.
    """

    def __init__(self, df: DataFrame):
        self.size = df.count()
        partitioned = df.repartition(get_num_partitions(self.size), *MONTHLY_KEY)
        self._examples = checkpoint(
            FeatureEncoder().examples(partitioned.sortWithinPartitions(*MONTHLY_KEY))
        )

    def fit(self, params: TreeParams = DEFAULT_TREE_PARAMS) -> DemandModel:
        """Train one model on all rows."""
        if not self.size:
            return DemandModel(None, 0, params)
        return DemandModel(params.regressor().fit(self._examples), self.size, params)


def forecast_with_models(models: Sequence[DemandModel], df: DataFrame) -> DataFrame:
    """Return one row per input row and fitted model, with the ``model`` index and ``forecast``.

    The input is read and encoded once, so all models must use the same features.
    """
    prediction_cols = [f"_prediction{i}" for i in range(len(models))]
    scored = models[0].encoding.encode(df)
    for name, model in zip(prediction_cols, models):
        scored = model.trees.transform(scored).withColumnRenamed("prediction", name)
    forecasts = posexplode(array(*map(expm1, prediction_cols)))
    return scored.select(*df.columns, forecasts.alias("model", "forecast"))


def get_num_partitions(n_rows: int) -> int:
    """Return the training partition count: 2 for 20,000 rows, 8 for 250,000, 2,000 for a billion.

    Each level of each tree runs a job over all partitions, so both their count and size scale up.
    """
    return max(2, math.ceil(n_rows ** (2 / 3) / 500))


def get_max_parallel_fits(spark: SparkSession, rows_per_fit: int, wanted: int) -> int:
    """Return how many fits to run concurrently, capped because each caches its own training rows."""
    capacity = spark.sparkContext.defaultParallelism * _CACHED_ROWS_PER_CORE
    return max(1, min(wanted, capacity // max(1, rows_per_fit)))
