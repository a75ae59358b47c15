"""Feature imputation and vector assembly for MLlib trees, which do not support missing values."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit

from shelfcast.functions.numbers import finite_or_null
from shelfcast.operators.features import log_target
from shelfcast.schemas import LEVEL_FEATURES, MODEL_FEATURES, DISPERSION_FEATURES

# Sentinel for a missing feature with no fallback. It is lower than any valid value.
_MISSING_VALUE = -1.0


@dataclass(frozen=True)
class FeatureEncoder:
    """Assembles a model's features in order, passing non-missing values through unchanged.

    A missing lookback feature is imputed from the first available feature of the same kind (level
    or dispersion) in that row, so a short series is scored on the history it has.
    """

    inputs: tuple[str, ...] = tuple(MODEL_FEATURES)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector column.

        Uses one expression per feature because Spark would run an array lambda without codegen.
        """
        imputed = array(*(_impute_feature(name) for name in self.inputs))
        return (
            df.withColumns(
                {
                    "_level": _coalesce_finite(LEVEL_FEATURES),
                    "_spread": _coalesce_finite(DISPERSION_FEATURES),
                }
            )
            .withColumn("features", array_to_vector(imputed))
            .drop("_level", "_spread")
        )

    def examples(self, df: DataFrame) -> DataFrame:
        """Return ``features`` and ``label`` columns. The input rows must have known demand."""
        return self.encode(df).select("features", log_target().alias("label"))


def _coalesce_finite(feature_cols: list[str]) -> Column:
    return coalesce(
        *(finite_or_null(col(name)) for name in feature_cols), lit(_MISSING_VALUE)
    )


def _impute_feature(name: str) -> Column:
    """Return the feature's value, or its fallback if the value is null or non-finite."""
    fallback = lit(_MISSING_VALUE)
    if name in LEVEL_FEATURES or name in DISPERSION_FEATURES:
        fallback = col("_level" if name in LEVEL_FEATURES else "_spread")
    return coalesce(finite_or_null(col(name).cast("double")), fallback)
