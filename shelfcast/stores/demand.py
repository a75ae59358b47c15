"""Tables updated incrementally from orders: monthly demand and current features per series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number
from pyspark.sql.types import IntegerType, StructField, StructType

from shelfcast.functions.dates import month_id
from shelfcast.operators.cleaning import (
    add_balances,
    pair_demand_snapshots,
    filter_positive_months,
    with_change_type,
)
from shelfcast.operators.features import series_features
from shelfcast.operators.lookup import Lookup
from shelfcast.runtime import cached
from shelfcast.schemas import MONTHLY_DEMAND, MONTHLY_KEY, SERIES_KEY, SERIES_FEATURES
from shelfcast.sources.folders import Folder
from shelfcast.sources.sizing import SUM_BYTES_PER_TASK, repartition_by_size
from shelfcast.sources.tables import (
    STREAM_LAYERS,
    LayeredTable,
    Layers,
    SnapshotTable,
    collect_partition_ids,
)

DEFAULT_BUCKETS = 16

# Push down an IN filter for up to this many changed products, so the Parquet scan skips the rest.
_MAX_PRODUCTS_IN_FILTER = 1000

_VERSIONED_FEATURES = StructType(
    [*SERIES_FEATURES, StructField("version", IntegerType())]
)


class MonthlyStore:
    """The monthly demand table, partitioned by month. A merge writes only the affected partitions.

    Non-positive balances are stored but excluded from reads, since later order lines add to them.
    """

    def __init__(self, root: Folder, max_layers: int = 1):
        self._balances = LayeredTable(
            root,
            MONTHLY_DEMAND,
            month_id("month_start"),
            add_balances,
            max_layers=max_layers,
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._balances.commits.latest() is not None

    def merge(self, balances: DataFrame, batch_id: str) -> None:
        """Insert, update and delete the rows that the balances affect. Idempotent per batch ID."""
        self._balances.add(balances, batch_id)

    def read(self) -> DataFrame:
        """Return a snapshot of current monthly demand, unaffected by later merges."""
        return self._demand(self.state())

    def state(self) -> Layers:
        """Return the current layers of each partition, as a baseline for ``changes_since``."""
        return self._balances.layers()

    def changes_since(self, previous_state: Layers) -> DataFrame:
        """Return every row in the previous or current snapshot with its ``change`` type.

        Only months with new files are compared.
        """
        current_state = self.state()
        unchanged_partitions = {
            month: layers
            for month, layers in current_state.items()
            if previous_state.get(month) == layers
        }
        previous_df, current_df = (
            self._demand(
                {
                    month: state[month]
                    for month in state.keys() - unchanged_partitions.keys()
                }
            )
            for state in (previous_state, current_state)
        )
        unchanged_df = self._demand(unchanged_partitions).withColumn(
            "old_demand", col("demand")
        )
        return with_change_type(
            pair_demand_snapshots(previous_df, current_df).unionByName(unchanged_df)
        )

    def _demand(self, state: Layers) -> DataFrame:
        single_layer = {
            month: layers for month, layers in state.items() if len(layers) == 1
        }
        multi_layer = {
            month: layers for month, layers in state.items() if len(layers) > 1
        }
        # Keys are unique within a layer, so map-side aggregation would only waste memory.
        multi_layer_df = self._balances.read_layers(multi_layer)
        aggregated_df = add_balances(
            repartition_by_size(
                multi_layer_df, *MONTHLY_KEY, bytes_per_task=SUM_BYTES_PER_TASK
            )
        )
        return filter_positive_months(
            self._balances.read_layers(single_layer).union(aggregated_df)
        )


def merged_monthly_demand(out: Folder) -> MonthlyStore:
    """Return the monthly demand table into which delivered files are merged."""
    return MonthlyStore(out / "merged_monthly_demand")


def live_monthly_demand(out: Folder) -> MonthlyStore:
    """Return the monthly demand table maintained by the order stream."""
    return MonthlyStore(out / "live_monthly_demand", STREAM_LAYERS)


def rebuilt_monthly_demand(out: Folder) -> SnapshotTable:
    """Return the monthly demand table that is rebuilt from the full order history on each run."""
    return SnapshotTable(out / "monthly_demand", MONTHLY_DEMAND)


class FeatureStore:
    """The current lag and rolling features of every series, and the underlying demand history.

    A late-arriving order line can add or remove any past month and shift all lags, so the full
    history is retained. A batch writes only its own balances and a new version of each affected
    series; a series left without demand gets a tombstone version with null features. Both tables
    are hash-bucketed and sorted by series key. ``buckets`` applies only to a new table; an existing
    table keeps its bucket count.
    """

    def __init__(
        self,
        root: Folder,
        buckets: int = DEFAULT_BUCKETS,
        max_layers: int = STREAM_LAYERS,
    ):
        root /= next(iter(root.names()), f"buckets-{buckets}")
        bucket = pmod(F.hash(*SERIES_KEY), lit(int(root.name.removeprefix("buckets-"))))
        self.history = LayeredTable(
            root / "history",
            MONTHLY_DEMAND,
            bucket,
            add_balances,
            SERIES_KEY,
            max_layers,
        )
        self.versions = LayeredTable(
            root / "current",
            _VERSIONED_FEATURES,
            bucket,
            _get_latest_versions,
            SERIES_KEY,
            max_layers,
        )

    def merge(self, balances: DataFrame, batch_id: str) -> None:
        """Upsert features for the series in a batch, and tombstone those left without demand."""
        if self.versions.commits.has(batch_id):
            return
        with cached(balances):
            self.history.add(balances, batch_id)
            changed_keys = Lookup(balances.select(SERIES_KEY).distinct(), SERIES_KEY)

        history = self.history.read(
            collect_partition_ids(changed_keys.table, self.history.partition)
        )
        products = changed_keys.table.select("product_code").head(
            _MAX_PRODUCTS_IN_FILTER + 1
        )
        if len(products) <= _MAX_PRODUCTS_IN_FILTER:
            history = history.filter(
                col("product_code").isin({row[0] for row in products})
            )
        history = changed_keys.join(history, "left_semi")
        history = repartition_by_size(
            history, *SERIES_KEY, bytes_per_task=SUM_BYTES_PER_TASK
        )
        updated_features = series_features(
            filter_positive_months(add_balances(history))
        )
        version = lit(len(self.versions.commits.all()))
        upserts = changed_keys.table.join(
            updated_features, SERIES_KEY, "left"
        ).withColumn("version", version)
        self.versions.add(upserts, batch_id)

    def read(self) -> DataFrame:
        """Return the latest feature row for each series that has demand."""
        return (
            _get_latest_versions(self.versions.read())
            .dropna(subset="observations")
            .drop("version")
        )


def _get_latest_versions(features: DataFrame) -> DataFrame:
    version_rank = row_number().over(
        Window.partitionBy(SERIES_KEY).orderBy(desc("version"))
    )
    return features.withColumn("age", version_rank).filter(col("age") == 1).drop("age")
