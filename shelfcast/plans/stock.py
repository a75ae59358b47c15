"""Jobs that compute, evaluate and refresh the stock policy for lumpy series."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import LEAD_TIME_MONTHS, SERVICE_Z, TRAIN_CUTOFF
from shelfcast.operators import inventory, routing
from shelfcast.plans import stages
from shelfcast.schemas import STOCK_POLICY
from shelfcast.sources.folders import resolve_output_folder
from shelfcast.sources.tables import SnapshotTable, publish
from shelfcast.stores.releases import Releases


def lumpy_policy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = TRAIN_CUTOFF,
    z: float = SERVICE_Z,
    lead_months: float = LEAD_TIME_MONTHS,
) -> DataFrame:
    """Write each lumpy series' safety stock and reorder point (99% service level by default)."""
    policy_df = inventory.stock_policy(
        stages.load_classified_demand(spark, data_dir), cutoff, z, lead_months
    )
    return publish(policy_df, resolve_output_folder(spark, out_dir) / "lumpy_policy")


def policy_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAIN_CUTOFF,
    z: float = SERVICE_Z,
    lead_months: float = LEAD_TIME_MONTHS,
) -> DataFrame:
    """Compute summary statistics for the recommended safety stocks and reorder points."""
    policy_df = inventory.stock_policy(
        stages.load_classified_demand(spark, data_dir), cutoff, z, lead_months
    )
    return inventory.policy_summary(policy_df)


def policy_service_level(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = TRAIN_CUTOFF,
    z: float = SERVICE_Z,
) -> DataFrame:
    """Backtest how often each reorder point covers monthly demand from ``cutoff`` onwards."""
    return inventory.service_level(
        stages.load_classified_demand(spark, data_dir), cutoff, z
    )


def policy_sensitivity(
    spark: SparkSession, data_dir: str, *, cutoff: date = TRAIN_CUTOFF
) -> DataFrame:
    """Compute the stock required at lower service levels and at longer lead times."""
    return inventory.sensitivity(
        inventory.stock_policy(stages.load_classified_demand(spark, data_dir), cutoff)
    )


def policy_refresh_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    cutoff: date = TRAIN_CUTOFF,
    z: float = SERVICE_Z,
    lead_months: float = LEAD_TIME_MONTHS,
) -> DataFrame:
    """Refresh the stored stock policy and return its diff against the served policy.

    The table is initialized from the served policy, deduplicated by series. The recomputed policy
    replaces every row, so inserts, updates and deletes are committed together as the next snapshot.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    served_policy_df = routing.get_first_entries(
        Releases(output_folder).current(data_dir).policy
    )
    table = SnapshotTable(output_folder / "stock_policy", STOCK_POLICY)
    if not table.exists():
        served_policy_df = table.write(served_policy_df)
    new_policy_df = inventory.stock_policy(
        stages.load_classified_demand(spark, data_dir), cutoff, z, lead_months
    )
    return inventory.policy_changes(served_policy_df, table.write(new_policy_df))
