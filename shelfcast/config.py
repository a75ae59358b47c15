"""Business constants used as parameter defaults by operators and jobs."""

from dataclasses import dataclass
from datetime import date

# Train on months before TRAIN_CUTOFF, test from TEST_CUTOFF onward, and validate on those between.
TRAIN_CUTOFF = date(2016, 1, 1)
TEST_CUTOFF = date(2016, 7, 1)
FOLD_MONTHS = (date(2016, 1, 1), date(2016, 2, 1), date(2016, 3, 1))
TEST_MONTHS = (*(date(2016, month, 1) for month in range(7, 13)), date(2017, 1, 1))
RUN_MONTH = date(2017, 4, 1)
REPLAYED_MONTHS = (date(2016, 10, 1), date(2016, 11, 1), date(2016, 12, 1))
SPLITS = ("train", "valid", "test")

# Thresholds on the average demand interval and the squared coefficient of variation that separate
# the four demand classes (Syntetos, Boylan and Croston, 2005).
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49

# Planning method for each demand class.
METHOD_BY_TYPE = {
    "erratic": "model",
    "intermittent": "croston",
    "lumpy": "policy",
    "smooth": "model",
}
DEMAND_TYPES = tuple(METHOD_BY_TYPE)
MODELLED_TYPES = tuple(
    name for name, method in METHOD_BY_TYPE.items() if method == "model"
)

# Excluded from the shared model: its order quantities are about 100x those of other categories.
OUTLIER_CATEGORY = "Category_019"

# Model features: lags and rolling windows (in rows per series), and the warehouses to encode.
LAGS = (1, 2, 3, 6, 12)
ROLLING_WINDOWS = (3, 6, 12)
WAREHOUSES = ("Whse_A", "Whse_C", "Whse_J", "Whse_S")

# Feature columns used as naive baseline forecasts, and the baseline that methods must outperform.
BASELINES = ("demand_lag1", "demand_rolling_mean_3m")
MAIN_BASELINE = "demand_rolling_mean_3m"

# Z-score for each service level, and the stock policy's service level and lead time.
Z_BY_SERVICE_LEVEL = {"95%": 1.65, "97.5%": 1.96, "99%": 2.33}
SERVICE_Z = Z_BY_SERVICE_LEVEL["99%"]
LEAD_TIME_MONTHS = 1.0

# Cumulative share of total units that defines the head of the Pareto curve.
HEAD_SHARE = 0.8

# Thresholds in demand units for mean absolute error (release gate, alerts) and input drift.
MAX_MAE = 15_000.0
MAX_MEAN_LAG1 = 30_000.0

SEED = 42


@dataclass(frozen=True)
class ExperimentConfig:
    """Train/validation/test split and excluded category for a candidate model."""

    train_cutoff: date = TRAIN_CUTOFF
    test_cutoff: date = TEST_CUTOFF
    folds: tuple[date, ...] = FOLD_MONTHS
    excluded_category: str | None = OUTLIER_CATEGORY

    def __post_init__(self):
        if not self.folds or not all(
            self.train_cutoff <= f < self.test_cutoff for f in self.folds
        ):
            raise ValueError(
                "There must be folds, from the training cutoff up to the test cutoff."
            )


@dataclass(frozen=True)
class PlanningConfig:
    """Stock policy service level and lead time, and the category excluded from modelling."""

    z: float = SERVICE_Z
    lead_months: float = LEAD_TIME_MONTHS
    excluded_category: str | None = OUTLIER_CATEGORY


DEFAULT_EXPERIMENT_CONFIG = ExperimentConfig()
DEFAULT_PLANNING_CONFIG = PlanningConfig()
