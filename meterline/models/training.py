"""Training and evaluation of the tuned model that predicts fare from distance."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from meterline import settings
from meterline.columns import DISTANCE, FARE, PREDICTION, RESIDUAL
from meterline.functions.draws import assign_fold
from meterline.functions.trips import get_id_columns
from meterline.models.elastic_net import (
    LinearModel,
    Hyperparameters,
    tune,
    build_param_grid,
)
from meterline.models.fare_line import TRIMMED_COLUMNS, ModellingSet, StandardRateSet
from meterline.operators.cleaning import (
    get_default_rate_code,
    filter_standard_rate_trips,
)
from meterline.operators.moments import Moments, collect_moments_by_group
from meterline.operators.outliers import Fence
from meterline.operators.profiling import take_ordered
from meterline.operators.relations import Line
from meterline.operators.tally import WEIGHT, FrequencyTable
from meterline.sources.files import Journal
from meterline.sources.frames import create_small_df

FOLD = "fold"

_SUMMARY_SCHEMA = """
    fare_q1 double, fare_q3 double, distance_q1 double, distance_q3 double,
    model_rows bigint, train_rows bigint, test_rows bigint,
    reg_param double, elastic_net_param double, max_iter int,
    slope double, intercept double, rmse double, r2 double"""


class Split(NamedTuple):
    """Assignment of trips to the test set and training folds, independent of file layout.

    Without a ``key``, each row is assigned independently based on its id, distance, fare and row
    number among duplicates of those columns, so heavy duplication cannot skew the split ratios.
    Row numbering shuffles those three columns once. With a key there is no shuffle, and rows that
    share a key get the same assignment.
    """

    key: Sequence[str] | None = None
    seed: int = settings.SPLIT_SEED
    train_share: float = settings.TRAIN_FRACTION
    folds: int = settings.FOLDS

    def apply(self, trips: DataFrame, default_rate: float | None) -> StandardRateSet:
        """Assign a ``fold`` to each standard-rate trip and include it in the frequency table."""
        df = filter_standard_rate_trips(trips, default_rate)
        key = self.key
        if key is None:
            df = FrequencyTable.of(
                df, *get_id_columns(df), DISTANCE, FARE
            ).numbered_rows()
            key = df.columns
        df = df.withColumn(
            FOLD, assign_fold(key, self.seed, self.train_share, self.folds)
        )
        return StandardRateSet(
            df, FrequencyTable.of(df, *TRIMMED_COLUMNS, FOLD), default_rate
        )


@dataclass(frozen=True)
class TrainedModel:
    """A tuned model with its training and test data. Test trips have a null ``fold``."""

    modelling_set: ModellingSet
    split: Split
    setting: Hyperparameters
    model: LinearModel
    train_rows: int
    test: Moments

    @property
    def line(self) -> Line:
        """The model's regression line of fare on distance."""
        return Line(self.model.coefficients[DISTANCE], self.model.intercept)

    @property
    def standard_rows(self) -> int:
        """The number of standard-rate trips before outlier removal."""
        return self.modelling_set.fences[0].rows_in

    def summary(self) -> DataFrame:
        """Return one row of quartiles, counts, hyperparameters, coefficients and test metrics."""
        fare_fence, distance_fence = self.modelling_set.fences
        quartiles = (fare_fence.q1, fare_fence.q3, distance_fence.q1, distance_fence.q3)
        counts = (self.train_rows + self.test.count, self.train_rows, self.test.count)
        metrics = (self.model.rmse(self.test), self.model.r2(self.test))
        row = (*quartiles, *counts, *self.setting, *self.line, *metrics)
        return create_small_df(
            self.modelling_set.rows.sparkSession, [row], _SUMMARY_SCHEMA
        )

    def training_tally(self) -> FrequencyTable:
        """Return the frequency table of the trips used to tune and fit the model."""
        return self.modelling_set.tally.where(isnotnull(FOLD))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add a ``prediction`` column with the fare predicted from each trip's distance."""
        return trips.withColumn(PREDICTION, self.line.at(DISTANCE))

    def test_trips(self) -> DataFrame:
        """Return the id (if present), distance and fare of every test trip."""
        df = self.modelling_set.rows
        return df.where(isnull(FOLD)).select(*get_id_columns(df), DISTANCE, FARE)

    def test_predictions(self) -> DataFrame:
        """Return ``test_trips`` with the model's ``prediction``."""
        return self.predict(self.test_trips())

    def preview(self) -> DataFrame:
        """Return the first 20 ``test_predictions``, ordered by id, distance and fare."""
        return take_ordered(self.test_predictions())

    def test_residuals(self) -> FrequencyTable:
        """Return the frequency table of the test trips with a ``residual`` column."""
        holdout = self.modelling_set.tally.where(isnull(FOLD))
        return holdout.with_columns({RESIDUAL: self.line.residual(DISTANCE, FARE)})

    def test_range(self) -> tuple[float, float] | tuple[None, None]:
        """Return the minimum and maximum across actual and predicted test fares."""
        if not self.test.count:
            return None, None
        slope, intercept = self.line
        prediction_bounds = [
            distance * slope + intercept for distance in self.test.range(DISTANCE)
        ]
        values = [*self.test.range(FARE), *prediction_bounds]
        return min(values), max(values)

    def save(self, path: str) -> None:
        """Atomically save the model and the metadata needed to reproduce its test set."""
        Journal(self.modelling_set.rows.sparkSession, path).append(
            {
                "model": asdict(self.model),
                "setting": self.setting._asdict(),
                "split": self.split._asdict(),
                "default_rate": self.modelling_set.default_rate,
                "fences": [asdict(fence) for fence in self.modelling_set.fences],
                "train_rows": self.train_rows,
            }
        )

    @classmethod
    def load(cls, path: str, trips: DataFrame) -> Self | None:
        """Load the latest model, evaluated on the test split of ``trips``, or None if absent."""
        saved = Journal(trips.sparkSession, path).latest()
        if saved is None:
            return None
        split = Split(**saved["split"])
        fences = [Fence(**fence) for fence in saved["fences"]]
        modelling_set = ModellingSet.inside(
            split.apply(trips, saved["default_rate"]), fences
        )
        test_moments = _get_holdout_moments(compute_fold_moments(modelling_set))
        params_and_model = Hyperparameters(**saved["setting"]), LinearModel(
            **saved["model"]
        )
        return cls(
            modelling_set, split, *params_and_model, saved["train_rows"], test_moments
        )


def compute_fold_moments(modelling_set: ModellingSet) -> dict[int | None, Moments]:
    """Compute distance and fare moments per fold. The frequency table must include ``fold``."""
    groups = collect_moments_by_group(
        modelling_set.tally.entries, [DISTANCE, FARE], [FOLD], WEIGHT
    )
    return {fold: moments for (fold,), moments in groups.items()}


def _get_holdout_moments(fold_moments: dict[int | None, Moments]) -> Moments:
    return fold_moments.get(None, Moments.pool([DISTANCE, FARE], []))


def train(
    trips: DataFrame,
    key: Sequence[str] | None = None,
    param_grid: Sequence[Hyperparameters] | None = None,
) -> TrainedModel:
    """Filter and split trips, remove outliers, tune the model and evaluate it on the test set.

    Invalid trips are rejected and rate codes imputed as in cleaning, so raw and cleaned trips give
    the same model. ``key`` is passed to ``Split``. Fold assignment does not depend on the outlier
    fences, so one frequency table of fare, distance and fold is reused by every later step.
    """
    split = Split(key)
    modelling_set = ModellingSet.trimming(
        split.apply(trips, get_default_rate_code(trips))
    )
    fold_moments = compute_fold_moments(modelling_set)
    train_folds = [fold_moments[fold] for fold in sorted(fold_moments.keys() - {None})]
    best_params, model = tune(train_folds, FARE, param_grid or build_param_grid())
    train_rows = sum(fold.count for fold in train_folds)
    return TrainedModel(
        modelling_set,
        split,
        best_params,
        model,
        train_rows,
        _get_holdout_moments(fold_moments),
    )
