"""Thresholds, seeds and the hyperparameter grid for the fare analysis."""

# Previews and reports.
PREVIEW_ROWS = 20
REPORT_EXAMPLES = 5

# Charts. The fare limit is inclusive and the distance limit is exclusive.
CHART_FARE_LIMIT = 100.0
CHART_DISTANCE_LIMIT = 50.0
HISTOGRAM_BINS = 50
RESIDUAL_BINS = 20
BAND_POINTS = 100
DENSITY_POINTS = 200

# Sampling for quick charts.
SAMPLE_FRACTION = 0.1
HISTOGRAM_SEED = 36
SCATTER_SEED = 42

# The modelling set: standard-rate trips within the IQR outlier fences.
STANDARD_RATE_CODE = 1
IQR_MULTIPLIER = 1.5
QUARTILE_RANK_ERROR = 0.01
MAX_DURATION_MINUTES = 180.0

# Train/test split and hyperparameter tuning.
TRAIN_FRACTION = 0.8
SPLIT_SEED = 42
FOLDS = 3
REG_PARAMS = (0.001, 0.01, 0.1)
ELASTIC_NET_PARAMS = (0.0, 0.5, 1.0)
MAX_ITERS = (100, 200)

# Minimum R2 for each verdict; anything lower is rated poor.
GOOD_R2 = 0.7
ACCEPTABLE_R2 = 0.5
