"""Jobs that convert stored increments into rescaled series and fit alert bands to them.

`x` is a point's level, min-max scaled to the range 0 to 10 within its series. Constant series have
no `x` and are excluded from bands. All series in a bundle share one band.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, percentile_approx

from driftwork.operators import bands, levels
from driftwork.operators.bands import Band
from driftwork.operators.levels import SCALE, SERIES_KEY
from driftwork.operators.scoring import SERVICE_KEY
from driftwork.sources.folders import materialize
from driftwork.sources.tables import METRICS, read_table

# Number of points per bundle that a calibrated band should flag.
TARGET_COUNT = 100
SERIES_PER_BUNDLE = 10


def _load_levels(spark: SparkSession, tables: str) -> DataFrame:
    return levels.running_levels(read_table(spark, tables, "series_steps"))


def _load_rescaled_points(
    spark: SparkSession, tables: str, scale: float = SCALE
) -> DataFrame:
    return levels.rescale_points(_load_levels(spark, tables), scale)


def running_total(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each series' levels as the cumulative sum of its deduplicated, finite increments."""
    return _load_levels(spark, tables).select(*SERIES_KEY, "pos", "delta", "level")


def normalize_series(
    spark: SparkSession, tables: str, *, scale: float = SCALE
) -> DataFrame:
    """Center each series on its mean and min-max scale it to the range 0 to `scale`."""
    return _load_levels(spark, tables).select(
        *SERIES_KEY,
        "pos",
        levels.centered_level().alias("centered"),
        levels.rescaled_level(scale).alias("scaled")
    )


def pivot_series(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot each bundle's ten rescaled series into one column per series."""
    return levels.pivot_series(
        _load_rescaled_points(spark, tables), range(1, SERIES_PER_BUNDLE + 1)
    )


def flag_out_of_band(
    spark: SparkSession, tables: str, *, low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """List the points that lie outside a band, and on which side."""
    out_of_band = bands.flag_out_of_band(
        _load_rescaled_points(spark, tables), Band(low, high)
    )
    return out_of_band.select(*SERIES_KEY, "pos", "x", "side")


def count_out_of_band(
    spark: SparkSession, tables: str, *, low: float = 0.1, high: float = 0.95
) -> DataFrame:
    """Count out-of-band points per bundle. Bundles without valid points get zero counts."""
    steps = read_table(spark, tables, "series_steps")
    series_stats = materialize(levels.compute_series_stats(steps))
    points = levels.rescale_points(levels.running_levels(steps, measured=series_stats))
    rows = points.unionByName(
        series_stats.select("bundle_id"), allowMissingColumns=True
    )
    return bands.count_out_of_band(rows, Band(low, high), by=["bundle_id"])


def band_excursions(
    spark: SparkSession, tables: str, *, low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Merge consecutive out-of-band points into excursions, so that a long breach is one alert."""
    return bands.band_excursions(_load_rescaled_points(spark, tables), Band(low, high))


def band_loss_curve(
    spark: SparkSession, tables: str, *, target: int = TARGET_COUNT
) -> DataFrame:
    """Compute each bundle's alert count and loss against `target` for a range of bands."""
    return bands.band_loss_curve(_load_rescaled_points(spark, tables), target)


def calibrate_band(
    spark: SparkSession,
    tables: str,
    *,
    target: int = TARGET_COUNT,
    scale: float = SCALE
) -> DataFrame:
    """For each bundle, find the symmetric band whose flagged count is closest to `target`."""
    return bands.calibrate_band(
        _load_rescaled_points(spark, tables, scale), target, scale
    )


def calibrate_shared_band(
    spark: SparkSession,
    tables: str,
    *,
    target: int = TARGET_COUNT,
    scale: float = SCALE
) -> DataFrame:
    """Find a single band for all bundles that flags `target` points per bundle on average."""
    return bands.calibrate_shared_band(
        _load_rescaled_points(spark, tables, scale), target, scale
    )


def search_band(
    spark: SparkSession, tables: str, *, target: int = TARGET_COUNT
) -> DataFrame:
    """Tune each bundle's band by iterative search, stopping once it flags `target` points."""
    return bands.search_band(_load_rescaled_points(spark, tables), target)


def approx_band_levels(
    spark: SparkSession, tables: str, *, low: float = 0.05, high: float = 0.95
) -> DataFrame:
    """Estimate the `low` and `high` quantiles of each bundle's points, within 0.1% rank error."""
    quantiles = percentile_approx("x", [low, high], 1000)
    return (
        _load_rescaled_points(spark, tables)
        .groupBy("bundle_id")
        .agg(
            count("*").alias("points"),
            quantiles[0].alias("low"),
            quantiles[1].alias("high"),
        )
    )


def calibrate_metric_bands(
    spark: SparkSession, tables: str, *, percent: float = 1.0
) -> DataFrame:
    """Calibrate each service's metric limits so that about `percent` of readings fall outside."""
    readings = read_table(spark, tables, "metric_readings")
    return bands.calibrate_metric_bands(readings, SERVICE_KEY, METRICS, percent)
