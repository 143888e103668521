"""Apply and calibrate alert bands over rescaled values `x`."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnan,
    least,
    lit,
    map_from_entries,
    pmod,
    rint,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from driftwork.functions.clock import epoch_minute
from driftwork.functions.nesting import bind, pairwise, struct_of
from driftwork.functions.numbers import finite_or_null, squared
from driftwork.operators.levels import SCALE, SERIES_KEY
from driftwork.operators.profiles import build_metric_structs
from driftwork.operators.relational import (
    computed_once,
    join_hot_keys,
    estimate_task_count,
)
from driftwork.operators.runs import consecutive_runs
from driftwork.operators.selection import midpoint, find_nearest_count_threshold
from driftwork.sources.folders import materialize

# Extra distinct values the search keeps beyond the target, since rounding can cause ties.
SPARE_LEVELS = 8

# A value must exceed a limit by more than this fraction of the band width to count as a breach.
BREACH_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Band:
    """Fixed lower and upper bounds, as fractions of the scale. Both bounds are inclusive."""

    low: float = 0.05
    high: float = 0.95
    scale: float = SCALE

    def is_below(self, x: Column) -> Column:
        """Check whether `x` is below the lower bound."""
        return x < self.low * self.scale

    def is_above(self, x: Column) -> Column:
        """Check whether `x` is above the upper bound. Excludes NaN, which Spark sorts last."""
        return (x > self.high * self.scale) & ~isnan(x)

    def is_outside(self, x: Column) -> Column:
        """Check whether `x` is outside the band; false for null."""
        return (self.is_below(x) | self.is_above(x)).eqNullSafe(True)


def flag_out_of_band(points: DataFrame, band: Band) -> DataFrame:
    """Return out-of-band points with their `side` and `depth`, the distance past the bound."""
    x = col("x")
    is_low = band.is_below(x)
    return points.filter(band.is_outside(x)).withColumns(
        {
            "side": when(is_low, "low").otherwise("high"),
            "depth": greatest(band.low * band.scale - x, x - band.high * band.scale),
        }
    )


def count_out_of_band(
    points: DataFrame, band: Band, by: Sequence[str] = ()
) -> DataFrame:
    """Count total and out-of-band points. A null `x` is not counted, but its group is returned."""
    x = col("x")
    return points.groupBy(*by).agg(
        count(x).alias("points"),
        count_if(band.is_below(x)).alias("below"),
        count_if(band.is_above(x)).alias("above"),
        count_if(band.is_outside(x)).alias("flagged"),
    )


def band_excursions(points: DataFrame, band: Band) -> DataFrame:
    """Merge consecutive out-of-band points on the same side into excursions."""
    out_of_band = flag_out_of_band(points, band).withColumns(
        {"start_pos": col("pos"), "end_pos": col("pos")}
    )
    agg_funcs = {"start_pos": F.min, "end_pos": F.max, "depth": F.max}
    return consecutive_runs(
        out_of_band, [*SERIES_KEY, "side"], "ordinal", agg_funcs
    ).select(
        *SERIES_KEY,
        "start_pos",
        "end_pos",
        col("length").alias("points"),
        "side",
        "depth",
    )


def _loss(target: int) -> Column:
    return squared(col("flagged") - target).alias("loss")


def band_loss_curve(points: DataFrame, target: int, scale: float = SCALE) -> DataFrame:
    """Compute each bundle's flagged count and loss for symmetric bands with alpha from 0% to 100%.

    Each point is bucketed by the first band that flags it; the curve is the cumulative count.
    """
    x, pct_per_unit = col("x"), 100 / scale
    # The first band to flag a point is either the one with the nearest bound or the next one.
    nearest_pct = rint(least(x, scale - x) * pct_per_unit).cast("int")
    margin = nearest_pct / pct_per_unit
    bucket = when((x < margin) | (x > scale - margin), nearest_pct).otherwise(
        nearest_pct + 1
    )
    newly_flagged = coalesce(try_element_at("entering", col("alpha_pct")), lit(0))
    flagged = F.sum("new").over(Window.partitionBy("bundle_id").orderBy("alpha_pct"))
    return (
        points.groupBy("bundle_id", bucket.alias("alpha_pct"))
        .count()
        .groupBy("bundle_id")
        .agg(
            map_from_entries(collect_list(struct("alpha_pct", "count"))).alias(
                "entering"
            )
        )
        .withColumn("alpha_pct", explode(sequence(lit(0), lit(100))))
        .select("bundle_id", "alpha_pct", newly_flagged.alias("new"))
        .select("bundle_id", "alpha_pct", flagged.alias("flagged"))
        .select("*", _loss(target))
    )


def _edge_distance(x: Column, scale: float) -> Column:
    return least(x, scale - x) / scale


def _edge_distances(points: DataFrame, scale: float) -> DataFrame:
    return points.select("bundle_id", _edge_distance(col("x"), scale).alias("distance"))


def _band_columns(target: int, scale: float) -> list[Column]:
    alpha = col("alpha")
    bounds = (scale * alpha).alias("low"), (scale * (1 - alpha)).alias("high")
    return [col("points"), alpha, *bounds, col("flagged"), _loss(target)]


def calibrate_band(points: DataFrame, target: int, scale: float = SCALE) -> DataFrame:
    """Find the exact symmetric band per bundle whose flagged count is closest to `target`."""
    distances = materialize(_edge_distances(points, scale))
    thresholds = find_nearest_count_threshold(distances, ["bundle_id"], lit(target))
    return thresholds.select("bundle_id", *_band_columns(target, scale))


def calibrate_shared_band(
    points: DataFrame, target_per_bundle: int, scale: float = SCALE
) -> DataFrame:
    """Find one symmetric band whose flagged count is closest to the total target over all bundles."""
    distances = materialize(_edge_distances(points, scale).withColumn("pool", lit(0)))
    target = target_per_bundle * distances.agg(count_distinct("bundle_id")).first()[0]
    threshold = find_nearest_count_threshold(distances, ["pool"], lit(target))
    return threshold.select(
        lit(target).cast("long").alias("target"), *_band_columns(target, scale)
    )


def calibrate_metric_bands(
    readings: DataFrame, keys: Sequence[str], metrics: Sequence[str], target_pct: float
) -> DataFrame:
    """Compute limits, in each metric's units, whose flagged percentage is closest to `target_pct`."""
    group_keys = [*keys, "metric"]
    min_value = col("least")
    max_value = col("greatest")
    agg_funcs = {"least": F.min, "greatest": F.max}

    def get_range_cols(metric: str) -> dict[str, Column]:
        return {name: col(f"{metric}_{name}") for name in agg_funcs}

    def compute_distance(metric: str) -> dict[str, Column]:
        value, (low, high) = finite_or_null(metric), get_range_cols(metric).values()
        return {"distance": try_divide(least(value - low, high - value), high - low)}

    agg_exprs = (
        fn(finite_or_null(m)).alias(f"{m}_{name}")
        for m in metrics
        for name, fn in agg_funcs.items()
    )
    ranges = materialize(readings.groupBy(*keys).agg(*agg_exprs))
    distances = (
        join_hot_keys(readings, ranges, keys)
        .select(*keys, inline(build_metric_structs(metrics, compute_distance)))
        .filter(col("distance").isNotNull())
    )
    margin = col("alpha") * (max_value - min_value)
    bounds = (min_value + margin).alias("low"), (max_value - margin).alias("high")
    return (
        find_nearest_count_threshold(
            distances, group_keys, col("points") * target_pct / 100
        )
        .join(
            ranges.select(*keys, inline(build_metric_structs(metrics, get_range_cols))),
            group_keys,
        )
        .select(*group_keys, "points", "alpha", *bounds, "flagged")
    )


def find_breaches(
    readings: DataFrame, limits: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return an alert for each finite value outside the `limits`, if any, for its keys and metric."""
    value = col("worst")
    low = col("low")
    high = col("high")
    tolerance = (high - low) * BREACH_TOLERANCE
    side = when(low - value > tolerance, "low").when(value - high > tolerance, "high")
    unpivoted = readings.select(
        *keys,
        epoch_minute("ts").alias("tick"),
        col("received_at").alias("first_received_at"),
        inline(
            build_metric_structs(
                metrics, lambda metric: {"worst": finite_or_null(metric)}
            )
        ),
    )
    threshold = when(value < low, low).otherwise(high)
    breaches = join_hot_keys(unpivoted, limits, [*keys, "metric"]).filter(
        side.isNotNull()
    )
    return breaches.withColumns(
        {"side": side, "breaches": lit(1), "threshold": threshold}
    )


def merge_alerts(alerts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate alerts by `keys`, which must include `side`. The result is order-independent."""
    worst = when(col("side") == "low", F.min("worst")).otherwise(F.max("worst"))
    return alerts.groupBy(*keys).agg(
        F.sum("breaches").alias("breaches"),
        F.max("threshold").alias("threshold"),
        worst.alias("worst"),
        F.min("first_received_at").alias("first_received_at"),
    )


def _candidate_alphas(value_counts: Column, scale: float) -> Column:
    """Return one alpha per possible flagged count: 0 and the midpoints between edge distances.

    The list may be truncated after a value marked `frontier`, so all candidates stop short of it.
    """

    def get_distances(entries: Column) -> Column:
        return array_append(
            transform(entries["x"], lambda x: _edge_distance(x, scale)), 1.0
        )

    def get_midpoints(limit: Column) -> Column:
        in_range = F.filter(
            get_distances(value_counts), lambda distance: distance <= limit
        )
        return bind(
            array_distinct(sort_array(in_range)),
            lambda values: pairwise(values, midpoint),
        )

    max_distance = array_min(
        get_distances(F.filter(value_counts, lambda entry: entry["frontier"]))
    )
    return array_prepend(bind(max_distance, get_midpoints), 0.0)


def _bisect(value_counts: Column, alphas: Column, target: int, scale: float) -> Column:
    """Binary search `alphas`, stopping on an exact match. Return a struct with `best` and `trials`."""

    def evaluate_alpha(alpha: Column) -> Column:
        low, high = scale * alpha, scale * (1 - alpha)
        flagged = aggregate(
            value_counts,
            lit(0).cast("long"),
            lambda acc, v: when(
                (v["x"] < low) | (v["x"] > high), acc + v["count"]
            ).otherwise(acc),
        )
        return bind(
            flagged, lambda n: struct_of(miss=F.abs(n - target), flagged=n, alpha=alpha)
        )

    def bisect_step(state: Column, _: Column) -> Column:
        mid = shiftright(state["lower"] + state["upper"], 1)

        def update_state(result: Column) -> Column:
            return struct_of(
                lower=when(result["flagged"] <= target, mid + 1).otherwise(
                    state["lower"]
                ),
                upper=when(result["flagged"] >= target, mid).otherwise(state["upper"]),
                best=least(result, state["best"]),
                trials=state["trials"] + 1,
            )

        has_candidates = state["lower"] < state["upper"]
        return when(
            has_candidates, bind(evaluate_alpha(get(alphas, mid)), update_state)
        ).otherwise(state)

    null_result = lit(None).cast("struct<miss: bigint, flagged: bigint, alpha: double>")
    initial_state = struct_of(
        lower=lit(0), upper=size(alphas), best=null_result, trials=lit(0)
    )
    return aggregate(alphas, initial_state, bisect_step)


def search_band(points: DataFrame, target: int, scale: float = SCALE) -> DataFrame:
    """Tune each bundle's symmetric band by binary search, stopping once it flags `target` points.

    A band that flags the `target + 1` most extreme distinct values of either tail already exceeds
    the target, so only a few more than that are collected. A salted top-k pass runs first so that
    no task sorts a whole large bundle. Only bands this list can count exactly are evaluated.
    """
    x, top_k = col("x"), target + SPARE_LEVELS
    is_low = x < scale / 2

    def select_tails(df: DataFrame, *salt: Column) -> DataFrame:
        window = Window.partitionBy("bundle_id", is_low, *salt).orderBy(
            least(x, scale - x)
        )
        return df.withColumn("place", row_number().over(window)).filter(
            f"place <= {top_k}"
        )

    value_counts = materialize(points.groupBy("bundle_id", "x").count())
    entry = struct_of(x=x, count=col("count"), frontier=col("place") == top_k)
    candidates = (
        select_tails(
            select_tails(
                value_counts, pmod(xxhash64(x), lit(estimate_task_count(points)))
            )
        )
        .groupBy("bundle_id")
        .agg(collect_list(entry).alias("tallies"))
        .transform(computed_once, alphas=_candidate_alphas(col("tallies"), scale))
    )
    return (
        value_counts.groupBy("bundle_id")
        .agg(F.sum("count").alias("points"))
        .join(candidates, "bundle_id")
        .withColumn("search", _bisect(col("tallies"), col("alphas"), target, scale))
        .select("bundle_id", "points", "search.best.*", "search.trials")
        .select("bundle_id", "points", "alpha", "flagged", _loss(target), "trials")
    )
