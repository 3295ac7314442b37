"""Multi-week forecasts of daily pickups per zone: level x weekly pattern x seasonal factor.

Daily counts are never clipped or imputed. Weeks are combined with trimmed means, so a one-day spike
of duplicates cannot skew the forecast, while a level shift lasting most of three weeks is tracked.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from meterline.analytics.demand import with_holiday_flag
from meterline.functions.trips import is_known_zone, pickup_date
from meterline.workspace import snapshot

_ZONE_COLUMN = "pickup_location_id"
# The citywide total is modelled as an extra zone, with a sentinel id that no known zone uses.
_CITYWIDE_ZONE_SQL = "double('infinity')"
_WEEKS_PER_YEAR = 52
_HISTORY_WEEKS = 2 * _WEEKS_PER_YEAR
_LEVEL_WINDOW_WEEKS = (3, 6, 13, 26, 52)
_NOISE_THRESHOLD_STDDEVS = 3
# A zone needs about this many pickups per day type before its pattern outweighs the citywide prior.
_PATTERN_PRIOR_PICKUPS = 30
# Day types: Monday is 0, Sunday is 6, and holidays are 7.
_DAY_TYPE_SQL = "IF(is_holiday, 7, weekday(date))"


def daily_zone_pickups(trips: DataFrame) -> DataFrame:
    """Count ``pickups`` per known zone and ``date``, for use as forecast history."""
    known_zone_df = trips.filter(is_known_zone(_ZONE_COLUMN))
    return known_zone_df.groupBy(_ZONE_COLUMN, pickup_date().alias("date")).agg(
        expr("count(*) AS pickups")
    )


def forecast_pickups(
    history: DataFrame, holidays: DataFrame, start: date, days: int
) -> DataFrame:
    """Return ``forecast_pickups`` for ``days`` dates from ``start``, per previously seen zone."""
    grid_df = snapshot(_build_zone_date_grid(history, holidays, start, days)).frame
    # A holiday biases its week's mean downward; the second pass corrects for this.
    first_pass_df = grid_df.join(
        _estimate_day_type_factors(grid_df.withColumn("pattern", lit(1))),
        ["zone", "kind"],
    )
    second_pass_df = grid_df.join(
        snapshot(_estimate_day_type_factors(first_pass_df)).frame, ["zone", "kind"]
    )
    weekly_df = (
        second_pass_df.filter("weeks_ago >= 0")
        .groupBy("zone", "weeks_ago")
        .agg(expr("coalesce(try_divide(sum(pickups), sum(pattern)), 0) AS level"))
    )
    return (
        second_pass_df.filter(f"weeks_ago < 0 AND zone < {_CITYWIDE_ZONE_SQL}")
        .join(_estimate_levels(weekly_df), "zone")
        .join(_estimate_seasonal_factors(weekly_df), "weeks_ago", "left")
        .selectExpr(
            f"zone AS {_ZONE_COLUMN}",
            "date",
            "level * pattern * coalesce(season, 1) AS forecast_pickups",
        )
    )


def backtest(trips: DataFrame, holidays: DataFrame, days: int = 28) -> DataFrame:
    """Hold out the last ``days`` dates and return their forecasts with ``actual_pickups``."""
    history = snapshot(daily_zone_pickups(trips), last=F.max("date"))
    start = (history.metrics["last"] or date.today()) - timedelta(days - 1)
    return (
        forecast_pickups(history.frame, holidays, start, days)
        .join(
            history.frame.filter(col("date") >= start), [_ZONE_COLUMN, "date"], "left"
        )
        .selectExpr(
            _ZONE_COLUMN,
            "date",
            "coalesce(pickups, 0) AS actual_pickups",
            "forecast_pickups",
        )
    )


def _trimmed_mean_sql(array_sql: str, one_in: int) -> str:
    """Return SQL for an array's mean after trimming ``1 / one_in`` from each tail, or 0 if empty.

    With three or more values, at least the minimum and maximum are dropped.
    """
    trim_count = f"int((size({array_sql}) + {one_in - 3}) DIV {one_in})"
    retained_count = f"size({array_sql}) - 2 * {trim_count}"
    trimmed_sql = f"slice(sort_array({array_sql}), {trim_count} + 1, {retained_count})"
    return f"aggregate({trimmed_sql}, 0D, (total, value) -> total + value) / greatest({retained_count}, 1)"


def _build_zone_date_grid(
    history: DataFrame, holidays: DataFrame, start: date, days: int
) -> DataFrame:
    """Build a row per zone and past or future date. ``weeks_ago`` is 0 the week before ``start``."""
    start_sql = f"DATE '{start.isoformat()}'"
    counts_df = (
        history.filter(f"date < {start_sql}")
        .selectExpr(
            f"explode(array({_ZONE_COLUMN}, {_CITYWIDE_ZONE_SQL})) AS zone",
            "date",
            "pickups",
        )
        .groupBy("zone", "date")
        .agg(expr("sum(pickups) AS pickups"))
    )
    first_date_sql = f"greatest(min(first) OVER (), {start_sql} - {7 * _HISTORY_WEEKS})"
    date_spine_df = (
        counts_df.groupBy("zone")
        .agg(expr("min(date) AS first"))
        .selectExpr("zone", f"{first_date_sql} AS first")
        .selectExpr(
            "zone", f"explode(sequence(first, {start_sql} + {days - 1:d})) AS date"
        )
    )
    return with_holiday_flag(
        date_spine_df.join(counts_df, ["zone", "date"], "left"), holidays
    ).selectExpr(
        "zone",
        "date",
        f"floor((datediff({start_sql}, date) - 1) / 7) AS weeks_ago",
        f"{_DAY_TYPE_SQL} AS kind",
        "coalesce(pickups, 0) AS pickups",
    )


def _estimate_day_type_factors(grid_df: DataFrame) -> DataFrame:
    """Estimate ``pattern``, the ratio of pickups to weekly level, per zone and day type (``kind``)."""
    zone_factor_sql = _trimmed_mean_sql("ratios", one_in=50)
    prior_weight = _PATTERN_PRIOR_PICKUPS
    city_factor_sql = f"max(IF(zone = {_CITYWIDE_ZONE_SQL} AND evidence > 0, own, NULL)) OVER (PARTITION BY kind)"
    week_window = "OVER (PARTITION BY zone, weeks_ago)"
    return (
        grid_df.selectExpr(
            "*",
            f"try_divide(sum(pickups) {week_window}, sum(pattern) {week_window}) AS level",
        )
        .groupBy("zone", "kind")
        .agg(
            expr("collect_list(try_divide(pickups, level)) AS ratios"),
            expr("coalesce(sum(level), 0) AS evidence"),
        )
        .selectExpr("zone", "kind", "evidence", f"{zone_factor_sql} AS own")
        .selectExpr("*", f"coalesce({city_factor_sql}, 1) AS common")
        .selectExpr(
            "zone",
            "kind",
            f"(evidence * own + {prior_weight} * common) / (evidence + {prior_weight}) AS pattern",
        )
    )


def _estimate_levels(weekly_df: DataFrame) -> DataFrame:
    """Estimate each zone's ``level`` over the longest lookback window in which it is stable.

    A longer window replaces a shorter one as long as their means differ by no more than the shorter
    one's Poisson noise. Low-volume zones are thus averaged over a year, while real level shifts are
    picked up immediately.
    """
    window_aggs = (
        expr(f"collect_list(IF(weeks_ago < {weeks}, level, NULL)) AS over_{weeks}")
        for weeks in _LEVEL_WINDOW_WEEKS
    )
    means = (
        f"{_trimmed_mean_sql(f'over_{weeks}', one_in=10)} AS over_{weeks}"
        for weeks in _LEVEL_WINDOW_WEEKS
    )
    shift_clauses = " ".join(
        f"""WHEN abs(over_{short} - over_{long})
                 > {_NOISE_THRESHOLD_STDDEVS} * sqrt(greatest(over_{short}, over_{long}) / {7 * short})
            THEN over_{previous}"""
        for previous, long in zip(_LEVEL_WINDOW_WEEKS, _LEVEL_WINDOW_WEEKS[1:])
        for short in _LEVEL_WINDOW_WEEKS
        if short < long
    )
    level_sql = f"CASE {shift_clauses} ELSE over_{_LEVEL_WINDOW_WEEKS[-1]} END AS level"
    return (
        weekly_df.groupBy("zone")
        .agg(*window_aggs)
        .selectExpr("zone", *means)
        .selectExpr("zone", level_sql)
    )


def _estimate_seasonal_factors(weekly_df: DataFrame) -> DataFrame:
    """Estimate each future week's ``season`` from the change in citywide level a year earlier.

    The change is weighted by how well the past year's monthly changes agree with those of the year
    before, so a one-off shift is not mistaken for seasonality.
    """
    time_window = "OVER (ORDER BY weeks_ago DESC)"
    smoothing_window = (
        "OVER (ORDER BY weeks_ago DESC ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)"
    )
    sum_squares_sql = "sum(move * move + earlier_move * earlier_move) OVER ()"
    agreement_sql = (
        f"try_divide(2 * sum(move * earlier_move) OVER (), {sum_squares_sql})"
    )
    baseline_sql = f"max(IF(weeks_ago = {_WEEKS_PER_YEAR + 1}, height, NULL)) OVER ()"
    return (
        weekly_df.filter(f"zone = {_CITYWIDE_ZONE_SQL}")
        .selectExpr("weeks_ago", f"collect_list(level) {smoothing_window} AS levels")
        .selectExpr(
            "weeks_ago", f"log1p({_trimmed_mean_sql('levels', one_in=10)}) AS height"
        )
        .selectExpr("*", f"height - lag(height, 4) {time_window} AS move")
        .selectExpr("*", f"lag(move, {_WEEKS_PER_YEAR}) {time_window} AS earlier_move")
        .selectExpr(
            "*",
            f"exp(greatest({agreement_sql}, 0) * (height - {baseline_sql})) AS season",
        )
        .selectExpr(f"weeks_ago - {_WEEKS_PER_YEAR} AS weeks_ago", "season")
    )
