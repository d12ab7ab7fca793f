"""Daily time series analysis of keyword counts.

All windows are partitioned by keyword over daily counts, so each partition has at most one row per calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordtide.functions.clock import utc_day
from wordtide.operators.keywords import StopWords, count_keywords

# Squares and products of counts can overflow 64-bit integers; decimals keep them exact.
_WIDE_INTEGER = "decimal(18,0)"


def count_daily_keywords(history: DataFrame, stop_words: StopWords) -> DataFrame:
    """Return the ``count`` of each ``word`` for each ``batch_day`` on which it occurs."""
    return count_keywords(history, stop_words, utc_day("batch_at").alias("batch_day"))


def detect_bursts(
    history: DataFrame,
    stop_words: StopWords,
    baseline_days: int = 7,
    min_count: int = 5,
    min_z: float = 3.0,
) -> DataFrame:
    """Return the days on which a keyword's count is at least ``min_z`` standard deviations above its trailing mean.

    Days without the keyword count as zero, and the standard deviation has a lower bound of one.
    """
    count = F.col("count").cast(_WIDE_INTEGER)
    baseline_window = (
        Window.partitionBy("word").orderBy("day_no").rangeBetween(-baseline_days, -1)
    )
    total = F.zeroifnull(F.sum("count").over(baseline_window))
    sum_of_squares = F.zeroifnull(F.sum(count * count).over(baseline_window))
    scaled_variance = sum_of_squares * baseline_days - total.cast(
        _WIDE_INTEGER
    ) * total.cast(_WIDE_INTEGER)
    mean = total / baseline_days
    z_score = (F.col("count") - mean) / F.greatest(
        F.sqrt(scaled_variance) / baseline_days, F.lit(1.0)
    )
    daily_counts, _ = _count_by_day_index(history, stop_words)
    return (
        daily_counts.withColumns({"baseline_mean": mean, "z_score": z_score})
        .filter(
            (F.col("day_no") >= baseline_days)
            & (F.col("count") >= min_count)
            & (F.round("z_score", 6) >= min_z)
        )
        .select("word", "batch_day", "count", "baseline_mean", "z_score")
    )


def compute_lifecycles(history: DataFrame, stop_words: StopWords) -> DataFrame:
    """Compute each keyword's first, peak and last day, and its longest streak of consecutive days."""
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the streak.
    streak_id = F.unix_date("batch_day") - F.row_number().over(
        Window.partitionBy("word").orderBy("batch_day")
    )
    is_peak = F.col("count") == F.max("count").over(Window.partitionBy("word"))
    streaks = (
        count_daily_keywords(history, stop_words)
        .withColumns(
            {"streak": streak_id, "peak_day": F.when(is_peak, F.col("batch_day"))}
        )
        .groupBy("word", "streak")
        .agg(
            F.sum("count").alias("count"),
            F.min("batch_day").alias("first_day"),
            F.max("batch_day").alias("last_day"),
            F.count("*").alias("days"),
            F.min("peak_day").alias("peak_day"),
            F.max("count").alias("peak_count"),
        )
    )
    return streaks.groupBy("word").agg(
        F.sum("count").alias("count"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.sum("days").cast("int").alias("active_days"),
        F.min("peak_day").alias("peak_day"),
        F.max("peak_count").alias("peak_count"),
        F.max("days").cast("int").alias("longest_streak"),
    )


def forecast_keyword_counts(
    history: DataFrame, stop_words: StopWords, min_days: int = 3
) -> DataFrame:
    """Compute each keyword's least-squares ``slope`` over the full history and its next-day ``forecast``.

    Days without the keyword count as zero. They do not affect the sums, so no zero-filling is needed.
    """
    daily_counts, num_days = _count_by_day_index(history, stop_words)
    # Doubling the centered day index makes it an integer, which keeps the sum exact.
    moment = F.sum(
        F.col("count").cast(_WIDE_INTEGER) * (2 * F.col("day_no") - (num_days - 1))
    )
    slope = F.try_divide(
        6 * F.col("moment").cast("double"), F.lit(float(num_days * (num_days**2 - 1)))
    )
    forecast = F.col("count") / num_days + slope * ((num_days + 1) / 2)
    return (
        daily_counts.groupBy("word")
        .agg(
            F.sum("count").alias("count"),
            F.count("*").alias("active_days"),
            moment.alias("moment"),
        )
        .filter(F.col("active_days") >= min_days)
        .select(
            "word",
            "count",
            F.round(slope, 6).alias("slope"),
            F.round(F.greatest(forecast, F.lit(0.0)), 6).alias("forecast"),
        )
    )


def _count_by_day_index(
    history: DataFrame, stop_words: StopWords
) -> tuple[DataFrame, int]:
    """Return the daily counts with a zero-based ``day_no``, and the number of calendar days the history spans."""
    start, end = history.agg(
        utc_day(F.min("batch_at")), utc_day(F.max("batch_at"))
    ).first()
    start, end = start or date.min, end or date.min
    counts = count_daily_keywords(history, stop_words).withColumn(
        "day_no", F.date_diff("batch_day", F.lit(str(start)))
    )
    return counts, (end - start).days + 1
