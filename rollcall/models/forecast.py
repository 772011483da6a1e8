"""Forecast daily headcount per department as a weekday baseline times company-wide growth.

Both are estimated from the full history with exponentially decaying weights. Both use medians, so
outliers such as holidays or days with backlogged records don't distort the forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    exp,
    explode,
    lag,
    least,
    lit,
    ln,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from rollcall.functions.dates import date_literal
from rollcall.functions.measures import present_count
from rollcall.schemas import DATES, DEPARTMENTS, Star
from rollcall.sources.scratch import materialize
from rollcall.sources.tables import read_star
from rollcall.star.joins import department_name, totals_by

FORECAST_START = date(2024, 9, 1)
FORECAST_DAYS = 30

# Half-life multiplier for growth, which needs more history to estimate than the baseline.
_GROWTH_MEMORY = 4


def headcount_forecast(
    star: Star,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
    half_life: float = 14,
    damping: float = 0.9,
) -> DataFrame:
    """Return forecast and actual headcount for `days` days from `start`, fitted on earlier data.

    An observation's weight halves every `half_life` days. Weekly growth is multiplied by
    `damping`, which must be below 1, for each week ahead.
    """
    day, actual = col("day"), col("actual")
    headcount_df = materialize(_daily_headcount(star, start, days))
    history_df = headcount_df.filter(day < 0)
    baseline_df = _weighted_median(
        history_df, ["departemen", "weekday"], actual, 2 ** (day / half_life)
    )

    company_df = history_df.groupBy("weekday", "day").agg(F.sum(actual).alias("actual"))
    prev_week_actual = lag(actual).over(Window.partitionBy("weekday").orderBy(day))
    lagged_df = company_df.withColumn("before", prev_week_actual).filter(
        least(actual, "before") > 0
    )
    weight = least(actual, "before") * 2 ** (day / (_GROWTH_MEMORY * half_life))
    weekday_growth_df = _weighted_median(
        lagged_df, ["weekday"], ln(actual / col("before")), weight
    )
    weighted_mean = try_divide(F.sum(col("median") * col("weight")), F.sum("weight"))
    log_growth = weekday_growth_df.agg(zeroifnull(weighted_mean)).scalar()

    # The baseline lags the forecast start by one half-life.
    damped_weeks = (1 - damping ** ((day + half_life) / 7)) / (1 - damping)
    forecast = zeroifnull("median") * exp(log_growth * damped_weeks)
    return (
        headcount_df.filter(day >= 0)
        .join(baseline_df, ["departemen", "weekday"], "left")
        .select(
            "departemen",
            date_add(date_literal(start), day).alias("tanggal"),
            actual,
            forecast.alias("forecast"),
        )
    )


def _weighted_median(
    df: DataFrame, keys: list[str], value: Column, weight: Column
) -> DataFrame:
    """Return each group's weighted `median` and total `weight`. The calendar bounds group size."""
    window = Window.partitionBy(*keys)
    weight_sums = {
        "up_to": F.sum(weight).over(window.orderBy(value)),
        "weight": F.sum(weight).over(window),
    }
    return (
        df.withColumns(weight_sums)
        .filter(col("up_to") >= col("weight") / 2)
        .groupBy(*keys)
        .agg(F.min(value).alias("median"), F.max("weight").alias("weight"))
    )


def _daily_headcount(star: Star, start: date, days: int) -> DataFrame:
    """Return zero-filled headcount by department and `day` offset from `start`.

    Only departments with attendance before `start` are included.
    """
    day = datediff("tanggal", date_literal(start)).alias("day")
    counts_by_day = map_from_entries(collect_list(struct("day", present_count())))
    day_range = sequence("first_day", lit(days - 1))
    return (
        totals_by(star, [DATES, DEPARTMENTS], [department_name(), day])
        .filter(present_count() > 0)
        .groupBy("departemen")
        .agg(F.min("day").alias("first_day"), counts_by_day.alias("counts"))
        .filter(col("first_day") < 0)
        .withColumn("day", explode(day_range))
        .select(
            "departemen",
            "day",
            pmod("day", lit(7)).alias("weekday"),
            zeroifnull(try_element_at("counts", "day")).alias("actual"),
        )
    )


def run_headcount_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast each department's daily headcount and return it alongside the actuals."""
    return headcount_forecast(read_star(spark, data_dir), start, days)
