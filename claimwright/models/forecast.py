"""Forecast monthly claim volume and paid amount per claim type with a linear trend and multiplicative seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.calendar import year_month
from claimwright.functions.money import total
from claimwright.operators.frames import alias_columns
from claimwright.sources.scratch import materialize

# Weight of each year in the trend relative to the following year. The decay limits the effect of the empty
# years after a misdated claim, and applying it per year weights all seasons equally.
YEARLY_DISCOUNT = 0.5
# Approximate claim count at which a calendar month's observed seasonal index gets half the weight. The index
# pooled over all types shrinks towards 1 (no seasonality), and each type's index shrinks towards the pooled one.
POOLED_SEASON_PRIOR = 50
OWN_SEASON_PRIOR = 1000


def forecast_volume(
    records: DataFrame, start: date, horizon_months: int = 12
) -> DataFrame:
    """Return forecasts and actuals for ``horizon_months`` from the month of ``start``, fitted on earlier claims only.

    Claims are aggregated to one row per type and month in a single pass; all fitting happens on those rows.
    The forecast paid amount is the forecast volume times the type's mean paid amount, which is much more stable
    than its monthly totals.
    """
    month_offset = (
        (F.year("submission_date") - start.year) * 12
        + F.month("submission_date")
        - start.month
    )
    monthly = records.groupBy("claim_type", month_offset.alias("month")).agg(
        *alias_columns(claims=F.count("*"), paid=total("paid_amount"))
    )
    monthly = materialize(monthly, "monthly-volume")
    series = materialize(
        _with_trend(_build_monthly_series(monthly, horizon_months)), "volume-trend"
    )

    is_past = F.col("month") < 0
    observed = F.when(is_past, F.col("claims")).otherwise(0)
    expected = F.when(is_past, F.col("usual")).otherwise(0)
    pooled_index = (F.sum(observed) + POOLED_SEASON_PRIOR) / (
        F.sum(expected) + POOLED_SEASON_PRIOR
    )
    pooled = series.groupBy("season").agg(pooled_index.alias("pooled_index"))
    season_window = Window.partitionBy("claim_type", "season")
    seasonal_index = (
        F.sum(observed).over(season_window) + OWN_SEASON_PRIOR * F.col("pooled_index")
    ) / (F.sum(expected).over(season_window) + OWN_SEASON_PRIOR)
    return (
        series.join(
            F.broadcast(pooled), "season"
        )  # At most 12 rows, so safe to broadcast
        .withColumn("forecast_claims", F.col("trend") * seasonal_index)
        .filter(~is_past)
        .select(
            "claim_type",
            *alias_columns(
                year_month=year_month(F.add_months(F.lit(start), "month")),
                actual_claims=F.col("claims"),
                actual_paid=F.col("paid"),
                forecast_claims=F.col("forecast_claims"),
                forecast_paid=F.col("forecast_claims") * F.col("paid_per_claim"),
            ),
        )
    )


def _build_monthly_series(monthly: DataFrame, horizon_months: int) -> DataFrame:
    """Build a zero-filled monthly series from each type's first claim to the end of the forecast horizon."""
    history = monthly.filter("month < 0")
    month_ranges = history.groupBy("claim_type").agg(
        F.sequence(F.min("month"), F.lit(horizon_months - 1)).alias("months")
    )
    month_spine = month_ranges.select("claim_type", F.explode("months").alias("month"))
    return month_spine.join(monthly, ["claim_type", "month"], "left").fillna(0)


def _with_trend(series: DataFrame) -> DataFrame:
    """Add the linear ``trend`` and ``usual``, each past month's non-seasonal baseline within its year."""
    month = F.col("month")
    year = F.floor(F.col("month") / 12)
    type_window = Window.partitionBy("claim_type")
    year_window = Window.partitionBy("claim_type", year)
    claims, paid = (
        F.when(month < 0, F.col(name).cast("double")) for name in ("claims", "paid")
    )

    def discounted_mean(value: Column) -> Column:
        weight = F.when(value.isNotNull(), F.pow(F.lit(YEARLY_DISCOUNT), -year))
        return F.try_divide(
            F.sum(weight * value).over(type_window), F.sum(weight).over(type_window)
        )

    # Growth is measured year over year, so the slope is zero without more than a year of history.
    growth = (claims - F.lag(claims, 12).over(type_window.orderBy(month))) / 12
    with_slope = series.withColumn("growth", growth).withColumn(
        "slope", F.zeroifnull(discounted_mean(F.col("growth")))
    )
    slope = F.col("slope")
    yearly_mean = F.avg(claims).over(year_window)
    drift = slope * (month - F.avg(month).over(year_window))
    return with_slope.withColumns(
        {
            "season": F.pmod(month, F.lit(12)),
            "trend": F.greatest(
                discounted_mean(claims - slope * month) + slope * month, F.lit(0.0)
            ),
            "usual": yearly_mean
            + F.greatest(F.least(drift, yearly_mean), -yearly_mean),
            "paid_per_claim": F.greatest(
                F.sum(paid).over(type_window) / F.sum(claims).over(type_window),
                F.lit(0.0),
            ),
        }
    )
