"""Estimate reserves for incurred but unpaid claims using the chain-ladder method.

Claims are aggregated to one row per type, service month and lag in a single pass. After that, the data size
is bounded by the date range rather than the number of claims.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.functions.calendar import year_month
from claimwright.functions.money import MONEY_TOTAL_TYPE, sum_or_zero
from claimwright.operators.frames import alias_columns

_COHORT = ["claim_type", "service_month", "age_months"]


def payment_triangle(records: DataFrame, as_of: date) -> DataFrame:
    """Return ``cumulative_paid`` per claim type and service month at each monthly ``lag`` up to the cohort's age."""
    service_date = F.col("claim_from_date")
    payment_date = F.col("payment_date")
    is_paid = payment_date <= as_of
    payments = records.filter(service_date <= as_of).groupBy(
        "claim_type",
        *alias_columns(
            service_month=year_month(service_date),
            age_months=_months_between(service_date, F.lit(as_of)),
            lag=F.greatest(
                F.when(is_paid, _months_between(service_date, payment_date)), F.lit(0)
            ),
        ),
    )
    incremental = payments.agg(
        sum_or_zero(F.when(is_paid, F.col("paid_amount"))).alias("paid")
    )

    cohort_window = Window.partitionBy(*_COHORT).orderBy("lag")
    fill_end_lag = F.coalesce(F.lead("lag").over(cohort_window) - 1, "age_months")
    cumulative = incremental.withColumns(
        {
            "paid": F.sum("paid").over(cohort_window),
            "lags": F.sequence("lag", fill_end_lag),
        }
    )
    return cumulative.select(
        *_COHORT,
        *alias_columns(
            lag=F.explode("lags"), cumulative_paid=F.col("paid").cast(MONEY_TOTAL_TYPE)
        ),
    )


def chain_ladder(triangle: DataFrame) -> DataFrame:
    """Return the amount paid to date, development factor and reserve per claim type and service month.

    Development factors are cumulative and estimated from older service months.
    """
    paid = F.col("cumulative_paid")
    link_ratio = F.try_divide(
        F.lead("reached")
        .over(Window.partitionBy("claim_type").orderBy("lag"))
        .cast("double"),
        F.col("left_behind").cast("double"),
    )
    lag_totals = triangle.groupBy("claim_type", "lag").agg(
        *alias_columns(
            reached=F.sum(paid),
            left_behind=F.sum(F.when(F.col("age_months") > F.col("lag"), paid)),
        )
    )
    cumulative_factor = F.product("factor").over(
        Window.partitionBy("claim_type").orderBy(F.desc("lag"))
    )
    factors = lag_totals.withColumn(
        "factor", F.coalesce(link_ratio, F.lit(1.0))
    ).withColumn("factor", cumulative_factor)

    factor = F.col("factor")
    return (
        triangle.filter("lag = age_months")
        .join(factors, ["claim_type", "lag"])
        .select(
            *_COHORT,
            *alias_columns(
                paid_to_date=paid,
                development_factor=factor,
                reserve_amount=paid * (factor - 1),
            ),
        )
    )


def _months_between(start: Column, end: Column) -> Column:
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
