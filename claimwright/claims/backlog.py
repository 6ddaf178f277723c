"""Open claim ageing and daily backlog metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimwright.claims.vocabulary import OPEN_STATUSES
from claimwright.functions.calendar import explode_date_range
from claimwright.functions.money import MONEY_TOTAL_TYPE, total
from claimwright.operators.frames import alias_columns, union_by_name

# Age bucket labels mapped to their inclusive upper bounds in days.
AGE_BUCKETS = {"0-7 Days": 7, "8-15 Days": 15, "16-30 Days": 30, "31-60 Days": 60}
OLDEST_BUCKET = "61+ Days"


def is_open() -> Column:
    """Return whether the claim is awaiting a decision."""
    return F.col("claim_status").isin(OPEN_STATUSES)


def age_days() -> Column:
    """Return the days from submission to the analysis date, floored at zero."""
    return F.greatest(F.datediff("analysis_date", "submission_date"), F.lit(0))


def age_bucket(age: Column) -> Column:
    """Return the bucket label for an age in days."""
    bucket_exprs = (
        F.when(age <= max_age, label) for label, max_age in AGE_BUCKETS.items()
    )
    return F.coalesce(*bucket_exprs, F.lit(OLDEST_BUCKET))


def summarize_open_claim_ageing(records: DataFrame) -> DataFrame:
    """Aggregate open claims by queue, adjuster and age bucket, identifying each group's oldest claim."""
    open_claims = records.filter(is_open()).withColumn("age", age_days())
    age = F.col("age")
    return open_claims.groupBy(
        "queue_name", "adjuster_id", age_bucket(age).alias("age_bucket")
    ).agg(
        *alias_columns(
            open_claims=F.count("*"),
            breached_claims=F.count_if("sla_breach_flag"),
            billed_amount=total("billed_amount"),
            oldest_age_days=F.max(age),
            oldest_claim_key=F.min(F.struct(-age, "claim_key"))["claim_key"],
        )
    )


def compute_daily_backlog(records: DataFrame) -> DataFrame:
    """Count daily submitted, decided and open claims by type, from the first submission to the analysis date.

    Each claim expands to two events rather than one row per open day. Events are aggregated first, so the
    running-total window processes one row per type and day regardless of claim volume.
    """
    submission = "submission_date, 1, billed_amount"
    decision = "if(decision_date < submission_date, submission_date, decision_date), -1, -billed_amount"
    events = records.selectExpr(
        "claim_type",
        f"stack(2, {submission}, {decision}) as (backlog_date, step, billed)",
    )

    date_range = records.agg(
        F.struct(
            *alias_columns(first=F.min("submission_date"), last=F.max("analysis_date"))
        )
    ).scalar()
    calendar_date = explode_date_range(F.col("span.first"), F.col("span.last"))
    claim_types = records.select("claim_type").distinct().withColumn("span", date_range)
    date_spine = claim_types.select(
        "claim_type", *alias_columns(backlog_date=calendar_date, step=F.lit(0))
    )

    delta = F.col("step")
    daily_totals = (
        union_by_name([events, date_spine])
        .groupBy("claim_type", "backlog_date")
        .agg(
            *alias_columns(
                submitted_claims=F.count_if(delta > 0),
                decided_claims=F.count_if(delta < 0),
                billed=F.zeroifnull(F.sum("billed")),
                on_calendar=F.bool_or(delta == 0),
            )
        )
        .filter("on_calendar")
    )
    cumulative_window = Window.partitionBy("claim_type").orderBy("backlog_date")
    running_totals = {
        "open_claims": F.sum(F.col("submitted_claims") - F.col("decided_claims")).over(
            cumulative_window
        ),
        "open_billed_amount": F.sum("billed")
        .over(cumulative_window)
        .cast(MONEY_TOTAL_TYPE),
    }
    return daily_totals.withColumns(running_totals).drop("billed", "on_calendar")
