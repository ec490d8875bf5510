"""Logistic regression model for the probability that an active client cancels next month."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.dates import is_month_key, month_index, parse_day
from loadwright.schemas import ACTIVE, CANCELLED
from loadwright.workspace import Steps

REGULARIZATION = 1e-3
# Decay time constant: a new client's excess risk falls to about a third after this many months.
SETTLING_MONTHS = 6
# Monthly version counts above this cap indicate a large account rather than churn risk.
VERSION_COUNT_CAP = 10


def cancel_risk(snapshots: DataFrame, month: date) -> DataFrame:
    """Score the cancellation `risk` of each active, non-cancelled client in the given month.

    The model is trained on earlier months, each labelled with the next month's outcome. Data after
    `month` is never read. If the training set lacks either class, every client gets the smoothed
    base rate.
    """
    history_df = snapshots.filter(F.col("snapshot_month") <= month.isoformat())
    with Steps(snapshots.sparkSession) as steps:
        features_df = steps.temporary(_build_features(history_df))
        training_df = features_df.filter(F.col("month") < F.lit(month))
        sample_count, cancel_count = training_df.agg(
            F.count("*"), F.count_if(F.col("label") > 0)
        ).first()
        if cancel_count in (0, sample_count):
            risk = F.lit((cancel_count + 1) / (sample_count + 2))
        else:
            risk = _fit_risk_model(training_df)
        scoring_df = features_df.filter(F.col("month") == F.lit(month))
        return steps.lasting(scoring_df.select("client_id", risk.alias("risk")))


def with_outcomes(
    scores_df: DataFrame, snapshots: DataFrame, next_month: date
) -> DataFrame:
    """Add each client's observed `cancelled` outcome, for evaluating the scores retrospectively."""
    cancellations_df = snapshots.filter(
        (F.col("snapshot_month") == next_month.isoformat())
        & (F.col("is_cancel") == CANCELLED)
    ).select(F.col("record_id").alias("client_id"), F.lit(True).alias("cancelled"))
    return scores_df.join(cancellations_df.distinct(), "client_id", "left").fillna(
        False, "cancelled"
    )


def _fit_risk_model(training_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression over `features`.

    The least significant digits of the weights depend on task completion order, so the weights
    are rounded to make scores reproducible.
    """
    vectors_df = training_df.withColumn("features", array_to_vector("features"))
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-5).fit(vectors_df)
    intercept, *weights = (
        float(f"{w:.4f}") for w in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        F.col("features")[i] * weight for i, weight in enumerate(weights)
    )
    return 1 / (1 + F.exp(-log_odds))


def _build_features(snapshots: DataFrame) -> DataFrame:
    """Build one labelled row per at-risk client and month, with point-in-time features.

    Frequent record changes, prior cancellations and short tenure all indicate higher risk.
    """
    monthly_df = (
        snapshots.filter(F.col("record_id").isNotNull())
        .groupBy(F.col("record_id").alias("client_id"), "snapshot_month")
        .agg(
            F.count("*").alias("versions"),
            (F.count_if(F.col("is_cancel") == ACTIVE) > 0).alias("is_active"),
            (F.count_if(F.col("is_cancel") == CANCELLED) > 0)
            .cast("double")
            .alias("cancelled"),
            F.min("create_date").alias("created"),
        )
        .filter(is_month_key("snapshot_month"))
        .withColumn("month", parse_day("snapshot_month"))
    )
    client_window = Window.partitionBy("client_id").orderBy("month")
    months_seen = F.count("*").over(client_window)
    activity = F.log(F.least("versions", F.lit(VERSION_COUNT_CAP)))
    tenure_months = month_index("month") - month_index(
        F.min("created").over(client_window)
    )
    features = F.array(
        activity,
        F.sum(activity).over(client_window) / (months_seen + 1),
        1 / (months_seen + 1),
        F.sum("cancelled").over(client_window) / (months_seen + 1),
        F.when(tenure_months >= 0, F.exp(-tenure_months / SETTLING_MONTHS)).otherwise(
            0
        ),
    )
    has_next_month = F.lead("month").over(client_window) == F.add_months("month", 1)
    label = F.when(has_next_month, F.lead("cancelled").over(client_window)).otherwise(
        0.0
    )
    return (
        monthly_df.withColumns({"features": features, "label": label})
        .filter(F.col("is_active") & (F.col("cancelled") == 0))
        .select("client_id", "month", "features", "label")
    )
