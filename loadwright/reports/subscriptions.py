"""Reports on subscription durations, renewals and offer switches in the service log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.dates import first_of_month, fill_open_end_date, parse_day
from loadwright.operators.intervals import merge_day_ranges
from loadwright.operators.running import Ordering, with_previous_row
from loadwright.operators.skew import build_hot_key_condition

CLIENT_OFFER_KEYS = ("client_id", "soc")
CLIENT_SERVICE_KEYS = ("client_id", "service")


def terms(log: DataFrame, *keys: str) -> DataFrame:
    """Return terms with non-null keys and a valid range from `first_day` to `last_day` inclusive.

    A null expiration date defaults to the open-ended sentinel date.
    """
    date_range = F.struct(
        parse_day("start_date").alias("first_day"),
        parse_day(fill_open_end_date("expiration_date")).alias("last_day"),
    )
    # Emit the dates from a generator so they are not parsed a second time for the filter.
    parsed_terms = log.dropna(subset=keys).select(*keys, F.inline(F.array(date_range)))
    return parsed_terms.filter(F.col("first_day") <= F.col("last_day"))


def continuous_spans(log: DataFrame) -> DataFrame:
    """Merge terms into continuous spans per client and offer, counting the distinct terms in each."""
    distinct_terms = (
        terms(log, *CLIENT_OFFER_KEYS).distinct().withColumn("term_count", F.lit(1))
    )
    spans = merge_day_ranges(
        distinct_terms, CLIENT_OFFER_KEYS, "first_day", "last_day", ["term_count"]
    )
    return spans.withColumnsRenamed({"first_day": "span_start", "last_day": "span_end"})


def subscribers_by_day(log: DataFrame) -> DataFrame:
    """Count daily active subscribers per service, from the first load date to the last.

    Each client's terms are merged into spans, and each span emits +1 on its first day and -1 on
    the day after its last. Only the running totals of these deltas are exploded into daily rows.
    """
    load_day = F.to_date("update_ts")
    load_date_range = log.agg(F.array(F.min(load_day), F.max(load_day))).scalar()
    clipped_terms = (
        terms(log, *CLIENT_SERVICE_KEYS)
        .withColumn("first_day", F.greatest("first_day", load_date_range[0]))
        .withColumn("last_day", F.least("last_day", load_date_range[1]))
        .filter(F.col("first_day") <= F.col("last_day"))
    )
    spans = merge_day_ranges(
        clipped_terms, CLIENT_SERVICE_KEYS, "first_day", "last_day"
    )
    boundaries = F.posexplode(F.array("first_day", F.col("last_day") + 1)).alias(
        "is_end", "day"
    )
    daily_deltas = (
        spans.select("service", boundaries)
        .groupBy("service", "day")
        .agg(F.sum(1 - 2 * F.col("is_end")).alias("step"))
    )
    service_window = Window.partitionBy("service").orderBy("day")
    running_totals = daily_deltas.withColumns(
        {
            "subscribers": F.sum("step").over(service_window),
            "until": F.lead("day").over(service_window) - 1,
        }
    )
    return running_totals.filter(F.col("subscribers") > 0).select(
        F.explode(F.sequence("day", "until")).alias("active_day"),
        "service",
        "subscribers",
    )


def renewals_by_month(log: DataFrame, grace_days: int = 7) -> DataFrame:
    """Compute the share of terms renewed within `grace_days` of expiry, per offer and month.

    Terms whose grace period ends after the last load are excluded. Start dates and renewal
    deadlines are sorted into one timeline, where a running max gives the latest start as of each
    deadline. Terms are deduplicated first, so window size is bounded by the number of possible
    date pairs, even for hot keys.
    """
    last_load_day = log.agg(F.max(F.to_date("update_ts"))).scalar()
    fixed_terms = terms(
        log.dropna(subset="expiration_date"), *CLIENT_OFFER_KEYS
    ).distinct()
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    timeline = fixed_terms.select(
        "*",
        F.posexplode(F.array(first_day, last_day + grace_days)).alias(
            "is_deadline", "day"
        ),
    )
    running_window = (
        Window.partitionBy(*CLIENT_OFFER_KEYS)
        .orderBy("day", "is_deadline")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_deadline = F.col("is_deadline") == 1
    latest_start = F.col("latest_start")
    is_renewed = (latest_start > first_day) & (latest_start >= last_day - grace_days)
    return (
        timeline.withColumn(
            "latest_start", F.max(F.when(~is_deadline, first_day)).over(running_window)
        )
        .filter(is_deadline & (F.col("day") <= last_load_day))
        .groupBy("soc", first_of_month(last_day).alias("expiry_month"))
        .agg(
            F.count("*").alias("expired_terms"),
            F.count_if(is_renewed).alias("renewed_terms"),
        )
        .withColumn("renewal_rate", F.col("renewed_terms") / F.col("expired_terms"))
    )


def offer_switches(log: DataFrame) -> DataFrame:
    """Count the switches and distinct clients for each offer-to-offer transition in a service."""
    keyed_log = log.dropna(subset=[*CLIENT_SERVICE_KEYS, "soc"])
    offer_starts = keyed_log.select(
        *CLIENT_SERVICE_KEYS, parse_day("start_date").alias("day"), "soc"
    ).dropna()
    start_ordering = Ordering(
        CLIENT_SERVICE_KEYS,
        ["day", "soc"],
        block=F.col("day"),
        split=build_hot_key_condition(keyed_log, CLIENT_SERVICE_KEYS),
    )
    switches = (
        with_previous_row(offer_starts.distinct(), start_ordering, "before")
        .filter(F.col("before.soc") != F.col("soc"))
        .groupBy(
            "service",
            F.col("before.soc").alias("from_soc"),
            F.col("soc").alias("to_soc"),
        )
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("client_id").alias("client_count"),
        )
    )
    total_outgoing_switches = F.sum("switches").over(
        Window.partitionBy("service", "from_soc")
    )
    return switches.withColumn(
        "switch_share", F.col("switches") / total_outgoing_switches
    )
