"""Point-in-time fraud history per key, using only labels known before each transaction's day.

A row's known label changes at most a few times: when its original label matures, and with each
label release. These changes are summed as count deltas per key value and day. A running sum over
the days then gives every row's history without a self-join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    coalesce,
    col,
    collect_list,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    sort_array,
    struct,
    to_json,
    transform,
    try_add,
    try_divide,
    when,
)

from swipesift.functions.numbers import null_to_zero
from swipesift.operators.group_stats import GROUP, StatsLookup, group_stats
from swipesift.operators.lookup import Lookup, attach
from swipesift.operators.ordering import preceding_rows_window
from swipesift.schema import ROW_ID, has_label

# Without a label release, a row's original label counts as known after this many days.
LABEL_MATURITY_DAYS = 30


def _latest_labels_per_day(releases: DataFrame) -> Lookup:
    """Build a lookup of each transaction's ``verdicts``: its latest label per day, sorted by day."""
    daily_labels = (
        releases.filter(has_label() & isnotnull("release_day"))
        .groupBy("txkey", col("release_day").alias("day"))
        .agg(max_by("label", "release_id").alias("label"))
    )
    sorted_labels = sort_array(collect_list(struct("day", "label"))).alias("verdicts")
    return Lookup.compute(daily_labels.groupBy("txkey").agg(sorted_labels), "txkey")


def _label_count_deltas(maturity_days: int) -> Column:
    """Build a row's ``known`` and ``frauds`` count deltas, each effective after its ``locdt``.

    The first entry is a zero delta whose ``asked`` flag marks the row's own day for the lookup.
    """

    def build_delta(
        day: Column, known_delta: Column, fraud_delta: Column, is_lookup_day: bool
    ) -> Column:
        counts = known_delta.cast("long").alias("known"), fraud_delta.cast(
            "long"
        ).alias("frauds")
        return struct(day.alias("locdt"), *counts, lit(is_lookup_day).alias("asked"))

    released_labels = coalesce("verdicts", array())
    maturity_day = try_add("locdt", lit(maturity_days))
    matures_before_releases = forall(
        released_labels, lambda release: maturity_day < release["day"]
    )
    use_original_label = (
        has_label() & maturity_day.isNotNull() & matures_before_releases
    )
    original_label = when(
        use_original_label, struct(maturity_day.alias("day"), "label")
    )
    label_events = array_compact(array_prepend(released_labels, original_label))

    def event_to_delta(event: Column, index: Column) -> Column:
        previous = get(label_events, index - 1)
        day = greatest(event["day"], "locdt")
        fraud_delta = event["label"] - null_to_zero(previous["label"])
        return build_delta(day, previous.isNull(), fraud_delta, is_lookup_day=False)

    deltas = transform(label_events, event_to_delta)
    return array_prepend(
        deltas, build_delta(col("locdt"), lit(0), lit(0), is_lookup_day=True)
    )


def add_known_fraud_history(
    df: DataFrame,
    releases: DataFrame,
    keys: Sequence[str],
    maturity_days: int = LABEL_MATURITY_DAYS,
) -> DataFrame:
    """Compute the known-label count, fraud count and fraud rate per key.

    Only other transactions from earlier days are counted. A label is known from the day after its
    release, and the latest release takes precedence. Rows with a null day have no history and are
    excluded from the history of other rows.
    """
    # Count a transaction's own earlier duplicates under a composite key so they can be subtracted.
    composite_keys = {f"{key}_own": to_json(struct(key, "txkey")) for key in keys}
    keyed_df = df.select(*ROW_ID, "txkey", "locdt", "label", *keys).withColumns(
        composite_keys
    )
    dated_df = keyed_df.filter(isnotnull("locdt"))
    multi_day_flags = dated_df.groupBy("txkey").agg(
        (F.min("locdt") < F.max("locdt")).alias("several")
    )
    multi_day_lookup = Lookup.compute(
        multi_day_flags.filter("several").drop("several"), "txkey"
    )
    label_lookup = _latest_labels_per_day(releases)

    def sum_daily_deltas(source_df: DataFrame, by: Sequence[str]) -> DataFrame:
        deltas = attach(source_df, label_lookup).select(
            *by, inline(_label_count_deltas(maturity_days))
        )
        aggs = {
            "known": F.sum("known"),
            "frauds": F.sum("frauds"),
            "asked": F.max("asked"),
        }
        return group_stats(deltas, by, aggs, per=["locdt"])

    duplicates_df = attach(dated_df, multi_day_lookup, how="left_semi")
    daily_deltas = sum_daily_deltas(dated_df, keys).union(
        sum_daily_deltas(duplicates_df, list(composite_keys))
    )
    stat_names = ("known_before", "frauds_before")
    # Even a hot key has only one row per day here, so window partitions stay small.
    prior_window = preceding_rows_window(GROUP, ["locdt"])
    prior_counts = {
        f"{name}_before": null_to_zero(F.sum(name).over(prior_window))
        for name in ("known", "frauds")
    }
    history_df = daily_deltas.withColumns(prior_counts).filter("asked")
    history_lookup = StatsLookup.compute(
        history_df.select(*GROUP, "locdt", *stat_names), per=["locdt"]
    )
    features = []
    for key in keys:
        n_known, n_fraud = (
            null_to_zero(f"{key}_{name}") - null_to_zero(f"{key}_own_{name}")
            for name in stat_names
        )
        fraud_rate = try_divide(n_fraud, n_known).alias(f"{key}_fraud_rate")
        features += [
            n_known.alias(f"{key}_known"),
            n_fraud.alias(f"{key}_frauds"),
            fraud_rate,
        ]
    # Join on the long composite keys first so they can be pruned before the later shuffles.
    self_counts_df = history_lookup.attach_to(
        keyed_df, dict.fromkeys(composite_keys, stat_names)
    )
    joined_df = history_lookup.attach_to(
        self_counts_df, dict.fromkeys(keys, stat_names)
    )
    return joined_df.select(*ROW_ID, "locdt", *features)
