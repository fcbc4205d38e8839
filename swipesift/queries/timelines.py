"""Queries that compute time-based transaction features."""

from pyspark.sql import DataFrame, SparkSession

from swipesift.functions.clock import DAY, HOUR, with_time
from swipesift.operators.history import (
    add_point_in_time_features,
    add_trailing_features,
)
from swipesift.operators.known_labels import (
    LABEL_MATURITY_DAYS,
    add_known_fraud_history,
)
from swipesift.operators.timeline import (
    add_chronological_gaps,
    add_timeline_features,
    find_amount_outliers,
)
from swipesift.queries.common_sql import (
    WITH_POOLED,
    WITH_TIMELINE,
    format_each,
    mean_sql,
    std_sql,
)
from swipesift.queries.workspace import read_auxiliary_table
from swipesift.schema import IDS, ROW_ID
from swipesift.sources.splits import read_splits

_TRAILING_KEYS = ("cano", "mchno")
_TRAILING_WINDOWS = {"hour": HOUR, "day": DAY}


def cardholder_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cardholder timeline features for each row, measuring time gaps in input order."""
    return add_timeline_features(
        with_time(read_splits(spark, data_dir)).select(*ROW_ID, "chid", "t")
    )


CARDHOLDER_TIMELINE_SQL = f"""{WITH_TIMELINE}
SELECT split, seq, chid, t, first_time, last_time, rel_last_time, loctm, neg_loctm, prev_loctm,
    loctm_span
FROM timeline"""


def chronological_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time since the cardholder's previous purchase, in event-time order."""
    return add_chronological_gaps(with_time(read_splits(spark, data_dir)))


CHRONOLOGICAL_GAPS_SQL = f"""{WITH_POOLED}
SELECT split, seq, chid, t, CASE WHEN t IS NOT NULL THEN coalesce(step, 0) END AS gap,
    coalesce(first(step) OVER (holder ORDER BY t DESC NULLS LAST, split_no DESC, seq DESC), 0)
        AS last_gap,
    coalesce(avg(step) OVER holder, 0) AS mean_gap
FROM (
    SELECT *, t - lag(t) OVER (PARTITION BY chid ORDER BY t NULLS LAST, split_no, seq) AS step
    FROM timed
)
WINDOW holder AS (PARTITION BY chid)"""


def unusual_cardholder_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-cardholder amount outliers (|z-score| > 3) and the time since first purchase."""
    return find_amount_outliers(with_time(read_splits(spark, data_dir)))


UNUSUAL_CARDHOLDER_AMOUNTS_SQL = f"""{WITH_POOLED}
SELECT split, seq, txkey, chid, conam,
    avg(conam) OVER holder AS conam_mean, stddev_samp(conam) OVER holder AS conam_std,
    (conam - conam_mean) / nullif(conam_std, 0) AS zscore, t - min(t) OVER holder AS since_first
FROM timed WINDOW holder AS (PARTITION BY chid) QUALIFY abs(zscore) > 3"""


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and amount statistics per ID from earlier rows only, to avoid leakage."""
    return add_point_in_time_features(with_time(read_splits(spark, data_dir)), IDS)


def _timestamped_features_sql(columns: str) -> str:
    return f"""{WITH_POOLED}
    SELECT * FROM (SELECT split, seq, t FROM timed)
    LEFT JOIN (SELECT split, seq, {columns} FROM timed WHERE t IS NOT NULL) USING (split, seq)"""


_PRECEDING_WINDOW = "OVER (PARTITION BY {0} ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_PAST_FEATURES_TEMPLATE = f"""
    count(*) {_PRECEDING_WINDOW} AS {{0}}_past_count,
    {mean_sql("conam", _PRECEDING_WINDOW)} AS {{0}}_past_mean,
    (conam - {{0}}_past_mean) / nullif({std_sql("conam", _PRECEDING_WINDOW)}, 0) AS {{0}}_past_dev"""
POINT_IN_TIME_FEATURES_SQL = f"""
SELECT * REPLACE ({format_each("coalesce({0}_past_count, 0) AS {0}_past_count", IDS)})
FROM ({_timestamped_features_sql(format_each(_PAST_FEATURES_TEMPLATE, IDS))})"""


def trailing_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and amount totals per card and merchant over the trailing hour and day."""
    timestamped_df = with_time(read_splits(spark, data_dir))
    return add_trailing_features(timestamped_df, _TRAILING_KEYS, _TRAILING_WINDOWS)


def _trailing_sql(key: str, name: str) -> str:
    window = f"OVER (PARTITION BY {key} ORDER BY t RANGE {_TRAILING_WINDOWS[name] - 1} PRECEDING)"
    return f"""count(*) {window} AS {key}_{name}_count,
        coalesce(sum(conam) {window}, 0) AS {key}_{name}_conam"""


TRAILING_WINDOW_FEATURES_SQL = _timestamped_features_sql(
    ", ".join(
        _trailing_sql(key, name) for key in _TRAILING_KEYS for name in _TRAILING_WINDOWS
    )
)


def known_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cardholder, card, merchant and acquirer fraud history known before each row's day."""
    releases_df = read_auxiliary_table(spark, data_dir, "label_releases")
    return add_known_fraud_history(read_splits(spark, data_dir), releases_df, IDS)


_KNOWN_FRAUD_TEMPLATE = """
    count(known) FILTER (own.{0} IS NOT DISTINCT FROM past.{0}) AS {0}_known,
    count(*) FILTER (known = 1 AND own.{0} IS NOT DISTINCT FROM past.{0}) AS {0}_frauds,
    {0}_frauds / nullif({0}_known, 0) AS {0}_fraud_rate"""

KNOWN_FRAUD_FEATURES_SQL = f"""{WITH_POOLED}, past AS (
    SELECT today, txkey, {", ".join(IDS)}, coalesce(
        (
            SELECT arg_max(verdict.label, (release_day, release_id)) FROM label_releases verdict
            WHERE verdict.txkey = pooled.txkey AND verdict.label IN (0, 1) AND release_day < today
        ),
        CASE WHEN label IN (0, 1) AND locdt < today - {LABEL_MATURITY_DAYS} THEN label END
    ) AS known
    FROM pooled JOIN (SELECT DISTINCT locdt AS today FROM pooled) ON locdt < today
)
SELECT split, seq, locdt, {format_each(_KNOWN_FRAUD_TEMPLATE, IDS)}
FROM pooled own LEFT JOIN past ON today = locdt AND past.txkey != own.txkey AND known IS NOT NULL
GROUP BY split, seq, locdt"""
