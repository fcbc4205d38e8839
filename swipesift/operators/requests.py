"""Match transactions against the keys for which a prediction was requested."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from swipesift.operators.lookup import Lookup, attach
from swipesift.sources.tables import create_local_df

STATUSES = ("matched", "repeated", "missing", "unrequested")


def key_semi_join(df: DataFrame, requests: DataFrame, on: str = "txkey") -> DataFrame:
    """Return the rows whose key was requested, ignoring duplicate, null and unmatched requests."""
    requested_keys = Lookup.compute(requests.select(on).dropna().distinct(), on)
    return attach(df, requested_keys, how="left_semi")


def classify_keys(df: DataFrame, requests: DataFrame, on: str = "txkey") -> DataFrame:
    """Return ``n_requests``, ``n_rows`` and a match ``status`` for every key in either table."""
    key_occurrences = df.selectExpr(on, "0 AS request", "1 AS available").unionByName(
        requests.selectExpr(on, "1 AS request", "0 AS available")
    )
    status = (
        when(col("n_requests") == 0, "unrequested")
        .when(col("n_rows") == 0, "missing")
        .when(col("n_rows") == 1, "matched")
        .otherwise("repeated")
    )
    return (
        key_occurrences.groupBy(on)
        .agg(F.sum("request").alias("n_requests"), F.sum("available").alias("n_rows"))
        .withColumn("status", status)
    )


def coverage(key_statuses: DataFrame) -> DataFrame:
    """Count keys, requests and rows per status, with zeros for statuses that do not occur."""
    totals = key_statuses.groupBy("status").agg(
        count("*").alias("n_keys"),
        F.sum("n_requests").alias("n_requests"),
        F.sum("n_rows").alias("n_rows"),
    )
    all_statuses = create_local_df(
        key_statuses.sparkSession, zip(STATUSES), "status string"
    )
    return all_statuses.join(totals, "status", "left").fillna(0)
