"""Only stored rows that may match a label release should be shuffled."""

from swipesift.operators.lookup import Lookup, prefilter_by_keys
from swipesift.session import BROADCAST_SETTING, session_settings


def test_prefilter_prunes_rows_when_keys_exceed_broadcast_limit(spark):
    stored_df = spark.range(20_000).selectExpr(
        "id", "IF(id > 0, md5(string(id)), NULL) AS txkey"
    )
    released_keys = Lookup.compute(
        stored_df.filter("id % 20 = 0").select("txkey"), "txkey"
    )
    with session_settings(spark, {BROADCAST_SETTING: 4000}):
        candidate_ids = [
            row.id for row in prefilter_by_keys(stored_df, released_keys).collect()
        ]
    assert set(candidate_ids) >= set(range(0, 20_000, 20))
    assert len(set(candidate_ids)) == len(candidate_ids) < 1500
