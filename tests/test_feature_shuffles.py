"""Test shuffle volume during feature derivation."""

from swipesift.features.derive import derive_features
from tests.support import counting_work


def test_additional_grouping_keys_do_not_reshuffle_rows(spark, as_if_huge):
    df = spark.range(0, 6000, 1, 2).selectExpr(
        *("'train' AS split", "id AS seq", "id AS locdt", "0L AS loctm", "1D AS conam"),
        *(
            "string(id % 20) AS chid",
            "string(id % 40) AS cano",
            "string(id % 3) AS mchno",
        ),
    )
    features_df = derive_features(df, ["chid_count", "cano_span_mean", "mchno_count"])
    with counting_work(spark) as metrics:
        assert features_df.collect() == [(300, 20 * 86_400, 2000)] * 6000
    assert metrics["shuffled_rows"] < 1.5 * 6000
