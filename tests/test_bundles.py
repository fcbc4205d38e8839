"""Test that bundled and unbundled features give the same histograms, whichever rows are sampled."""

import numpy as np
import pytest

from swipesift.model.bundles import Bundles


@pytest.mark.parametrize("most_bins", [200, 700])
def test_preserves_bin_combinations_seen_only_in_later_blocks(spark, most_bins):
    rng = np.random.default_rng(0)
    n_bins = np.array([most_bins, 200, 100, 30, 30, 2, 1])
    latent_a, latent_b = rng.integers(0, 10_000, (2, 3000, 1))
    correlated = np.hstack([latent_a % 200 % n_bins[:3], latent_b % n_bins[3:]])
    independent = rng.integers(0, n_bins, (20_000, len(n_bins)))
    blocks = [
        bins.astype(np.min_scalar_type(most_bins - 1))
        for bins in (correlated, independent)
    ]
    assert (
        len(Bundles.fit(spark.sparkContext.parallelize(blocks[:1], 1), n_bins).slots)
        == 2
    )

    bundles = Bundles.fit(spark.sparkContext.parallelize(blocks, 2), n_bins)
    bins = np.concatenate(blocks)
    residuals = rng.integers(-9, 9, len(bins)) / 8
    for row_indices in np.arange(len(bins)), np.arange(0, len(bins), 100):
        bin_indices = (bins[row_indices] + np.cumsum(n_bins) - n_bins).ravel()
        weights = None, residuals[row_indices].repeat(len(n_bins))
        expected = [np.bincount(bin_indices, w, n_bins.sum()) for w in weights]
        assert np.array_equal(
            bundles.histogram(bundles.encode(bins), residuals, row_indices), expected
        )
