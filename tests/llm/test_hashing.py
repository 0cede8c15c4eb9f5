import numpy as np
import pytest

from tillroll.llm.hashing import factorize_hashes


@pytest.mark.parametrize(("count", "bound"), [(0, 1), (5000, 40), (5000, 2**63)])
def test_factorize_hashes_matches_numpy_unique(count, bound):
    hashes = np.tile(np.random.default_rng(17).integers(0, bound, count), 2)
    expected = np.unique(hashes, return_index=True, return_inverse=True)
    assert all(map(np.array_equal, factorize_hashes(hashes), expected))
