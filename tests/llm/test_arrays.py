import numpy as np
import pyarrow as pa
import pytest

from tillroll.llm.arrays import as_blobs, blob_lengths, from_blobs


@pytest.mark.parametrize("kind", [np.int64, np.uint32, bool])
@pytest.mark.parametrize("lengths", [[2, 0, 3], [0], []])
def test_blob_round_trip_preserves_values_and_lengths(kind, lengths):
    values = (np.arange(2 * sum(lengths)) % 3).astype(kind)[::2]
    blobs = as_blobs(values, np.array(lengths, np.int64))
    column = pa.chunked_array([blobs[:1], blobs[1:]])
    assert blob_lengths(column, kind).tolist() == lengths
    assert from_blobs(column, kind).tolist() == values.tolist()
