"""Tests that a streaming state slot emits its changes in rows of bounded size. All ratings are synthetic."""

from types import SimpleNamespace

import numpy as np
import pandas as pd

from shelfrank.streaming.changes import VERSION_DTYPE, _update_slot_state


def test_slot_output_row_size_is_bounded():
    versions = np.array([(n, 1, 4.0, n, 0) for n in range(1_001)], VERSION_DTYPE)
    state_updates = []
    input_batch = pd.DataFrame({"version": [version.tobytes() for version in versions]})
    changes = pd.concat(
        _update_slot_state(
            (0,),
            [input_batch],
            SimpleNamespace(exists=False, update=state_updates.append),
        )
    )
    assert (
        state_updates == [(versions.tobytes(),)]
        and b"".join(changes["new"]) == versions.tobytes()
    )
    assert changes["new"].map(len).tolist() == changes["old"].map(len).tolist()
    assert changes["new"].map(len).max() < 1_000
