"""Group-aligned batching, for tasks that process many small groups in one vectorised pass."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into batches of about ``target_rows`` rows without splitting any group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= target_rows:
            combined = pa.concat_batches(pending)
            keys = combined[key].to_numpy()
            if last_group_start := int(np.searchsorted(keys, keys[-1])):
                yield combined.slice(0, last_group_start)
            pending = [combined.slice(last_group_start)]
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)
