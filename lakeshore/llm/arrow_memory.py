"""Keep Python workers small: what Arrow no longer uses goes back to the system."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def releasing(work: Work) -> Work:
    """``work``, a function for ``mapInArrow``, that gives unused memory back after each batch.

    Arrow's pool keeps freed memory for later batches, and a Python worker
    outlives its task.  An executor would carry that memory, once for each of
    its workers, through all stages that follow.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in work(batches):
            yield batch
            del batch
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    return run
