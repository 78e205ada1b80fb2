"""Arrow batches of texts in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa


def text_chunks(batches: Iterator[pa.RecordBatch], text: str, size: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Parts of each batch with about ``size`` bytes of text, or one longer text; NULL counts as empty."""
    for batch in batches:
        begin, total, texts = 0, 0, []
        for i, value in enumerate(batch.column(text)):
            texts.append(value.as_buffer().to_pybytes() if value.is_valid else b"")
            total += len(texts[-1])
            if total >= size or i == batch.num_rows - 1:
                yield batch.slice(begin, i + 1 - begin), texts
                begin, total, texts = i + 1, 0, []
