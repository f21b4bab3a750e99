"""Slicing of text batches."""

import pyarrow as pa

from ossmill.llm.arrays import text_slices


def test_slices_bound_bytes_and_rows_and_keep_every_row():
    texts = ["ab", None, "", "a text longer than a slice", "cd", "ef", "g"]
    batches = [pa.record_batch({"text": pa.array(texts)}), pa.record_batch({"text": pa.array([], pa.string())})]
    slices = [s.column("text").to_pylist() for s in text_slices(batches, rows=3, size=4)]
    assert [t for s in slices for t in s] == texts
    assert all(len(s) <= 3 and (len(s) == 1 or sum(len(t or "") for t in s) <= 4) for s in slices)
    assert list(text_slices([])) == []
