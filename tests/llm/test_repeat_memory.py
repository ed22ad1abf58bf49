"""Tasks that look for repeated strings hold a few texts at a time, however many rows they get."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from torque.llm import repeats
from torque.llm.wordhash import text_buffer

LETTERS = np.random.default_rng(1).integers(97, 123, 4_000_000, dtype=np.uint8).tobytes()  # made up for these tests


def peak_megabytes(run) -> tuple[object, float]:
    tracemalloc.start()
    try:
        return run(), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_strings_of_many_texts_are_grouped_in_bounded_memory():
    texts = [LETTERS[i : i + 2000].decode() for i in range(0, 1_000_000, 2000)]
    groups, peak = peak_megabytes(lambda: repeats.string_groups(text_buffer(pa.array(texts))))
    assert (groups.last - groups.first + 1).sum() == 500 * (2000 - 399)
    assert (groups.first // 2000 == groups.owner).all() and ((groups.last + 399) // 2000 == groups.owner).all()
    assert peak < 40


@pytest.mark.parametrize("rows", [2, 8000])
def test_surroundings_of_many_keys_are_compared_in_bounded_memory(rows):
    around = [LETTERS[i // 2 * 500 : i // 2 * 500 + 500] for i in range(rows)]  # each key has two equal texts
    batch = pa.RecordBatch.from_arrays(
        [
            pa.array([i // 2 for i in range(rows)]), pa.array(range(rows)), pa.array([7] * rows, pa.int64()),
            pa.array([500] * rows, pa.int64()), pa.array(around, pa.binary()),
        ],
        ["key", "row", "at", "size", "around"],
    )
    found, peak = peak_megabytes(lambda: [r for b in repeats._repeated_spans(iter([batch])) for r in b.to_pylist()])
    assert found == [{"row": i, "begin": 7, "end": 507} for i in range(rows)]
    assert peak < 40
