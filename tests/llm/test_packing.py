"""Arrays of numbers without repeats, and the character sequences that rely on them."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from pawnstorm.llm import perplexity
from pawnstorm.llm.packing import distinct
from pawnstorm.llm.perplexity import ALPHABET, Sequences, Stems


@pytest.mark.parametrize("values", [[], [7], [3, 1, 3, 2**63, 0, 1]])
def test_distinct_numbers_ascend(values):
    assert distinct(np.array(values, np.uint64)).tolist() == sorted(set(values))


def test_suffixes_and_stems_of_texts():
    texts = ["to be or not to be", "be", "Beginning BEGINNINGS"]
    found, stems = Sequences(texts), Stems(texts)
    used = found.place
    for length in (4, 3, 2):
        size = ALPHABET ** (length - 1)
        suffixes = found.codes[length - 1][found.suffix[length][used]]
        assert (suffixes == found.codes[length][used] % size + size).all()
        used = found.history[length][used]
    assert np.bincount(stems.text).tolist() == [4, 1, 1]


def test_memory_hardly_grows_with_texts():
    def peak(chars: int) -> int:
        texts = ["".join(chr(97 + i * k % 23) for i in range(1000)) for k in range(1, 101)] * (chars // 100_000)
        tracemalloc.start()
        Sequences(texts)
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    # Four bytes for each character, and what one block needs.
    assert peak(5_000_000) - peak(2_500_000) < 8 * 2_500_000


def test_blocks_do_not_change_counts(monkeypatch):
    texts = ["to be or not to be", "be", "be be be", "Ω or not", "to be"]
    chosen = np.array([True, False, True, True, True])
    whole = Sequences(texts)
    monkeypatch.setattr(perplexity, "BLOCK_CHARS", 4)
    parts = Sequences(texts)
    assert len(parts.bounds) > 2 and whole.sizes.tolist() == parts.sizes.tolist()
    assert all(np.array_equal(a, b) for a, b in zip(whole.codes, parts.codes, strict=True))
    assert np.array_equal(whole.count_texts(chosen), parts.count_texts(chosen))
    values = np.arange(len(whole.codes[-1]))
    assert np.array_equal(whole.sum_by_text(values), parts.sum_by_text(values))
