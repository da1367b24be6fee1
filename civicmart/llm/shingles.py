"""Word shingles of many texts at once, as sets of 64-bit numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_STEP, _ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * _ODD
    return x ^ (x >> np.uint64(27))


def word_numbers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word of all texts, A-Z in lower case, and where each text's words start and end."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat, lengths = words.flatten(), words.value_lengths().to_numpy(zero_copy_only=False)
    filled = pc.not_equal(pc.binary_length(flat), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate(([0], np.cumsum(filled)))[np.concatenate(([0], np.cumsum(lengths)))]
    coded = flat.filter(pa.array(filled)).dictionary_encode()
    numbers = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return numbers[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.uint64), bounds


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text the sorted distinct numbers of its shingles of so many words.

    A text of fewer words has its whole sequence as its one shingle, and one without words has none.
    """
    numbers, bounds = word_numbers(texts)
    chained = np.zeros(max(0, len(numbers) - words + 1), np.uint64)
    for i in range(words if len(chained) else 0):
        chained = mixed(chained * _STEP + numbers[i : i + len(chained)])
    sets = []
    for start, end in zip(bounds[:-1], bounds[1:]):
        if end - start >= words:
            sets.append(np.unique(chained[start : end - words + 1]))
        else:
            whole = np.full(min(1, end - start), end - start, np.uint64)
            for number in numbers[start:end]:
                whole = mixed(whole * _STEP + number)
            sets.append(whole)
    return sets
