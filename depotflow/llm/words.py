"""Tokenize a batch of texts into flat arrays for vectorized word-window operations in NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class TokenizedTexts:
    """The words of a batch of texts, flattened in order into `values`.

    Per word, `text` is the index of its source text and `position` is its index within that text.
    Per text, `counts` is the word count and `first` is the index of its first word in `values`.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.flatten(), "")
        self.values = tokens.flatten().filter(is_word)
        self.text = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
        self.counts = np.bincount(self.text, minlength=len(texts))
        self.first = np.cumsum(self.counts) - self.counts
        self.position = np.arange(len(self.text)) - self.first[self.text]

    def window_starts(self, length: int | np.ndarray) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within one text."""
        return np.flatnonzero(self.position + length <= self.counts[self.text])

    def covered(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall inside at least one window."""
        size = len(self.text) + 1
        deltas = np.bincount(starts, minlength=size) - np.bincount(
            starts + length, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. `selection` is a boolean mask or index array."""
        return np.bincount(self.text[selection], minlength=len(self.counts))

    def phrases(self, starts: np.ndarray, length: int | np.ndarray) -> Iterator[bytes]:
        """Yield each window's words, joined by single spaces, as UTF-8 bytes."""
        all_words = pa.ListArray.from_arrays(
            [0, len(self.values)], self.values.cast(pa.binary())
        )
        joined = pc.binary_join(all_words, b" ")[0].as_py()
        offsets = np.append(0, np.cumsum(pc.binary_length(self.values).to_numpy() + 1))
        bounds = zip(
            memoryview(offsets[starts]), memoryview(offsets[starts + length] - 1)
        )
        return (joined[start:end] for start, end in bounds)
