"""Word hashes and code points for a batch of texts, stored as flat arrays with offsets."""

import sys
import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from hirelake.llm.batches import lengths_to_offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return 64-bit word hashes and text offsets."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    dict_array = tokens.flatten().dictionary_encode()
    vocabulary = dict_array.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    return (
        hashes[dict_array.indices.to_numpy()[is_word]],
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


@cache
def _build_lowercase_table() -> np.ndarray:
    """Build a lookup table mapping letters and combining marks to lowercase, and the rest to 0."""
    table = np.zeros(sys.maxunicode + 1, np.uint32)
    for code_point in range(len(table)):
        if unicodedata.category(chr(code_point))[0] in "LM":
            table[code_point] = ord(chr(code_point).lower()[0])
    return table


class Characters(NamedTuple):
    """The concatenated code ``points`` of a batch of texts, with a newline appended to each text.

    ``letters`` holds the lowercase code point of each letter, and 0 for any other character.
    ``bounds`` holds the per-text offsets.
    """

    points: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Characters":
        """Build the character arrays from non-null texts."""
        lines = [text + "\n" for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(lines).encode("utf-32-le"), "<u4")
        return cls(
            code_points,
            _build_lowercase_table()[code_points],
            lengths_to_offsets(list(map(len, lines))),
        )
