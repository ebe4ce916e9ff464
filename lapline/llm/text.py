"""Reading texts and vocabularies, and hashing words and shingles."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Words in a shingle, unless a caller asks for another number.
SHINGLE_WORDS = 5
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def read_vocabulary(path: str) -> str:
    """The whole tokenizer file as text: a few MB, sent to the executors with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def pieces(text: str) -> list[str]:
    """Split at spaces and line feeds; a piece may be empty or hold other white space."""
    return text.replace("\n", " ").split(" ")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words: runs without ASCII white space, A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of each run of ``size`` words; of the whole sequence where it is shorter."""
    size = min(size, len(words))
    if not size:
        return words
    count = len(words) - size + 1
    total = words[:count].copy()
    for i in range(1, size):
        total = total * _MULTIPLIER + words[i : i + count]
    return mix(total)
