"""Sets of word shingles as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD], dtype=np.uint64)

ROWS = 1_000  # texts cut into words together: bounds the memory


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of MurmurHash3)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (cut at ASCII white space, A-Z in lower case), and where each text's words start."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = lists.flatten().dictionary_encode()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.dictionary.to_pylist()), dtype=np.uint64, count=len(words.dictionary))
    codes = words.indices.to_numpy()
    real = (pc.binary_length(words.dictionary).to_numpy(zero_copy_only=False) > 0)[codes]
    ends = np.r_[0, np.cumsum(real)][np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]]
    return known[codes[real]], ends


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingles of ``size`` words of each text.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    if len(texts) > ROWS:
        return [s for i in range(0, len(texts), ROWS) for s in shingle_sets(texts.slice(i, ROWS), size)]
    words, starts = word_hashes(texts)
    total = np.zeros(max(0, len(words) - size + 1), dtype=np.uint64)
    for i in range(size):
        total += words[i : i + len(total)] * ODD[i % len(ODD)] * np.uint64(2 * (i // len(ODD)) + 1)
    rolled, sets = mixed(total), []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(rolled[a : b - size + 1])
            sets.append(found[np.r_[True, found[1:] != found[:-1]]])
        else:
            short = np.frombuffer(xxhash.xxh3_64_digest(words[a:b].tobytes()), dtype=np.uint64)
            sets.append(short if b > a else short[:0])
    return sets
