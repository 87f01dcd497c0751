"""NumPy helpers for vectorised processing of Arrow string arrays on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 19
ROW_BYTES = 1 << 10


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of contiguous runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    starts = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        slice(*bounds)
        for bounds in pairwise([0, *starts.tolist(), len(values)])
        if len(values)
    )


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` that each exceed ``max_bytes`` by at most the size of their last text.

    Processing one block at a time bounds task memory regardless of Spark's Arrow batch size.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    return iter_run_slices(lengths_to_offsets(sizes)[:-1] // max_bytes)


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def splitmix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Compute a salted 64-bit hash of each uint64 value using the SplitMix64 output function."""
    mixed = values + (np.atleast_1d(salt).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on whitespace and return each word's 64-bit hash and text index, in order."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        hashes[encoded.indices.to_numpy()[is_word]],
        lengths_to_run_ids(word_lists.value_lengths().to_numpy())[is_word],
    )
