"""Arrow and numpy helpers for the work inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays with one entry per character of this much text still fit into a core's cache.
SLICE_BYTES = 2**18


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive runs of rows that hold at most ``max_bytes`` of text beyond their first row."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // max_bytes, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*cuts.tolist(), len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, cut by the size of their ``text``."""
    yield from (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], max_bytes)
    )
    # The worker outlives its task, and would sit on this memory while other workers need it.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``[start, start + length)``, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between ASCII white space, with A-Z in lower case, and the row of each."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(pieces.flatten(), "")
    return (
        pieces.flatten().filter(is_word),
        pieces.value_parent_indices().filter(is_word).to_numpy(),
    )


def concat_lowercase(texts: pa.Array, gap: int) -> tuple[str, np.ndarray]:
    """All texts in lower case, each followed by ``gap`` spaces, and where each starts."""
    lowered = pc.utf8_lower(texts).to_pylist()
    return (" " * gap).join([*lowered, ""]), lengths_to_offsets(
        [len(text) + gap for text in lowered]
    )[:-1]


def to_letter_code_points(text: str) -> np.ndarray:
    """The code points of a text, with 0 for what is no letter."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return points * np.strings.isalpha(points.view("<U1"))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of unsigned 64-bit values in which every bit affects all others (SplitMix64)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
