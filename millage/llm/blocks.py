"""Arrow and NumPy helpers for processing a partition's texts in size-bounded blocks."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

BLOCK_BYTES = 2 * 2**20

_PUNCTUATION = string.punctuation + "«»‹›„“”‚‘’¿¡…–—"


class TokenizedBlock(NamedTuple):
    """A block's dictionary-encoded words, in order: each word's row index and its index into ``distinct``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.StringArray


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    block_size: int = BLOCK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows, ending each block with the row at which ``column`` reaches ``block_size`` bytes or elements."""
    pending, remaining = [], block_size
    for batch in batches:
        length_fn = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        end_offsets = np.cumsum(length_fn(batch[column]).to_numpy() + 1, dtype=np.int64)
        start = consumed = 0
        while (
            stop := int(np.searchsorted(end_offsets, consumed + remaining)) + 1
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:stop]])
            pending = []
            remaining = block_size
            start = stop
            consumed = end_offsets[stop - 1]
        if start < len(batch):
            pending.append(batch[start:])
            remaining -= end_offsets[-1] - consumed
    if pending:
        yield pa.concat_batches(pending)


def split_words(texts: pa.StringArray) -> TokenizedBlock:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_empty = codes != encoded.dictionary.index("").as_py()
    return TokenizedBlock(
        tokens.value_parent_indices().to_numpy()[non_empty],
        codes[non_empty],
        encoded.dictionary,
    )


def normalize_words(words: pa.StringArray) -> pa.StringArray:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, _PUNCTUATION))


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each text."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(texts)), np.uint64, len(texts)
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, from 0 to the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` into binary values at ``offsets``, which are measured in elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative offsets, from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
