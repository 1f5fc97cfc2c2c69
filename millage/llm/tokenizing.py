"""Cached batch tokenization with a ``tokenizers`` file, several times faster than encoding each text separately.

Subword tokenizers split text into words and encode each independently, and most words in a corpus
are repeats. Texts are therefore split where the tokenizer would split them anyway, and only chunks
missing from the worker's cache are encoded. Each optimization is first checked against a probe text and
disabled if it would change the tokenizer's output.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from millage.llm.blocks import as_bytes, lengths_to_offsets, split_bytes, flatten_bytes
from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

TOKEN_ID = np.dtype("<u4")
END_ID = 2
CACHE_SLOT_BITS = 20

_KEY_BYTES, _VALUE_BYTES = 24, 40
_KEY_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64
)
_LATIN_LETTERS = [
    letter
    for letter in map(chr, [*range(0x80), *range(0xC0, 0x250)])
    if letter.isalpha()
]
# Bit flags on pairs of adjacent bytes, used to detect chunk boundaries.
_STARTS_WORD = 1
_STARTS_LINE = 2
_ENDS_LETTER = 4
_STARTS_MARK = 8
_PROBE_TEXT = (
    "Word, WORD. camelCase don't  two\n\nlines.\nEnd!?\n x1 12345 a-b; Éléphant straße café... \t tab\xa0 gap 日本語 "
    + string.ascii_letters
    + "".join(f" on{mark}off" for mark in string.punctuation)
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that gets the current worker's encoder."""
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its chunk cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Uses a direct-mapped cache of ``2 ** slot_bits`` 64-byte slots. A short chunk and its token ids are stored
    in the slot that the chunk hashes to.
    """

    def __init__(self, definition: str, slot_bits: int = CACHE_SLOT_BITS) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slot_bits = slot_bits
        self._slots = np.zeros((2**slot_bits, _KEY_BYTES + _VALUE_BYTES), np.uint8)
        self._spelling = self._letter_spellings()
        self._letters = frozenset(map(chr, self._spelling)) - {" "}
        self._pair_flags = self._flag_byte_pairs()
        if not self._passes_probe():
            self._letters = frozenset()
        if not self._passes_probe():
            self._pair_flags[:] = 0

    def encode(
        self, texts: pa.StringArray, end_id: int = END_ID
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets delimiting the texts."""
        chunks, first_chunk_indices = self._cut(texts)
        chunks = chunks.dictionary_encode()
        data, chunk_offsets = flatten_bytes(
            self._encode_distinct(chunks.dictionary).take(chunks.indices)
        )
        offsets = chunk_offsets[first_chunk_indices] // TOKEN_ID.itemsize
        return np.insert(data.view(TOKEN_ID), offsets[1:], end_id), lengths_to_offsets(
            np.diff(offsets) + 1
        )

    def _cut(self, texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split texts into chunks, returning the chunks and the index of each text's first chunk."""
        data, text_offsets = flatten_bytes(texts)
        flags = self._pair_flags.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        flags[text_offsets[(text_offsets > 0) & (text_offsets < len(data))] - 1] = 0
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = flags & _STARTS_WORD > 0
        is_boundary[1:-1] |= flags & _STARTS_LINE > 0
        is_boundary[2:-2] |= (flags[:-2] & _ENDS_LETTER > 0) & (
            flags[2:] & _STARTS_MARK > 0
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        return split_bytes(data, chunk_offsets), np.searchsorted(
            chunk_offsets, text_offsets
        )

    def _encode_distinct(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        keys = _to_fixed_width(chunks, _KEY_BYTES)
        slots = (
            keys.view(np.uint64) @ _KEY_MULTIPLIERS >> (64 - self._slot_bits)
        ).astype(np.intp)
        cached = self._slots.take(slots, axis=0)
        is_miss = (cached[:, :_KEY_BYTES].view(np.uint64) != keys.view(np.uint64)).any(
            axis=1
        )
        encoded_misses = pa.array(
            list(map(self._encode_chunk, as_bytes(chunks.filter(is_miss)))), pa.binary()
        )

        entries = np.hstack(
            [keys[is_miss], _to_fixed_width(encoded_misses, _VALUE_BYTES)]
        )
        fits_slot = (entries[:, _KEY_BYTES - 1] < _KEY_BYTES) & (
            entries[:, -1] < _VALUE_BYTES
        )
        self._slots[slots[is_miss][fits_slot]] = entries[fits_slot]
        return pc.replace_with_mask(
            _from_fixed_width(cached[:, _KEY_BYTES:]), pa.array(is_miss), encoded_misses
        )

    def _encode_chunk(self, chunk: bytes) -> bytes:
        text = chunk.decode()
        if (word := text.removeprefix(" ")) and self._letters.issuperset(word):
            token_ids = [
                token.id
                for token in self._tokenizer.model.tokenize(
                    text.translate(self._spelling)
                )
            ]
        else:
            token_ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", token_ids).tobytes()

    def _passes_probe(self) -> bool:
        probe = _PROBE_TEXT + "".join(
            f"a{token}b\n\n{token}\n\nc  {token} d" for token in self._added_tokens()
        )
        encoded_chunks = b"".join(
            map(self._encode_chunk, as_bytes(self._cut(pa.array([probe]))[0]))
        )
        return (
            array("I", encoded_chunks).tolist()
            == self._tokenizer.encode(probe, add_special_tokens=False).ids
        )

    def _flag_byte_pairs(self) -> np.ndarray:
        """Flag chunk boundaries: before a word's leading space, around its leading newline, and after its letters."""
        flags = np.zeros((256, 256), np.uint8)
        for letter in map(str.encode, self._letters):
            flags[ord(" "), letter[0]] |= _STARTS_WORD
            flags[ord("\n"), letter[0]] |= _STARTS_WORD | _STARTS_LINE
            flags[
                letter[0] if len(letter) > 1 else slice(None), letter[-1]
            ] |= _ENDS_LETTER
        flags[list(string.punctuation.encode())] |= _STARTS_MARK
        for token in map(str.encode, self._added_tokens()):
            flags[list(token[:-1]), list(token[1:])] &= _ENDS_LETTER
        return flags

    def _letter_spellings(self) -> dict[int, str]:
        """Map Latin letters and a leading space to pre-tokenized form, so plain words can go directly to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def pre_tokenize(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return (
                [part for part, _ in pre_tokenizer.pre_tokenize_str(text)]
                if pre_tokenizer
                else [text]
            )

        letters = [
            letter
            for letter in _LATIN_LETTERS
            if len(pre_tokenize(letter)) == len(pre_tokenize(f"a{letter}a")) == 1
        ]
        return {ord(letter): pre_tokenize(letter)[0] for letter in letters} | {
            ord(" "): "".join(pre_tokenize(" a"))[:-1]
        }

    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]


def _to_fixed_width(values: pa.BinaryArray, width: int) -> np.ndarray:
    """Pack each value into a zero-padded row whose last byte is its length, or ``width`` if it does not fit."""
    data, offsets = flatten_bytes(values)
    lengths = np.minimum(np.diff(offsets), width)
    rows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)[
        offsets[:-1]
    ]
    rows *= np.tri(width + 1, width, -1, np.uint8).take(lengths, axis=0)
    rows[:, -1] = lengths
    return rows


def _from_fixed_width(rows: np.ndarray) -> pa.BinaryArray:
    data_mask = np.tri(rows.shape[1], k=-1, dtype=bool).take(rows[:, -1], axis=0)
    return split_bytes(rows[data_mask], lengths_to_offsets(rows[:, -1]))
