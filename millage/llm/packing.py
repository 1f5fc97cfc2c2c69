"""Pack documents into training sequences using sum-of-squares bin packing.

A histogram counts the open windows (bins) at each fill level, and each document is assigned to the level
that minimizes the sum of squared counts (Csirik et al., "On the sum-of-squares algorithm for bin
packing", 2006). This keeps many gap sizes available, so later documents often fit one exactly.
The algorithm is online, so the corpus is split into evenly sized shards (lanes) that are packed in parallel.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict, deque
from collections.abc import Iterator
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millage.llm.blocks import as_bytes, split_bytes, iter_blocks
from millage.llm.corpus import select_ids_and_texts, build_schema_with_id
from millage.llm.tokenizing import END_ID, TOKEN_ID, broadcast_encoder
from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

SEQUENCE_LENGTH = 4096
DOCS_PER_SHARD = 16_000
BYTES_PER_SHARD = 64 * 2**20
MAX_PADDING_RATIO = 0.005
MAX_OPEN_TOKENS = 2**24

_TOKENS_PER_BATCH = 2**20
_MAX_SHARDS_PER_TASK = 4
_PIECE_FIELDS = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset ``start``."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens."""
        return len(self.ids) // TOKEN_ID.itemsize

    def part(self, offset: int, count: int) -> Piece:
        """Return a slice of up to ``count`` tokens, starting at ``offset`` within this piece."""
        ids = self.ids[
            offset * TOKEN_ID.itemsize : (offset + count) * TOKEN_ID.itemsize
        ]
        return Piece(self.doc_id, self.doc_tokens, self.start + offset, ids)


class OpenWindows:
    """The partially filled windows of one shard."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.counts = np.zeros(length + 1, np.int32)
        self.tokens = 0
        self._at_level: dict[int, list[list[Piece]]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the fill level where adding ``size`` tokens minimizes the sum of squares, or 0 for a new window.

        Ties go to the highest fill level.
        """
        levels = np.flatnonzero(self.counts[: self.length - size + 1] > 0)[::-1]
        new_levels = levels + size
        cost_deltas = (2 * self.counts[new_levels] + 1) * (new_levels < self.length) - (
            2 * self.counts[levels] - 1
        )
        if (
            len(levels)
            and cost_deltas[best_idx := cost_deltas.argmin()]
            <= 2 * self.counts[size] + 1
        ):
            return int(levels[best_idx])
        return 0

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece to a window at the best fill level, and return the window if it is now full."""
        window = []
        if level := self.best_level(piece.length):
            window = self._at_level[level].pop()
            self._count(level, -1)
        window.append(piece)
        if (level := level + piece.length) == self.length:
            return window
        self._at_level[level].append(window)
        self._count(level, 1)
        return None

    def close(self, max_gap: int, keep_tokens: int = 0) -> Iterator[list[Piece]]:
        """Flush the fullest windows until at most ``keep_tokens`` tokens remain.

        Gaps larger than ``max_gap`` are first filled with tokens from the emptiest windows.
        """
        windows = deque(
            window
            for level in sorted(self._at_level)
            for window in self._at_level.pop(level)
        )
        remaining_tokens = self.tokens
        self.counts[:] = self.tokens = 0
        while remaining_tokens > keep_tokens:
            window = windows.pop()
            gap = self.length - sum(piece.length for piece in window)
            while gap > max_gap and windows:
                piece = windows[0].pop()
                window.append(piece.part(0, gap))
                if piece.length > gap:
                    windows[0].append(piece.part(gap, piece.length))
                elif not windows[0]:
                    windows.popleft()
                gap -= window[-1].length
            remaining_tokens -= self.length - gap
            yield window
        for window in windows:
            self._at_level[level := sum(piece.length for piece in window)].append(
                window
            )
            self._count(level, 1)

    def _count(self, level: int, delta: int) -> None:
        self.counts[level] += delta
        self.tokens += level * delta


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
    docs_per_lane: int = DOCS_PER_SHARD,
    max_padding_ratio: float = MAX_PADDING_RATIO,
    bytes_per_lane: int = BYTES_PER_SHARD,
    max_open_tokens: int = MAX_OPEN_TOKENS,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack all tokens into sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id``, its ``start`` in the document, ``length``, ``doc_tokens``,
    ``sequence_id``, its ``offset`` in the sequence, and the ``ids`` as little-endian unsigned 32-bit integers.

    A text longer than ``length`` fills whole sequences first, and the remainder is packed like any other document.
    At the end of a shard, the emptiest windows are split to fill gaps larger than ``max_padding_ratio`` of a
    sequence; a ratio of 1 leaves all gaps and never splits a document that fits. If a shard's open windows exceed
    ``max_open_tokens``, the fullest are flushed early in the same way, down to half that limit.

    A null or empty text yields only ``end_id``. All rows are packed, including those with null or duplicate ids,
    and empty input gives empty output. The result is independent of row order and partitioning, so a
    retried shard produces the same output.
    """
    if length < 1:
        raise ValueError("a sequence must hold at least one id")
    texts = select_ids_and_texts(docs)
    n_docs, total_bytes = docs.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    n_shards = max(
        1, math.ceil(n_docs / docs_per_lane), math.ceil(total_bytes / bytes_per_lane)
    )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    schema = build_schema_with_id(texts, _PIECE_FIELDS)
    arrow_schema = to_arrow_schema(schema)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, Piece]]:
        for block in iter_blocks(batches):
            encoded = as_bytes(
                split_bytes(*get_encoder().encode(block["text"], end_id))
            )
            for shard_id, doc_id, ids in zip(
                block["lane"].to_pylist(),
                block["doc_id"].to_pylist(),
                encoded,
                strict=True,
            ):
                yield shard_id, Piece(doc_id, len(ids) // TOKEN_ID.itemsize, 0, ids)

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, shard_docs in itertools.groupby(
            tokenize_batches(batches), itemgetter(0)
        ):
            windows = fill_windows(
                map(itemgetter(1), shard_docs),
                length,
                int(length * max_padding_ratio),
                max_open_tokens,
            )
            sequences = zip(itertools.count(shard_id, n_shards), windows, strict=False)
            for chunk in itertools.batched(
                sequences, max(1, _TOKENS_PER_BATCH // length)
            ):
                rows = [
                    row
                    for sequence_id, window in chunk
                    for row in _iter_piece_rows(sequence_id, window)
                ]
                yield pa.record_batch(
                    list(map(list, zip(*rows, strict=True))), schema=arrow_schema
                )

    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        min(n_shards, shuffle_partitions), math.ceil(n_shards / _MAX_SHARDS_PER_TASK)
    )
    sharded_docs = texts.selectExpr(
        "*",
        "xxhash64(doc_id, text) AS arrival",
        f"int(pmod(arrival, {n_shards})) AS lane",
    )
    sorted_docs = sharded_docs.repartitionById(
        n_partitions, "lane"
    ).sortWithinPartitions("lane", "arrival", "doc_id")
    return sorted_docs.drop("arrival").mapInArrow(pack_shards, schema)


def fill_windows(
    documents: Iterator[Piece],
    length: int,
    max_gap: int,
    max_open_tokens: int = MAX_OPEN_TOKENS,
) -> Iterator[list[Piece]]:
    """Pack one shard's documents in input order, yielding each window as soon as it is final."""
    windows = OpenWindows(length)
    for document in documents:
        for offset in range(0, document.length, length):
            if full_window := windows.place(document.part(offset, length)):
                yield full_window
        if windows.tokens > max_open_tokens:
            yield from windows.close(max_gap, max_open_tokens // 2)
    yield from windows.close(max_gap)


def assemble_sequences(
    pieces: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``sequence_id``, ``n_tokens``, piece ``offsets`` and ``ids``.

    The ids are padded to ``length``, unless the token count is a power of two.
    """
    padding = F.lit(np.array([pad_id], TOKEN_ID).tobytes())
    concatenated_ids = F.expr(
        "unhex(array_join(transform(pieces.ids, ids -> hex(ids)), ''))"
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        length
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
            F.rpad(
                concatenated_ids,
                (padded_length * TOKEN_ID.itemsize).cast("int"),
                padding,
            ).alias("ids"),
        )
    )


def _iter_piece_rows(sequence_id: int, window: list[Piece]) -> Iterator[tuple]:
    offset = 0
    for piece in window:
        yield piece.doc_id, piece.start, piece.length, piece.doc_tokens, sequence_id, offset, piece.ids
        offset += piece.length
