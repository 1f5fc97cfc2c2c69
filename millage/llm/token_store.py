"""Storage for a tokenized corpus as grammar-compressed shards in ascending ``doc_id`` order.

A store is a directory of two Parquet tables, so Spark's commit protocol handles executor failures:

- ``shards`` has one row per shard: its documents' ids and lengths, and the binary ``grammar`` of
  their tokens (see ``Grammar.to_bytes``);
- ``index`` holds each shard's ``start`` offset in the global token stream. It is written last, so its
  presence marks the store as complete.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.llm.blocks import lengths_to_offsets, split_bytes, iter_blocks
from millage.llm.corpus import select_ids_and_texts
from millage.llm.grammar import MIN_PAIR_COUNT, compress, read_grammar
from millage.llm.tokenizing import END_ID, broadcast_encoder
from millage.operators.joins import broadcast_if_small
from millage.operators.ordered import RunningAggregate, with_running_aggregates
from millage.operators.tasks import register_module_by_value

register_module_by_value(__name__)

SHARD_TEXT_BYTES = 3 * 2**20

_SHARDS_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, grammar binary"
_INDEX_SCHEMA = (
    "shard long, start long, n_tokens long, first_doc_id long, last_doc_id long"
)
# Each shard is a single value of about 1 MB, so readers and writers are configured to buffer few rows at a time.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    min_pair_count: int = MIN_PAIR_COUNT,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write a store to ``path``, which must not already contain one.

    Null or empty text encodes to just ``end_id``. A shard ends with the document that brings it to
    ``shard_text_bytes``, so documents never span shards. Every row is stored: null ids sort first,
    and duplicate ids are ordered by text hash. Empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard_id = TaskContext.get().partitionId() << 32
        for shard_id, block in enumerate(
            iter_blocks(batches, block_size=shard_text_bytes), first_shard_id
        ):
            token_ids, offsets = get_encoder().encode(block["text"], end_id)
            yield pa.record_batch(
                {
                    "shard": [shard_id],
                    "n_tokens": [len(token_ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(block)], block["doc_id"]
                    ),
                    "doc_tokens": [np.diff(offsets)],
                    "grammar": [compress(token_ids, min_pair_count).to_bytes()],
                }
            )

    texts = select_ids_and_texts(docs).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
    # The text hash spreads duplicate ids across partitions and keeps their order deterministic on retry.
    sort_keys = ["doc_id", F.xxhash64("text")]
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, _SHARDS_SCHEMA)
    )
    shards.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
        posixpath.join(path, "shards")
    )

    shard_stats = _read_shards(spark, path).selectExpr(
        "shard",
        "n_tokens",
        "array_min(doc_ids) AS first_doc_id",
        "array_max(doc_ids) AS last_doc_id",
    )
    index = with_running_aggregates(
        shard_stats, [], ["shard"], {"stop": RunningAggregate("sum", "n_tokens")}
    )
    index = index.selectExpr(
        "shard", "stop - n_tokens AS start", "n_tokens", "first_doc_id", "last_doc_id"
    )
    index.write.parquet(posixpath.join(path, "index"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode a store into ``doc_id``, ``start`` (token stream offset), ``n_tokens``, ``shard`` and ``ids``.

    Token ids are packed as little-endian unsigned 32-bit integers.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            lengths = np.array(shard["doc_tokens"])
            offsets = lengths_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": lengths,
                    "shard": np.full(len(lengths), shard["shard"]),
                    "ids": split_bytes(
                        read_grammar(shard["grammar"]).expand(), offsets
                    ),
                }
            )

    shards = _read_shards(spark, path).join(
        broadcast_if_small(read_index(spark, path).select("shard", "start")), "shard"
    )
    return shards.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, shard long, ids binary"
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping shard.

    The scan skips all other shards, and only the requested range is decompressed.
    """
    index = read_index(spark, path).filter(
        f"greatest(start, {start:d}) < least(start + n_tokens, {stop:d})"
    )
    first_shard_id, last_shard_id = index.agg(F.min("shard"), F.max("shard")).first()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            token_ids = read_grammar(shard["grammar"]).expand(
                start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [max(start, shard["start"])], "ids": [token_ids.tobytes()]}
            )

    shards = (
        _read_shards(spark, path)
        .filter(F.col("shard").between(F.lit(first_shard_id), F.lit(last_shard_id)))
        .select("shard", "grammar")
    )
    shards_with_offsets = shards.join(
        broadcast_if_small(index.select("shard", "start")), "shard"
    )
    return shards_with_offsets.mapInArrow(decode, "start long, ids binary")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of each shard's token stream offset and ``doc_id`` range."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(posixpath.join(path, "index"))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARDS_SCHEMA).parquet(posixpath.join(path, "shards"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()
