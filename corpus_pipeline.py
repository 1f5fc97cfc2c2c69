"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR WORK_DIR [--ledger FOLDER]

Each stage writes its output to Parquet for the next stage to read. Given a work directory, an interrupted
run resumes after its last completed stage. No stage truncates a document, regardless of length.
"""

from __future__ import annotations

import argparse
import itertools
import json
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage import build_session
from millage.llm.corpus import read_corpus
from millage.llm.packing import pack_documents
from millage.llm.queries import CLEAN, PACKING_TOKENIZER, fit_quality_model
from millage.llm.stages import (
    MIN_LEAK_WORDS,
    drop_contaminated,
    drop_low_quality,
    drop_near_duplicates,
    redact_secrets,
)
from millage.llm.tokenizing import resolve_tokenizer_path
from millage.sources.files import HadoopPath
from millage.sources.scratch import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic, and those whose text is null or has no words.

    The classifier is trained on the labels in ``sf_dir``. If no document is labelled, classification is skipped.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, read_corpus(spark, sf_dir, "labels")), CLEAN
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the lowest id, from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(
    spark: SparkSession, docs: DataFrame, sf_dir: str, min_words: int = MIN_LEAK_WORDS
) -> DataFrame:
    """Drop documents that overlap a benchmark item of at least ``min_words`` words. Null and empty texts are kept."""
    return drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark"), min_words=min_words
    )


def mask_secrets(
    spark: SparkSession, docs: DataFrame, sf_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Mask every secret. All rows are kept, and rows without secrets are unchanged.

    Given a ledger from earlier runs, only previously unseen texts are scanned.
    """
    return redact_secrets(docs, ledger_path or new_scratch_path(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, one row per segment. A null or empty text yields only the EOS token."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    work_dir: str | None = None,
    ledger_path: str | None = None,
    min_leak_words: int = MIN_LEAK_WORDS,
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Uses a new work directory by default. Reusing one with different input files or settings raises ``ValueError``.
    """
    if work_dir:
        _claim_work_dir(
            spark,
            work_dir,
            {**_fingerprint_inputs(spark, sf_dir), "min_leak_words": min_leak_words},
        )
    work_dir = work_dir or new_scratch_path(spark)
    stage_kwargs = {
        decontaminate: {"min_words": min_leak_words},
        mask_secrets: {"ledger_path": ledger_path},
    }
    docs = read_corpus(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        attempt_dir = _resolve_attempt_dir(
            spark, posixpath.join(work_dir, f"{stage_number}_{name}")
        )
        if not HadoopPath(spark, attempt_dir).exists():
            stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {})).write.parquet(
                attempt_dir
            )
        docs = spark.read.parquet(attempt_dir)
    return docs


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> dict[str, int | None]:
    """Return a hash of each input table's file paths, sizes and modification times."""
    hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
    return {
        name: read_corpus(spark, sf_dir, name)
        .selectExpr(hash_expr)
        .distinct()
        .selectExpr("bit_xor(file)")
        .first()[0]
        for name in ("documents", "labels", "benchmark")
    }


def _claim_work_dir(
    spark: SparkSession, work_dir: str, identity: dict[str, int | None]
) -> None:
    manifest = HadoopPath(spark, posixpath.join(work_dir, "_input.json"))
    if not manifest.exists():
        manifest.publish_text(json.dumps(identity))
    elif json.loads(manifest.read_text()) != identity:
        raise ValueError(
            f"{work_dir} holds the results of another input or other settings"
        )


def _resolve_attempt_dir(spark: SparkSession, stage_dir: str) -> str:
    """Return the attempt directory with a ``_SUCCESS`` marker, or the next unused one. Partial output is left as is."""
    for attempt in itertools.count(1):
        path = posixpath.join(stage_dir, f"attempt-{attempt}")
        if (
            HadoopPath(spark, posixpath.join(path, "_SUCCESS")).exists()
            or not HadoopPath(spark, path).exists()
        ):
            return path


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate, mask and pack a corpus."
    )
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("work_dir", help="shared folder for the result of each stage")
    parser.add_argument(
        "--ledger",
        help="shared folder that remembers, from run to run, which texts were scanned",
    )
    parser.add_argument(
        "--min-leak-words",
        type=int,
        default=MIN_LEAK_WORDS,
        help="of an item that drops a document",
    )
    arguments = parser.parse_args()
    run(
        build_session(),
        arguments.data_dir,
        arguments.work_dir,
        arguments.ledger,
        arguments.min_leak_words,
    )
