"""Queries that run the operators on the corpus tables in a data directory, using the project's standard settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.llm import host_rules, secret_scan
from millage.llm.corpus import read_corpus
from millage.llm.decontamination import flag_contaminated
from millage.llm.lattice import read_vocabulary
from millage.llm.likelihood import score_documents
from millage.llm.main_text import extract_main_text
from millage.llm.ordinal import OrdinalModel, fit_ordinal_model, grade_documents
from millage.llm.packing import pack_documents
from millage.llm.simhash import find_near_duplicate_groups
from millage.llm.token_store import read_documents, write_token_store
from millage.llm.tokenizing import resolve_tokenizer_path
from millage.sources.scratch import new_scratch_path

SCORING_VOCABULARY = "piece_bpe_32k.model"
STORE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

JUNK, TOXIC, CLEAN = 0, 1, 2


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Fit a three-grade model on the ``quality`` and ``toxic`` labels: junk, well written but toxic, and clean."""
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.expr("quality = 1 AND toxic = 1"), TOXIC
    )
    grade = grade.when(F.expr("quality = 1 AND toxic = 0"), CLEAN)
    return fit_ordinal_model(docs, labels.select("doc_id", grade.alias("grade")))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and probability of being clean, setting ``kept`` at 0.5 or above."""
    docs = read_corpus(spark, data_dir)
    return grade_documents(
        docs, fit_quality_model(docs, read_corpus(spark, data_dir, "labels")), CLEAN
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability. One in seven, selected by id hash, is held out from training."""
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(SCORING_VOCABULARY, tokenizer_dir)
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_corpus(spark, data_dir), vocabulary, held_out)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read it back and return each document's position and checksum."""
    path = store_path or new_scratch_path(spark)
    write_token_store(
        read_corpus(spark, data_dir),
        path,
        resolve_tokenizer_path(STORE_TOKENIZER, tokenizer_dir),
    )
    return read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_corpus(spark, data_dir),
        resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document overlaps a benchmark item."""
    return flag_contaminated(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the first document in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept, based on the rules and its host's failure rate."""
    evaluated = host_rules.apply_quality_rules(
        read_corpus(spark, data_dir), F.col("source")
    )
    base_failed = F.arrays_overlap(
        "failed_rules", F.lit(list(host_rules.BASE_RULES))
    ).alias("base_failed")
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "doc_id",
        *metric_cols,
        base_failed,
        "kept",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger_path: str | None = None
) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the base rule findings.

    A base rule's span covers the whole match, so an assignment's span starts at the variable name.
    """
    rules = [
        rule._replace(whole_match=rule.kind == "assign") for rule in secret_scan.RULES
    ]
    scanned = secret_scan.scan_versions(
        read_corpus(spark, data_dir), ledger_path or new_scratch_path(spark), rules
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    return scanned.select(
        "version.doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's article as plain text."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
