"""Pipeline stages that filter, deduplicate, decontaminate and redact a table of documents.

Each stage preserves the input columns, whatever their names, and returns an empty DataFrame for empty input.
A document is identified by both its id and its text, so rows with duplicate or null ids are still evaluated separately.
Very long texts are evaluated and redacted in full, and need a few times their size in memory within one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.llm.decontamination import DEFAULT_RULE, OverlapRule, find_overlaps
from millage.llm.ordinal import OrdinalModel, grade_documents
from millage.llm.secret_scan import redact, scan_versions
from millage.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, find_near_duplicate_groups
from millage.operators.joins import sparse_lookup_join
from millage.sources.scratch import checkpoint

# Shorter items, such as "none of the above", appear in many documents unrelated to the benchmark.
MIN_LEAK_WORDS = 5


def drop_low_quality(docs: DataFrame, model: OrdinalModel, min_grade: int) -> DataFrame:
    """Keep the rows predicted to have ``min_grade`` or higher. Rows whose text is null or has no words are dropped."""
    graded = grade_documents(
        docs.select(F.struct("*").alias("doc_id"), "text"), model, min_grade
    )
    return graded.filter("kept").select("doc_id.*")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest id (nulls last).

    All null or blank texts belong to the same group.
    """
    keyed = _with_doc_id(docs)
    groups = (
        find_near_duplicate_groups(keyed, shingle_words, max_distance)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicates = checkpoint(groups.filter("doc_id <> component_id OR count > 1"))
    unique_docs = sparse_lookup_join(
        keyed, duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    # Full rows only need to be shuffled to pick one when a group's canonical document is itself duplicated.
    tied_ids = duplicates.filter("doc_id = component_id").select("doc_id")
    deduplicated = sparse_lookup_join(keyed, tied_ids, "doc_id", "left_semi").groupBy(
        "doc_id"
    )
    deduplicated = deduplicated.agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return unique_docs.select("row.*").union(deduplicated.select("row.*"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    min_words: int = MIN_LEAK_WORDS,
) -> DataFrame:
    """Drop rows overlapping a benchmark item of at least ``min_words``. Null, empty and duplicate texts are kept."""
    keyed = _with_doc_id(docs)
    overlaps = find_overlaps(keyed, benchmark, rule).filter(
        F.col("stop") - F.col("start") >= min(min_words, rule.window)
    )
    contaminated_ids = overlaps.select("doc_id").distinct()
    return sparse_lookup_join(keyed, contaminated_ids, "doc_id", "left_anti").select(
        "row.*"
    )


def redact_secrets(docs: DataFrame, ledger_path: str) -> DataFrame:
    """Mask the secrets in every row and update ``n_chars`` if that column exists.

    Rows without secrets, including those with null text, are unchanged.
    """
    scanned = scan_versions(docs, ledger_path)
    scanned = scanned.withColumn(
        "masked", redact(F.col("version.text"), F.col("findings"))
    )
    row = F.col("version").withField("text", F.col("masked"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("findings") > 0, F.length("masked")).otherwise(
            F.col("version.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return scanned.select(row.alias("row")).select("row.*")


def _with_doc_id(docs: DataFrame) -> DataFrame:
    key = F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id").alias("id"),
        F.xxhash64("text").alias("text"),
    )
    return docs.select(key.alias("doc_id"), "text", F.struct("*").alias("row"))
