"""Full-text search over lot addresses, tolerating missing or reordered tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.functions import prevent_pushdown
from millage.functions.addresses import tokenize_address, expand_address_tokens
from millage.functions.text import MIN_QUERY_LENGTH
from millage.operators.word_search import find_best_completions, find_best_matches
from millage.plans.search.addresses import (
    MATCHES_PER_QUERY,
    tidy_lots,
    normalize_queries,
)
from millage.sources.tables import read_tables


def match_words(
    queries: DataFrame, lots: DataFrame, k: int = MATCHES_PER_QUERY
) -> DataFrame:
    """Return the top ``k`` lots that share a token with each query, ranked by BM25 ``score`` and then by key."""
    searches = _prepare_queries(queries).withColumn(
        "words", prevent_pushdown(tokenize_address("query_text"))
    )
    addresses = _prepare_address_documents(lots).withColumn(
        "words", prevent_pushdown(tokenize_address("address"))
    )
    return find_best_matches(searches, addresses, k).select(
        "query_id", "match_rank", "doc.*", "score"
    )


def autocomplete_words(
    queries: DataFrame, lots: DataFrame, k: int = MATCHES_PER_QUERY
) -> DataFrame:
    """Rank lots like ``match_words``, but for partially typed queries.

    The last token is also scored as a prefix, so an exact token match ranks above a prefix-only match. Abbreviated
    street types and compass directions, with or without a period, are expanded in both queries and addresses.
    """
    searches = _prepare_queries(queries).withColumn(
        "words", prevent_pushdown(expand_address_tokens("query_text"))
    )
    searches = searches.withColumn(
        "stem", F.try_element_at(tokenize_address("query_text"), F.lit(-1))
    )
    addresses = _prepare_address_documents(lots).withColumn(
        "words", prevent_pushdown(expand_address_tokens("address"))
    )
    return find_best_completions(searches, addresses, k).select(
        "query_id", "match_rank", "doc.*", "score"
    )


def address_word_search(
    spark: SparkSession, data_dir: str, k: int = MATCHES_PER_QUERY
) -> DataFrame:
    """Find lots for address queries with missing or reordered tokens. Rare tokens carry the most weight."""
    return match_words(*read_tables(spark, data_dir, "address_queries", "lots"), k)


def address_word_completion(
    spark: SparkSession, data_dir: str, k: int = MATCHES_PER_QUERY
) -> DataFrame:
    """Find lots for partial address queries, allowing any token order, abbreviations and an incomplete last token."""
    return autocomplete_words(
        *read_tables(spark, data_dir, "address_queries", "lots"), k
    )


def _prepare_queries(queries: DataFrame) -> DataFrame:
    return normalize_queries(queries).filter(
        f"length(query_text) >= {MIN_QUERY_LENGTH}"
    )


def _prepare_address_documents(lots: DataFrame) -> DataFrame:
    return tidy_lots(lots).select(F.struct("bbl", "address").alias("doc"), "address")
