"""Match address queries to lots.

Both sides are normalized, so case and extra whitespace are ignored. Accents and punctuation are
significant, and there are no wildcards. A lot matches when the query is a prefix of its address.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.config import DEFAULT_RUN, RunConfig
from millage.functions import prevent_pushdown
from millage.functions.keys import normalize_key
from millage.functions.text import MIN_QUERY_LENGTH, normalize_text
from millage.operators.joins import lookup_join, union_all
from millage.operators.nearest import find_nearest_sites
from millage.operators.ordered import top_k
from millage.operators.prefixes import prefix_join
from millage.operators.spelling import close_spellings
from millage.plans.billing.bills import read_bills
from millage.plans.billing.lookups import with_bill
from millage.plans.billing.parcels import deduplicate_lots
from millage.sources.scratch import checkpoint
from millage.sources.tables import read_tables

MATCHES_PER_QUERY = 5

# Shorter queries are within edit distance 2 of too many addresses to give useful suggestions.
MIN_FUZZY_LENGTH = 8


def normalize_queries(queries: DataFrame) -> DataFrame:
    """Return each query's normalized ``query_text`` and its focus point, which is null if either coordinate is."""
    return queries.select(
        "query_id",
        prevent_pushdown(normalize_text("text")).alias("query_text"),
        F.expr("if(focus_lon IS NULL, NULL, focus_lat) AS latitude"),
        F.expr("if(focus_lat IS NULL, NULL, focus_lon) AS longitude"),
    )


def tidy_lots(lots: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate lots and return ``bbl``, the normalized ``address`` and the requested columns."""
    return deduplicate_lots(lots, "address", *columns).withColumn(
        "address", prevent_pushdown(normalize_text("address"))
    )


def leading_matches(
    queries: DataFrame, matches: DataFrame, join_keys: Sequence[str], k: int
) -> DataFrame:
    """Return at most ``2 * k`` candidate matches per query, guaranteed to include its top ``k``.

    Matches rank by ``distance_m`` from the query's focus point, nulls last, and then by ``site``.
    A short query can match a third of the city, so queries are never joined to all their matches:
    the nearest come from a tree search, and the rest are the first matches by ``site`` for each term.
    """
    nearest = lookup_join(
        queries,
        find_nearest_sites(queries, matches, k, join_keys),
        [*join_keys, "latitude", "longitude"],
        "inner",
    )
    flagged_matches = matches.selectExpr(
        *join_keys, "site", "latitude IS NOT NULL AND longitude IS NOT NULL AS placed"
    )
    fallback_matches = top_k(
        flagged_matches, [*join_keys, "placed"], ["site"], k, "rank"
    ).drop("rank")
    return union_all(
        [
            nearest.selectExpr(*queries.columns, "inline(nearest)"),
            lookup_join(queries, fallback_matches, join_keys, "inner")
            .filter("latitude IS NULL OR NOT placed")
            .drop("placed"),
        ]
    )


def match_addresses(
    queries: DataFrame, lots: DataFrame, k: int = MATCHES_PER_QUERY
) -> DataFrame:
    """Return the top ``k`` matching lots per query, ranked by distance from its focus point and then by key."""
    valid_queries = checkpoint(
        normalize_queries(queries).filter(f"length(query_text) >= {MIN_QUERY_LENGTH}")
    )
    addresses = tidy_lots(lots, "latitude", "longitude")
    matches = checkpoint(
        prefix_join(
            valid_queries, "query_text", addresses, "address", MIN_QUERY_LENGTH
        ).selectExpr(
            "query_text", "latitude", "longitude", "struct(bbl, address) AS site"
        )
    )
    candidates = leading_matches(valid_queries, matches, ["query_text"], k)
    top_matches = top_k(
        candidates,
        ["query_id"],
        [F.asc_nulls_last("distance_m"), "site"],
        k,
        "match_rank",
    )
    return top_matches.selectExpr("query_id", "match_rank", "site.*", "distance_m")


def count_matches(queries: DataFrame, lots: DataFrame) -> DataFrame:
    """Count the matching lots for each query and classify the result in ``status``."""
    normalized_queries = normalize_queries(queries).select("query_id", "query_text")
    address_counts = tidy_lots(lots).groupBy("address").agg(F.expr("count(*) AS lots"))
    match_counts = (
        prefix_join(
            normalized_queries,
            "query_text",
            address_counts,
            "address",
            MIN_QUERY_LENGTH,
        )
        .groupBy("query_text")
        .agg(F.expr("sum(lots) AS lots"))
    )
    return lookup_join(normalized_queries, match_counts, "query_text").selectExpr(
        "query_id",
        "query_text",
        f"if(length(query_text) >= {MIN_QUERY_LENGTH}, coalesce(lots, 0), NULL) AS candidates",
        """CASE
            WHEN candidates IS NULL THEN 'too_short'
            WHEN candidates = 0 THEN 'none'
            WHEN candidates = 1 THEN 'unique'
            ELSE 'ambiguous'
        END AS status""",
    )


def suggest_corrections(queries: DataFrame, lots: DataFrame) -> DataFrame:
    """For each long unmatched query, suggest the lot with the closest full address within edit distance 2."""
    unmatched = checkpoint(
        count_matches(queries, lots)
        .filter(f"status = 'none' AND length(query_text) >= {MIN_FUZZY_LENGTH}")
        .selectExpr("query_id", "query_text AS typed")
    )
    addresses = lots.groupBy(normalize_text("address").alias("known")).agg(
        F.min(normalize_key("bbl")).alias("bbl")
    )
    suggestions = (
        lookup_join(
            close_spellings(unmatched.select("typed"), addresses.select("known")),
            addresses,
            "known",
        )
        .groupBy("typed")
        .agg(F.expr("min(struct(edits, bbl, known AS address)) AS best"))
    )
    return lookup_join(unmatched, suggestions, "typed").selectExpr(
        "query_id", "best.bbl", "best.address", "best.edits"
    )


def address_match(
    spark: SparkSession, data_dir: str, k: int = MATCHES_PER_QUERY
) -> DataFrame:
    """Return the lots the search box suggests for each address query, nearest to the map centre first."""
    return match_addresses(*read_tables(spark, data_dir, "address_queries", "lots"), k)


def address_to_bill(
    spark: SparkSession,
    data_dir: str,
    config: RunConfig = DEFAULT_RUN,
    k: int = MATCHES_PER_QUERY,
) -> DataFrame:
    """Return the top matching lots for each address query, joined to their bills."""
    bills = read_bills(spark, data_dir, config)
    return with_bill(
        address_match(spark, data_dir, k), bills, "TaxBill", "EffectiveTaxRate"
    ).drop("found")


def address_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each address query as too short, unmatched, unique or ambiguous."""
    return count_matches(*read_tables(spark, data_dir, "address_queries", "lots"))


def address_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a lot for each misspelled address that prefix search cannot match."""
    return suggest_corrections(*read_tables(spark, data_dir, "address_queries", "lots"))
