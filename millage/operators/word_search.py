"""Exact top-k BM25 search over short texts, without scanning the long posting lists of common terms.

The inverted index has a posting list for each term set shared by some query and some document. Each list is
sorted by the partial score of those terms, and only its top entries are joined to a query. This is lossless:
a document that shares exactly those terms but misses the cutoff is outranked by all the top entries, and one
that shares more terms appears in the posting list of a superset.

Term sets are extended one term at a time, rarest first. Extension stops when a posting list is short enough to
read in full, or when the score upper bound from the query's remaining terms is below the scores already
found (Turtle and Flood, "Query evaluation: strategies and optimizations", 1995).

A document appears in many posting lists, so the lists are never materialized. Each task derives postings from
its partition of the index, and a posting is shuffled as a surrogate key and a score, without the document's ID
or terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millage.operators.joins import (
    broadcast_if_small,
    lookup_join,
    split_by_bitmap_filter,
    union_all,
)
from millage.operators.ordered import checkpoint_with_surrogate_key, top_k
from millage.operators.prefixes import prefix_join
from millage.sources.scratch import checkpoint, store

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75
# Scores that are equal to this many decimal places are tied.
SCORE_PLACES = 6
# Posting lists with at most this many documents are read in full.
SHORT_POSTING_LIST_SIZE = 32

_ROUNDING_TOLERANCE = 4 * 10**-SCORE_PLACES


def find_best_matches(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    short_list: int = SHORT_POSTING_LIST_SIZE,
) -> DataFrame:
    """Return the top ``k`` documents for each ``query_id``, among those that share a term with the query.

    Both inputs have a ``words`` array. ``doc`` is the unique document ID and the tiebreaker; documents without
    words are ignored. The result has ``match_rank``, ``doc`` and ``score``. Queries with the same terms are
    evaluated once, and ``short_list`` never affects the result.
    """
    keyed_docs = _number_documents(documents)
    docs_with_length = keyed_docs.selectExpr("number", "words", "size(words) AS length")
    return _rank_documents(queries, docs_with_length, keyed_docs, k, short_list)


def find_best_completions(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    short_list: int = SHORT_POSTING_LIST_SIZE,
) -> DataFrame:
    """Like ``find_best_matches``, for queries that also have a ``stem``: a word prefix to autocomplete.

    The prefix is an extra query term whose frequency in a document is the number of words that start with it. There is
    no limit on its number of completions. A null or empty prefix is ignored. Words must not contain whitespace.
    """
    keyed_docs = _number_documents(documents)
    occurrences = keyed_docs.select("number", F.explode("words").alias("word"))
    vocabulary = occurrences.select("word").distinct()
    completions = checkpoint(prefix_join(queries, "stem", vocabulary, "word"))
    # A prefix matches a range of the sorted vocabulary, so prefixes with the same bounds can share a posting list.
    bounds = completions.groupBy("stem").agg(
        F.expr("min(word) AS low"), F.expr("max(word) AS high")
    )
    ranges = broadcast_if_small(
        bounds.selectExpr(
            "stem", r"min(stem) OVER (PARTITION BY low, high) || '\t' AS range"
        )
    )
    word_ranges = (
        lookup_join(completions, ranges, "stem", "inner")
        .groupBy("word")
        .agg(F.expr("collect_set(range) AS ranges"))
    )
    expanded_docs = store(
        lookup_join(occurrences, broadcast_if_small(word_ranges), "word")
        .groupBy("number")
        .agg(
            F.expr("collect_list(word) || flatten(collect_list(ranges)) AS words"),
            F.expr("count(*) AS length"),
        )
    )
    expanded_queries = lookup_join(queries, ranges, "stem").withColumn(
        "words", F.expr("coalesce(words, array()) || array(range)")
    )
    return _rank_documents(
        expanded_queries.withColumn("words", F.array_compact("words")),
        expanded_docs,
        keyed_docs,
        k,
        short_list,
    )


def _number_documents(documents: DataFrame) -> DataFrame:
    """Drop empty documents and add a surrogate key, ``number``, that sorts in the same order as ``doc``."""
    return checkpoint_with_surrogate_key(
        documents.filter("size(words) > 0").select("doc", "words"), "doc", "number"
    )


def _rank_documents(
    queries: DataFrame, documents: DataFrame, names: DataFrame, k: int, short_list: int
) -> DataFrame:
    """Rank documents as in ``find_best_matches``, given surrogate keys and a ``length`` that may not be the word count.

    ``names`` maps each ``number`` back to its ``doc``.
    """
    terms_sql = "array_sort(array_distinct(words))"
    queries = store(
        queries.selectExpr(
            "query_id",
            f"{terms_sql} AS words",
            f"unhex(sha1(to_json({terms_sql}))) AS digest",
        )
    )
    distinct_queries = store(
        queries.select("digest", "words")
        .distinct()
        .withColumn("search", F.monotonically_increasing_id())
    )
    query_terms = distinct_queries.select("search", F.explode("words").alias("word"))
    indexed, vocabulary = _build_index(documents, query_terms)
    searches = store(_order_query_terms(query_terms, vocabulary))

    scored = _score_candidates(
        find_candidates(searches, indexed, k, max(k, short_list)), searches, indexed
    )
    top_matches = top_k(
        scored,
        ["search"],
        [F.round("score", SCORE_PLACES).desc(), "number"],
        k,
        "match_rank",
    )
    top_matches = lookup_join(
        top_matches, names.select("number", "doc").distinct(), "number", "inner"
    )
    queries = lookup_join(queries, distinct_queries.drop("words"), "digest", "inner")
    return lookup_join(queries, top_matches, "search", "inner").select(
        "query_id", "match_rank", "doc", "score"
    )


def find_candidates(
    searches: DataFrame, indexed: DataFrame, k: int, short_list: int
) -> DataFrame:
    """Return candidate (``search``, ``number``) pairs, a few per posting list, that include each search's top ``k``.

    ``partial`` is the score from the posting list's terms. ``is_open`` marks rows where the search's other terms may
    raise that score and no superset's posting list was read to check.
    """
    postings = _extend_postings(
        indexed.selectExpr(
            "number", "terms", "'' AS shared", "0 AS taken", "0D AS partial"
        )
    )
    probes = _extend_probes(
        searches.selectExpr(
            "search", "steps", "'' AS shared", "0 AS taken", "0D AS to_beat"
        )
    )
    candidate_dfs = []
    while True:
        summaries = checkpoint(_summarize_posting_lists(postings, k, short_list))
        probes = checkpoint(
            lookup_join(probes, summaries.drop("head"), "shared", "inner")
            .withColumn(
                "to_beat",
                F.expr("max(greatest(to_beat, kth_best)) OVER (PARTITION BY search)"),
            )
            .filter(f"best + headroom >= to_beat - {_ROUNDING_TOLERANCE}D")
        )
        candidate_dfs.append(
            lookup_join(probes, summaries.select("shared", "head"), "shared", "inner")
            .selectExpr(
                "search",
                "to_beat",
                "if(is_long, 0D, headroom) AS unread",
                "inline(head)",
            )
            .filter(f"partial + unread >= to_beat - {_ROUNDING_TOLERANCE}D")
            .selectExpr("search", "number", "partial", "unread > 0 AS is_open")
        )
        probes = probes.filter("is_long AND headroom > 0")
        if probes.isEmpty():
            return union_all(candidate_dfs)
        postings = _extend_postings(_prefilter_postings(postings, probes))
        probes = _extend_probes(lookup_join(probes, searches, "search", "inner"))
        postings = _prefilter_postings(postings, probes)


def _score_candidates(
    candidates: DataFrame, searches: DataFrame, indexed: DataFrame
) -> DataFrame:
    """Score and deduplicate each search's candidates. ``score`` may be an underestimate, but is exact for the top ``k``."""
    score_sql = "aggregate(terms, 0D, (total, term) -> total + if(array_contains(words, term.word), term.impact, 0))"
    open_candidates = lookup_join(
        candidates.filter("is_open"),
        searches.selectExpr("search", "steps.word AS words"),
        "search",
        "inner",
    )
    rescored = lookup_join(open_candidates, indexed, "number", "inner").selectExpr(
        "search", "number", f"{score_sql} AS partial"
    )
    scores = rescored.union(candidates.filter("NOT is_open").select(*rescored.columns))
    return (
        scores.repartition("search")
        .groupBy("search", "number")
        .agg(F.expr("max(partial) AS score"))
    )


def _build_index(
    documents: DataFrame, query_terms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each document's queried ``terms``, rarest first, and a vocabulary with each term's IDF and maximum weight."""
    doc_count, mean_length = documents.selectExpr(
        "count(*)", "coalesce(avg(length), 1)"
    ).first()
    length_norm_sql = f"{K1}D * ({1 - B}D + {B}D * length / {mean_length}D)"
    occurrences = (
        documents.selectExpr("*", "explode(array_distinct(words)) AS word")
        .selectExpr("*", "size(words) - size(array_remove(words, word)) AS repeats")
        .selectExpr(
            "number",
            "word",
            f"{K1 + 1}D * repeats / (repeats + {length_norm_sql}) AS weight",
        )
    )
    vocabulary = broadcast_if_small(
        occurrences.groupBy("word")
        .agg(F.expr("count(*) AS holders"), F.expr("max(weight) AS top_weight"))
        .join(query_terms.select("word").distinct(), "word", "semi")
        .selectExpr(
            "*", f"ln(1 + ({doc_count}L - holders + 0.5D) / (holders + 0.5D)) AS rarity"
        )
    )
    terms_sql = "sort_array(collect_list(struct(holders, word, rarity * weight AS impact))) AS terms"
    indexed = (
        lookup_join(occurrences, vocabulary, "word", "inner")
        .groupBy("number")
        .agg(F.expr(terms_sql))
    )
    return (
        store(
            indexed.withColumn(
                "terms", F.transform("terms", lambda term: term.dropFields("holders"))
            )
        ),
        vocabulary,
    )


def _order_query_terms(query_terms: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Collect each search's known terms into ``steps``, rarest first. ``headroom`` bounds the score of later terms."""
    later_terms_window = "ORDER BY holders DESC, word DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        lookup_join(query_terms, vocabulary, "word", "inner")
        .selectExpr(
            "*",
            f"coalesce(sum(rarity * top_weight) OVER (PARTITION BY search {later_terms_window}), 0) AS headroom",
        )
        .groupBy("search")
        .agg(
            F.expr("sort_array(collect_list(struct(holders, word, headroom))) AS steps")
        )
    )


def _extend_probes(probes: DataFrame) -> DataFrame:
    """Extend each search's term sets by one of its remaining terms."""
    return checkpoint(
        probes.selectExpr(
            "*", "posexplode(slice(steps, taken + 1, size(steps))) AS (skipped, step)"
        )
        .withColumns(
            {
                "shared": F.expr("shared || ' ' || step.word"),
                "taken": F.expr("taken + skipped + 1"),
            }
        )
        .select("search", "shared", "taken", "to_beat", "step.headroom")
    )


def _extend_postings(postings: DataFrame) -> DataFrame:
    """Extend each document's term sets by one of its remaining terms."""
    exploded = postings.selectExpr("*", "posexplode(terms) AS (position, term)").filter(
        "position >= taken"
    )
    return exploded.selectExpr(
        "number",
        "terms",
        "shared || ' ' || term.word AS shared",
        "position + 1 AS taken",
        "partial + term.impact AS partial",
    )


def _prefilter_postings(postings: DataFrame, probes: DataFrame) -> DataFrame:
    """Filter postings to the probed term sets without a shuffle. The few false positives match no probe later."""
    return split_by_bitmap_filter(postings, probes, ["shared"])[0]


def _summarize_posting_lists(postings: DataFrame, k: int, short_list: int) -> DataFrame:
    """Return each posting list's top entries (``head``) and its ``best`` and ``kth_best`` partial scores.

    For a short list, ``head`` is the whole list. Among documents with the same partial score and the same remaining
    terms (compared by 64-bit hash), only the first ``k`` can appear in any query's result.
    """
    entries = postings.selectExpr(
        "shared",
        "partial",
        "number",
        "xxhash64(slice(terms, taken + 1, size(terms))) rest",
    )
    entries = top_k(
        entries, ["shared", "partial", "rest"], ["number"], k, "place"
    ).drop("place")
    top_entries = top_k(
        entries,
        ["shared"],
        [F.round("partial", SCORE_PLACES).desc(), "number"],
        short_list + 1,
        "place",
    )
    return (
        top_entries.groupBy("shared")
        .agg(
            F.expr(f"count(*) > {short_list:d} AS is_long"),
            F.expr("max(partial) AS best"),
            F.expr(f"max(if(place = {k:d}, partial, NULL)) AS kth_best"),
            F.expr("collect_list(struct(place, number, partial)) AS head"),
        )
        .withColumn(
            "head",
            F.expr(f"filter(head, entry -> entry.place <= {k:d} OR NOT is_long)"),
        )
    )
