"""Geocode free-form addresses to ranked lots.

Every lot is indexed by its full address and by its street name, and a query is matched in three ways:

* exact: as written, apart from a trailing borough, apartment or abbreviated street type;
* fuzzy: with accents and punctuation removed and abbreviations expanded, as an address with a fallback to the street.
  Either variant is matched in full, as a prefix or, failing both, within an edit distance of two;
* neighbour: if no lot has its house number, against the adjacent numbers on the same side of the street.

Each relaxation lowers the ``confidence``; ties are broken by distance to the map's centre.
Each match refers to a candidate list of lots, and only the top few of a list are ever joined to a query.
A lot appears in many lists, so they hold a numeric surrogate key; its BBL and address are joined back after ranking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.functions import addresses, prevent_pushdown
from millage.functions.text import MIN_QUERY_LENGTH, normalize_text
from millage.operators.asof import find_asof_neighbours
from millage.operators.joins import (
    broadcast_if_small,
    lookup_join,
    split_by_bitmap_filter,
    union_all,
)
from millage.operators.ordered import checkpoint_with_surrogate_key, top_k
from millage.operators.prefixes import prefix_join
from millage.operators.spelling import close_spellings
from millage.plans.search.addresses import (
    MATCHES_PER_QUERY,
    MIN_FUZZY_LENGTH,
    leading_matches,
    tidy_lots,
    normalize_queries,
)
from millage.sources.scratch import checkpoint, store
from millage.sources.tables import read_tables

# Confidence penalties in percentage points. Any match on the text as written outranks every fuzzy match.
SUFFIX_MISMATCH_PENALTY = 1
MISSING_HOUSE_NUMBER_PENALTY = 1
SPELLING_VARIANT_PENALTY = 3
PARTIAL_NAME_PENALTY = 5
PARTIAL_WORD_PENALTY = 10
PER_EDIT_PENALTY = 15
BOROUGH_MISMATCH_PENALTY = 20
NEARER_NEIGHBOUR_PENALTY = 30
FARTHER_NEIGHBOUR_PENALTY = 35
HOUSE_NUMBER_MISMATCH_PENALTY = 40

_SMALL_LIST_THRESHOLD = 8
_CANDIDATE_LIST_KEYS = ["list_name", "slip"]
_MATCH_KEYS = [*_CANDIDATE_LIST_KEYS, "borough"]
_QUERY_COLUMNS = ["query_id", "latitude", "longitude"]
_SITE_COLUMNS = ["lot_borough", "latitude", "longitude", "site"]

# A query is treated as an address or as a street, whichever has the match with the lowest value here.
_PRECEDENCE_SQL = f"""CASE
    WHEN NOT by_street THEN if(slip < {PER_EDIT_PENALTY}, 1, 3)
    ELSE if(slip = {SPELLING_VARIANT_PENALTY} AND house_number IS NOT NULL, 2, 4)
END"""


def geocode(
    queries: DataFrame, lots: DataFrame, boroughs: DataFrame, k: int = MATCHES_PER_QUERY
) -> DataFrame:
    """Return the top ``k`` lots for each query, with a ``match_type`` and a ``confidence`` from 0 to 1.

    A lot whose normalized address equals the normalized query ranks first. Lots with the same address and borough
    are ordered by ``distance_m``, nulls last, and then by key.
    """
    valid_queries = normalize_queries(queries).filter(
        f"length(query_text) >= {MIN_QUERY_LENGTH}"
    )
    sites = checkpoint_with_surrogate_key(
        _parse_lot_addresses(lots), "lot", "site"
    ).select("*", "lot.*")
    lot_aliases = _explode_lot_aliases(sites)
    exact_index = _build_exact_match_index(sites)
    variants = checkpoint(_build_query_variants(valid_queries, boroughs))
    variant_lists, list_aliases = _match_aliases(variants, lot_aliases)
    fuzzy_searches = checkpoint(_build_fuzzy_searches(variants, variant_lists))
    exact_searches = union_all(
        [
            _build_exact_query_variants(valid_queries, boroughs),
            _neighbours(fuzzy_searches, sites),
        ]
    )
    exact_searches = lookup_join(
        exact_searches,
        exact_index.select(*_CANDIDATE_LIST_KEYS).distinct(),
        "list_name",
        "inner",
    ).withColumn(
        "match_type", F.expr("coalesce(match_type, if(slip = 0, 'exact', 'street'))")
    )
    searches = checkpoint(
        union_all([exact_searches, fuzzy_searches]).select(
            *_QUERY_COLUMNS, *_MATCH_KEYS, "doubt", "match_type"
        )
    )

    # Defer expanding aliases to lots until here, so only the lists and boroughs still being searched are expanded.
    search_keys = checkpoint(searches.select(*_MATCH_KEYS).distinct())
    searched_aliases = lookup_join(
        split_by_bitmap_filter(list_aliases, search_keys, _CANDIDATE_LIST_KEYS)[0],
        search_keys,
        _CANDIDATE_LIST_KEYS,
        "inner",
    )
    exact_entries = lookup_join(
        split_by_bitmap_filter(exact_index, search_keys, _CANDIDATE_LIST_KEYS)[0],
        search_keys,
        _CANDIDATE_LIST_KEYS,
        "inner",
    )
    list_entries = union_all(
        [lookup_join(lot_aliases, searched_aliases, "name", "inner"), exact_entries]
    )
    matches = store(
        list_entries.filter("borough IS NULL OR borough = lot_borough").select(
            *_MATCH_KEYS, "latitude", "longitude", "site"
        )
    )
    candidates = (
        leading_matches(searches, matches, _MATCH_KEYS, k)
        .groupBy("query_id", "site")
        .agg(
            F.expr("min(struct(doubt + slip AS cost, match_type)) AS best"),
            F.expr("min(distance_m) AS distance_m"),
        )
    )
    ranked = top_k(
        candidates,
        ["query_id"],
        ["best.cost", F.asc_nulls_last("distance_m"), "site"],
        k,
        "match_rank",
    )
    return lookup_join(
        ranked, sites.select("site", "lot").distinct(), "site", "inner"
    ).selectExpr(
        "query_id",
        "match_rank",
        "lot.*",
        "distance_m",
        "best.match_type",
        "(100 - best.cost) / 100 AS confidence",
    )


def collect_candidates(queries: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per query with its ranked ``candidates`` keys (possibly empty) and the top match's details."""
    ranked = F.expr(
        "sort_array(collect_list(struct(match_rank, bbl, address, distance_m))) AS ranked"
    )
    with_matches = normalize_queries(queries).join(
        matches.groupBy("query_id").agg(ranked), "query_id", "left"
    )
    top_match_exprs = (
        f"get(ranked, 0).{name} AS {name}" for name in ("bbl", "address", "distance_m")
    )
    return with_matches.selectExpr(
        "query_id",
        "query_text",
        "coalesce(ranked.bbl, array()) AS candidates",
        *top_match_exprs,
    )


def address_free_text_geocode(
    spark: SparkSession, data_dir: str, k: int = MATCHES_PER_QUERY
) -> DataFrame:
    """Geocode address queries to lots, tolerating abbreviations, typos, apartments, boroughs or a missing number."""
    queries, lots, boroughs = read_tables(
        spark, data_dir, "address_queries", "lots", "boroughs"
    )
    return collect_candidates(queries, geocode(queries, lots, boroughs, k))


def _parse_lot_addresses(lots: DataFrame) -> DataFrame:
    """Return the lots that have an address, with the normalized address ``line`` used for fuzzy matching."""
    return (
        tidy_lots(
            lots.filter("address IS NOT NULL"), "borough", "latitude", "longitude"
        )
        .withColumn(
            "line", addresses.expand_abbreviations(addresses.clean_address("address"))
        )
        .withColumns(
            {
                "lot_borough": F.upper("borough"),
                "lot": F.struct("bbl", "address", "latitude", "longitude"),
            }
        )
        .select("line", "lot_borough", "lot")
    )


def _explode_lot_aliases(sites: DataFrame) -> DataFrame:
    """Return one row per lot and alias (``name``): its normalized address and its street name."""
    return sites.select(
        _explode_with_variant("line", addresses.extract_street_name("line")).alias(
            "name"
        ),
        *_SITE_COLUMNS,
    )


def _build_exact_match_index(sites: DataFrame) -> DataFrame:
    """Index each lot by its address as written, with and without the house number."""
    entries = sites.withColumn(
        "list_name",
        _explode_with_variant("address", addresses.strip_house_number("address")),
    )
    return entries.selectExpr(
        "list_name",
        f"if(list_name = address, 0, {MISSING_HOUSE_NUMBER_PENALTY}) AS slip",
        *_SITE_COLUMNS,
    )


def _build_exact_query_variants(typed: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Return each query as is and in every combination of borough removed, apartment removed and street type expanded."""
    borough_codes = boroughs.groupBy(
        normalize_text("borough_name").alias("ending")
    ).agg(F.expr("collect_set(upper(borough)) AS named"))
    suffix = F.expr("nullif(substring_index(query_text, ', ', -1), query_text)")
    without_borough = F.expr(
        "left(query_text, length(query_text) - if(borough IS NULL, 0, length(', ' || ending)))"
    )
    return (
        typed.withColumn("ending", suffix)
        .join(broadcast_if_small(borough_codes), "ending", "left")
        .withColumn(
            "borough",
            F.expr("explode(array_append(coalesce(named, array()), string(NULL)))"),
        )
        .withColumn("with_apartment", without_borough)
        .withColumn(
            "line",
            _explode_with_variant(
                "with_apartment", addresses.strip_apartment("with_apartment")
            ),
        )
        .withColumn(
            "list_name",
            _explode_with_variant("line", addresses.expand_street_type("line")),
        )
        .selectExpr(
            *_QUERY_COLUMNS,
            "list_name",
            "borough",
            f"if(list_name = query_text, 0, {SUFFIX_MISMATCH_PENALTY}) AS doubt",
        )
    )


def _neighbours(fuzzy_searches: DataFrame, sites: DataFrame) -> DataFrame:
    """Find the next lower and higher addresses for searches that matched a street but not a house number.

    A street is searched separately in each borough that has it, and only on the side with the number's parity.
    """
    side = F.expr("house_number % 2")
    street_side_keys = ["street", "lot_borough", "side"]
    parsed_sites = sites.withColumn(
        "parts", prevent_pushdown(addresses.parse_numbered_address("line"))
    ).filter("parts IS NOT NULL")
    unmatched = fuzzy_searches.filter(
        f"house_number IS NOT NULL AND slip NOT IN ({PARTIAL_NAME_PENALTY}, {PARTIAL_WORD_PENALTY})"
    )
    unmatched = unmatched.withColumnRenamed("list_name", "street").withColumn(
        "side", side
    )
    houses = parsed_sites.select("parts.*", "lot_borough", "address").withColumn(
        "side", side
    )
    houses = checkpoint(
        lookup_join(houses, unmatched.select("street").distinct(), "street", "semi")
    )
    unmatched = lookup_join(
        unmatched,
        houses.select(*street_side_keys).distinct(),
        ["street", "side"],
        "inner",
    )
    unmatched = unmatched.filter("borough IS NULL OR borough = lot_borough")

    with_neighbours = lookup_join(
        unmatched,
        find_asof_neighbours(unmatched, houses, street_side_keys, "house_number"),
        [*street_side_keys, "house_number"],
    )
    min_gap = (
        "least(house_number - below.house_number, above.house_number - house_number)"
    )
    penalty = f"if(abs(next.house_number - house_number) = {min_gap}, {NEARER_NEIGHBOUR_PENALTY}, {FARTHER_NEIGHBOUR_PENALTY})"
    return with_neighbours.withColumn(
        "next", F.expr("explode(array_compact(array(below, above)))")
    ).selectExpr(
        *_QUERY_COLUMNS,
        "next.address AS list_name",
        "lot_borough AS borough",
        f"doubt + slip - {HOUSE_NUMBER_MISMATCH_PENALTY} + {penalty} AS doubt",
        "'neighbour' AS match_type",
    )


def _explode_with_variant(text: str, variant: Column) -> Column:
    """Explode into one row for the text and, if it differs, one for its variant."""
    return F.explode(F.array_distinct(F.array(text, variant)))


def _resolve_borough_codes(localities: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Map each distinct ``locality`` to the borough codes (``named``) of its last matching comma-separated part.

    A part matches a borough by code, name or name prefix. Other parts, such as a neighbourhood, are ignored.
    """
    prefixes = f"transform(sequence({MIN_QUERY_LENGTH}, length(name)), size -> left(name, size))"
    borough_lookup = (
        boroughs.select(
            F.upper("borough").alias("code"),
            addresses.clean_address("borough_name").alias("name"),
        )
        .selectExpr("code", f"explode(array_append({prefixes}, code)) AS part")
        .groupBy("part")
        .agg(F.expr("collect_set(code) AS codes"))
    )
    # A state and a postal code may follow without a comma.
    parts = localities.distinct().selectExpr(
        "locality", "posexplode(split(locality, ',')) AS (place, part)"
    )
    parts = parts.withColumn(
        "part", F.regexp_replace(F.trim("part"), r"( [A-Z]{2})? [0-9-]+\z", "")
    )
    matched = parts.join(broadcast_if_small(borough_lookup), "part")
    return matched.groupBy("locality").agg(F.expr("max_by(codes, place) AS named"))


def _build_query_variants(typed: DataFrame, boroughs: DataFrame) -> DataFrame:
    """Return one row per query, variant (``form``) and ``borough`` (null for any), with its penalty (``doubt``)."""
    parsed = checkpoint(
        typed.withColumn(
            "plain", prevent_pushdown(addresses.clean_address("query_text"))
        )
        .withColumns(
            {
                "typed": addresses.extract_street_line("plain"),
                "locality": addresses.locality("plain"),
            }
        )
        .drop("query_text", "plain")
    )
    # A final token such as "W" may be an abbreviation or a name prefix, so try both.
    line = _explode_with_variant("typed", addresses.expand_abbreviations("typed"))
    return (
        lookup_join(
            parsed,
            _resolve_borough_codes(parsed.select("locality"), boroughs),
            "locality",
        )
        .withColumn("named", F.expr("coalesce(named, array())"))
        .withColumn("line", line)
        .withColumn("street", addresses.extract_street_name("line"))
        .withColumn("form", _explode_with_variant("line", F.col("street")))
        .withColumn(
            "house_number",
            F.when(
                F.expr("form <> line"),
                addresses.parse_numbered_address("line")["house_number"],
            ),
        )
        .withColumn("borough", F.expr("explode(array_append(named, string(NULL)))"))
        .selectExpr(
            *_QUERY_COLUMNS,
            "form",
            "house_number",
            "borough",
            "form = street AS by_street",
            f"if(form = line, 0, {HOUSE_NUMBER_MISMATCH_PENALTY}) + if(borough IS NULL AND size(named) > 0, {BOROUGH_MISMATCH_PENALTY}, 0)"
            " AS doubt",
        )
    )


def _match_aliases(
    variants: DataFrame, lot_aliases: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lists for each distinct ``form``, with their penalty (``slip``), and each list's aliases.

    The lots that a variant matches make up one list, keyed by that variant. Variants that are prefixes of the same
    aliases share a list, as do all misspellings of an alias with many lots, since there can be very many of them.
    """
    aliases = store(
        lot_aliases.groupBy("name").agg(
            F.expr(f"count(*) > {_SMALL_LIST_THRESHOLD} AS is_common")
        )
    )
    prefix_matches = store(
        prefix_join(variants, "form", aliases.select("name"), "name", MIN_QUERY_LENGTH)
    ).selectExpr(
        "*",
        "form AS list_name",
        f"""CASE
            WHEN name = form THEN {SPELLING_VARIANT_PENALTY}
            WHEN startswith(name, form || ' ') THEN {PARTIAL_NAME_PENALTY}
            ELSE {PARTIAL_WORD_PENALTY}
        END AS slip""",
    )
    # Of two prefixes of one alias, the shorter matches a superset of the longer, so equal counts mean equal lists.
    prefix_lists = checkpoint(
        prefix_matches.groupBy("form", "slip")
        .agg(F.expr("min(name) AS first_name"), F.expr("count(*) AS names"))
        .selectExpr(
            "form",
            "min(form) OVER (PARTITION BY slip, first_name, names) AS list_name",
            "slip",
        )
    )
    # Skip spelling correction when the query's other interpretation (address or street) already takes precedence.
    unmatched = (
        lookup_join(variants, prefix_lists, "form")
        .selectExpr(
            "form",
            "slip",
            "by_street",
            f"min({_PRECEDENCE_SQL}) OVER (PARTITION BY query_id) AS precedence",
        )
        .filter(
            f"slip IS NULL AND length(form) >= {MIN_FUZZY_LENGTH} AND precedence <> if(by_street, 1, 2)"
        )
        .select("form")
        .distinct()
    )
    # Edit distance is measured against full aliases, so first complete a partial street type such as "AVEN".
    misspelled = checkpoint(
        unmatched.withColumn("typed", addresses.complete_street_type("form"))
    )
    close_matches = close_spellings(
        misspelled.select("typed"), aliases.select("name")
    ).withColumnRenamed("known", "name")
    suggestions = misspelled.join(close_matches, "typed")
    corrected = store(
        lookup_join(suggestions, aliases, "name").drop("typed")
    ).selectExpr(
        "form",
        "name",
        "if(is_common, name, form) AS list_name",
        f"edits * {PER_EDIT_PENALTY} AS slip",
    )
    return (
        prefix_lists.unionByName(corrected.drop("name").distinct()),
        prefix_matches.drop("form").unionByName(corrected.drop("form").distinct()),
    )


def _build_fuzzy_searches(variants: DataFrame, variant_lists: DataFrame) -> DataFrame:
    """Return one row per query variant and matching list, falling back to the street only if no address matches.

    However, an unknown number on a correctly spelled street is not treated as a typo: 80 is nearer to 92 than to 800.
    """
    match_type = f"""CASE
        WHEN by_street THEN 'street'
        WHEN slip = {SPELLING_VARIANT_PENALTY} THEN 'exact'
        WHEN slip < {PER_EDIT_PENALTY} THEN 'partial'
        ELSE 'corrected'
    END"""
    return (
        lookup_join(variants, variant_lists, "form", "inner")
        .selectExpr(
            "*",
            f"min_by(by_street, {_PRECEDENCE_SQL}) OVER (PARTITION BY query_id) AS needs_street",
        )
        .filter("by_street = needs_street")
        .selectExpr(
            *_QUERY_COLUMNS,
            *_MATCH_KEYS,
            "doubt",
            "house_number",
            f"{match_type} AS match_type",
        )
    )
