"""Detect the license of each file in a set of source trees, from its header or the nearest license file up the tree.

Texts are matched to license templates by cosine similarity of sparse TF-IDF vectors. Inverse document
frequencies are computed over the templates, since the goal is to tell them apart: a term that appears in
every template carries no signal, nor does one that appears in none, such as the copyright holder's name.
A file's result is therefore independent of the rest of the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.llm.expressions import let
from millage.llm.license_texts import (
    CLOSING_PHRASES,
    RIGHTS_RESERVED,
    ABBREVIATION_EXPANSIONS,
    TEMPLATES,
    Template,
)
from millage.operators.joins import broadcast_if_small, lookup_join
from millage.sources.scratch import checkpoint

MIN_SIMILARITY = 0.7
UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE = r"(?i)(?<![a-z])((un)?licen[cs]es?|copying)(?![a-z])"
_CODE_FILE = r"\.(?!(txt|md|rst|html?|lib|[al]?gpl|bsd|mit|mpl)$)[a-z]{1,5}$"
_SECTION_END = "|".join(
    r"[\W_]{1,40}+".join(map(re.escape, phrase.split())) for phrase in CLOSING_PHRASES
)
_TAG = r"SPDX-License-Identifier:[ \t]*+([\w(][\w.+()-]*+(?: (?:AND|OR|WITH) [\w.+()-]++)*+)"
_DECLARATION = r"(?i)\blicen[cs]ed under\b|\b((released|distributed|available) under|terms of)\b[^.]{0,80}licen[cs]e"
_LICENSE_FILE_REFERENCE = r"\b(LICEN[CS]E|COPYING)\b(?![ -][A-Z0-9])"
_LICENSE_KEYWORDS = r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut|warrant"
_COMMENT_BLOCK = r"(?md)(?:^[ \t]*+(?:#|//|/?\*|--|;|%).*+\n?)++"
# Any line without a letter or digit ends a paragraph, including lines with only comment or docstring delimiters.
_PARAGRAPH = r"(?md)(?:^[^\p{L}\d\n]*+[\p{L}\d].*+\n?)++"
_TERM = r"\p{L}++|\d++(?:\.\d++)?"
# A line is treated as license text if at least this fraction of its words appear in the templates.
_MIN_KNOWN_RATIO = 0.75
_RUN_SEPARATOR = "\x00"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Assign a ``license`` from ``templates`` to each row of ``doc_id``, ``repo``, ``path`` and ``text``.

    The result also includes the ``similarity`` to that template, the ``license_path`` of the declaring file,
    ``all_licenses`` found in that file, and the ``basis``: ``license_file``, ``header``, ``inherited`` or ``none``.

    License files are identified by name and matched section by section. The first section is the primary license;
    later ones cover bundled components. If the first matches no template, the file is ``NOASSERTION`` but still
    overrides licenses in parent directories. In other files, a header is any passage that mentions licensing,
    anywhere in the text: a line, a comment block, a paragraph, or consecutive such paragraphs or license-like lines.
    An SPDX tag that names no template also yields ``NOASSERTION``, as does an unmatched declaration such as
    "licensed under", unless the file references a license file.

    Multiple headers, or multiple license files in one directory, are ranked in this order: SPDX tag, recognized
    license, unrecognized license, bare "all rights reserved". Ties go to the highest dot product with the matched
    template, then to the name that sorts last.

    Null or empty text has no header. Rows with a null path neither inherit nor propagate a license, and null repos
    are treated as one repo. Every row is returned, and rows with the same ID, repo and path share a result.
    Empty input produces empty output.
    """
    keys = ["doc_id", "repo", "path"]
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    filename = F.substring_index("path", "/", -1)
    classified_files = files.select(
        *keys,
        F.coalesce("text", F.lit("")).alias("text"),
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "directory"
        ),
        F.coalesce(
            filename.rlike(_LICENSE_FILE) & ~filename.rlike(_CODE_FILE), F.lit(False)
        ).alias("is_license_file"),
    )
    passages = checkpoint(_extract_passages(classified_files, templates))
    distinct_passages = passages.select("passage_id", "passage").dropDuplicates(
        ["passage_id"]
    )
    matched = lookup_join(
        passages.drop("passage"),
        match_templates(distinct_passages, templates, min_similarity),
        "passage_id",
    )
    best_evidence = F.expr(
        "max_by(evidence, struct(is_license_file AND part = 0, evidence))"
    )
    all_licenses = F.array_sort(
        F.collect_set(F.when(F.col("named") != RIGHTS_RESERVED, F.col("named")))
    )
    file_licenses = checkpoint(
        _rank_evidence(matched, templates)
        .groupBy(*keys, "directory", "is_license_file")
        .agg(best_evidence.withField("all_licenses", all_licenses).alias("own"))
    )

    license_file_evidence = file_licenses.filter("is_license_file").selectExpr(
        "repo", "directory", "own AS evidence"
    )
    inherited = _resolve_directory_licenses(
        classified_files.select("repo", "directory"), license_file_evidence
    )
    joined = lookup_join(
        lookup_join(
            classified_files.drop("text"), file_licenses.select(*keys, "own"), keys
        ),
        inherited,
        ["repo", "directory"],
    )
    basis = F.when(F.col("is_license_file"), "license_file").when(
        F.isnotnull("own"), "header"
    )
    effective_license = F.coalesce("own", "inherited")
    return joined.select(
        *keys,
        *(
            effective_license[field].alias(field)
            for field in ("license", "similarity", "license_path", "all_licenses")
        ),
        basis.when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
        .alias("basis"),
    )


def match_templates(
    passages: DataFrame, templates: Sequence[Template], min_similarity: float
) -> DataFrame:
    """Return the closest template's ``license`` for each ``passage_id`` whose ``passage`` meets ``min_similarity``.

    ``similarity`` is the cosine similarity and ``shared_weight`` is the dot product. A term's weight is
    ``idf * (1 + ln(count))``, with IDF computed per template kind. Licenses share a lot of boilerplate, so a
    template that includes its own name and version only matches passages that also contain those terms.
    """
    postings = broadcast_if_small(
        _build_template_postings(passages.sparkSession, templates)
    )
    # Each term contributes its squared weight to the passage's squared TF norm, an IDF correction to that norm for
    # each template kind containing the term, and a partial dot product for each template containing it.
    sums = (
        lookup_join(
            _compute_term_weights(passages, "passage_id", F.col("passage")),
            postings,
            "term",
        )
        .selectExpr(
            "passage_id",
            "weight",
            "inline(array_append(coalesce(postings, array()), NULL))",
        )
        .groupBy("passage_id", "kind", "template")
        .agg(
            F.expr(
                "sum(if(template IS NULL, weight * weight, weight) * coalesce(factor, 1)) AS total"
            ),
            F.expr("max(template_norm) AS template_norm"),
            F.expr("count_if(in_name) = max(name_terms) AS is_named"),
        )
    )
    squared_tf_norm = "sum(if(kind IS NULL, total, 0)) OVER (PARTITION BY passage_id)"
    idf_correction = (
        "sum(if(template IS NULL, total, 0)) OVER (PARTITION BY passage_id, kind)"
    )
    # Round so that floating-point summation order cannot affect tie-breaking.
    match_fields = "round(total / norm / template_norm, 9) AS similarity, license, round(total, 6) AS shared_weight"
    best_matches = (
        sums.withColumn("norm", F.expr(f"sqrt({squared_tf_norm} + {idf_correction})"))
        .filter("is_named")
        .withColumn(
            "license",
            F.lit([template.license for template in templates])[F.col("template")],
        )
        .groupBy("passage_id")
        .agg(F.expr(f"max(struct({match_fields})) AS best"))
    )
    return best_matches.select("passage_id", "best.*").filter(
        F.col("similarity") >= min_similarity
    )


def _extract_passages(files: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Extract each file's candidate passages, with their SPDX ``tag`` and a ``declares`` flag for license declarations.

    License files are split into sections, indexed from 0 in ``part``.
    """
    text, passage = F.col("text"), F.col("passage")
    delimited_text = F.regexp_replace(
        F.replace(text, F.lit(_RUN_SEPARATOR)), _SECTION_END, f"$0{_RUN_SEPARATOR}"
    )
    candidates = F.when(
        F.col("is_license_file"), F.split(delimited_text, _RUN_SEPARATOR)
    )
    candidates = candidates.when(
        text.rlike(_LICENSE_KEYWORDS), _headers(text, templates)
    )
    return (
        files.withColumn("candidates", F.explode(F.array_compact(F.array(candidates))))
        .withColumn(
            "refers_on", F.explode(F.array(text.rlike(_LICENSE_FILE_REFERENCE)))
        )
        .select("*", F.posexplode("candidates").alias("part", "passage"))
        .withColumns(
            {
                "passage_id": F.unhex(F.md5(passage)),
                "tag": F.regexp_replace(
                    F.regexp_extract(passage, _TAG, 1), r"(-only|-or-later|\+)$", ""
                ),
                "declares": passage.rlike(_DECLARATION) & ~F.col("refers_on"),
            }
        )
        .drop("text", "candidates", "refers_on")
    )


def _rank_evidence(matched: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Filter to passages with license information, adding the ``named`` license and a sortable ``evidence`` struct."""
    known_tag = F.when(
        F.col("tag").isin(sorted({template.license for template in templates})),
        F.col("tag"),
    )
    evidence = f"""struct(
        CASE WHEN tag <> '' THEN 3 WHEN named IS NULL THEN 1 WHEN named = '{RIGHTS_RESERVED}' THEN 0 ELSE 2 END AS rank,
        if(named = license, shared_weight, 0D) AS shared_weight,
        coalesce(named, '{UNRECOGNIZED}') AS license,
        path AS license_path,
        if(named = license, similarity, NULL) AS similarity
    )"""
    return (
        matched.withColumn(
            "named", F.when(F.col("tag") != "", known_tag).otherwise(F.col("license"))
        )
        .filter("is_license_file OR tag <> '' OR declares OR named IS NOT NULL")
        .withColumn("evidence", F.expr(evidence))
    )


def _headers(text: Column, templates: Sequence[Template]) -> Column:
    """Return the distinct passages that may be license notices. Passages of the same type never overlap."""
    vocabulary = sorted(
        {
            word
            for template in templates
            for word in re.findall(r"[^\W\d_]+", template.text.lower())
        }
    )

    def has_keyword(passage: Column) -> Column:
        return passage.rlike(_LICENSE_KEYWORDS)

    def is_license_like(line: Column) -> Column:
        def meets_known_ratio(words: Column) -> Column:
            return F.size(
                F.filter(words, lambda word: word.isin(vocabulary))
            ) >= _MIN_KNOWN_RATIO * F.size(words)

        return has_keyword(line) | let(
            F.regexp_extract_all(F.lower(line), F.lit(r"\p{L}++"), 0), meets_known_ratio
        )

    lines = F.split(text, "\n")
    comments, paragraphs = (
        F.regexp_extract_all(text, F.lit(pattern), 0)
        for pattern in (_COMMENT_BLOCK, _PARAGRAPH)
    )
    # Merging consecutive lines catches notices that are not separated from surrounding code or prose by a blank line.
    passages = F.concat(
        lines,
        comments,
        paragraphs,
        _merge_consecutive_parts(paragraphs, has_keyword),
        _merge_consecutive_parts(lines, is_license_like),
    )
    trimmed = F.transform(
        F.filter(passages, has_keyword),
        lambda passage: F.btrim(passage, F.lit(" \t\r\n")),
    )
    return F.array_distinct(trimmed)


def _merge_consecutive_parts(
    parts: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Concatenate each maximal run of ``parts`` that satisfy ``predicate``. The result may include blank strings."""
    masked_parts = F.transform(
        parts,
        lambda part: F.when(predicate(part), F.translate(part, _RUN_SEPARATOR, " ")),
    )
    return F.split(F.array_join(masked_parts, "\n", _RUN_SEPARATOR), _RUN_SEPARATOR)


def _build_template_postings(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build an inverted index from each ``term`` to its ``postings``, one per kind and per template containing it."""
    kinds = [template.kind for template in templates]
    rows = [
        {
            "template": i,
            "kind": kinds.index(kind),
            "peers": kinds.count(kind),
            "text": text,
            "name": _expand_identifier(key, text),
        }
        for i, (key, text, kind) in enumerate(templates)
    ]
    templates_df = (
        spark.createDataFrame(pa.Table.from_pylist(rows))
        .coalesce(1)
        .withColumn("name", _extract_terms(F.col("name")))
    )
    term_weights = (
        _compute_term_weights(
            templates_df, "template", F.col("text"), "kind", "peers", "name"
        )
        .withColumn(
            "idf", F.expr("1 + ln(peers / count(*) OVER (PARTITION BY kind, term))")
        )
        .withColumn("in_name", F.expr("array_contains(name, term)"))
        .selectExpr(
            "*",
            "sqrt(sum(pow(weight * idf, 2)) OVER (PARTITION BY template)) AS template_norm",
            "count_if(in_name) OVER (PARTITION BY template) AS name_terms",
        )
    )
    template_posting = "struct(kind, template, weight * idf * idf AS factor, template_norm, in_name, name_terms)"
    kind_posting = "struct(kind, NULL template, idf * idf - 1 factor, NULL template_norm, NULL in_name, NULL name_terms)"
    postings = term_weights.selectExpr(
        "term", f"explode(array({template_posting}, {kind_posting})) AS posting"
    )
    return postings.groupBy("term").agg(F.collect_set("posting").alias("postings"))


def _expand_identifier(identifier: str, text: str) -> str:
    """Expand each abbreviation in an SPDX identifier whose long form appears in ``text``."""
    expansions = (
        (part, ABBREVIATION_EXPANSIONS.get(part, part))
        for part in identifier.lower().split("-")
    )
    return " ".join(
        expanded if expanded in text.lower() else part for part, expanded in expansions
    )


def _extract_terms(text: Column) -> Column:
    # Normalize version numbers so that "2.0" matches "2".
    return F.regexp_extract_all(
        F.regexp_replace(F.lower(text), r"(?<=\d)\.0\b", ""), F.lit(_TERM), 0
    )


def _compute_term_weights(
    df: DataFrame, key: str, text: Column, *extra_cols: str
) -> DataFrame:
    grouped = df.select(
        key, *extra_cols, F.explode(_extract_terms(text)).alias("term")
    ).groupBy(key, *extra_cols, "term")
    return grouped.agg((1 + F.log(F.count("*"))).alias("weight"))


def _resolve_directory_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """Return each directory's license file evidence, falling back to the nearest ancestor with a license file."""
    directory_licenses = license_files.groupBy(
        "repo", F.col("directory").alias("ancestor")
    ).agg(F.expr("max(evidence) evidence"))
    ancestors = (
        directories.filter("directory IS NOT NULL")
        .distinct()
        .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size("directory"))))
        .withColumn("ancestor", F.slice("directory", 1, "depth"))
    )
    licensed_ancestors = lookup_join(
        ancestors, directory_licenses, ["repo", "ancestor"], "inner"
    )
    return licensed_ancestors.groupBy("repo", "directory").agg(
        F.max_by("evidence", "depth").alias("inherited")
    )
