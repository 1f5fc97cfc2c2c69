"""Incremental secret scanning of all file versions, with each distinct text scanned once per rule.

Texts are keyed by SHA-256, and a rule's version is a hash of its definition. The ledger is a
Parquet table with one row per scan: the ``blob`` hash, the ``rule_versions`` applied and their ``findings``.
It is append-only and each row records a scan together with its result, so an interrupted run leaves it consistent.
It stores only the offsets of secrets, never their values.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millage.llm.expressions import let, prefix_scan
from millage.operators.joins import split_by_bitmap_filter, sparse_lookup_join
from millage.sources.files import HadoopPath
from millage.sources.scratch import store

_FINDINGS_TYPE = "array<struct<rule_version: string, start: int, end: int>>"
_LEDGER_SCHEMA = f"blob binary, rule_versions array<string>, findings {_FINDINGS_TYPE}"
_CHUNK_CHARS = 1024


class SecretRule(NamedTuple):
    """Flags leftmost non-overlapping matches of ``pattern`` whose ``group`` has at least ``min_length`` characters.

    The group captures the secret and must end the match; put any trailing context in a lookahead. A finding spans
    only the secret, as needed for redaction. With ``whole_match`` it also covers the prefix, such as a variable name.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition does."""
        # Hash whole_match only when it is set, so ledgers written without that option stay valid.
        definition = tuple(self) if self.whole_match else self[:-1]
        return (
            f"{self.kind}@{hashlib.sha256(repr(definition).encode()).hexdigest()[:8]}"
        )


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
_SECRET_CHAR_CLASS = "[A-Za-z0-9+/_.=-]"
# The label in a PEM or PGP private key's BEGIN/END markers, and the body of a key truncated before its END marker.
_KEY_LABEL = "[A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_KEY_LINES = r"(?:\s++[\w-]++: .*+)*+(?:\s++[A-Za-z0-9+/=]{16,}+)++"

# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule("assign", rf"""{_ASSIGNMENT}["']?({_SECRET_CHAR_CLASS}+)""", 2, 6),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Adds the published formats of other common credentials, and quoted assignments containing arbitrary characters.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}(?:(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}|{_KEY_LINES})",
    ),
    SecretRule(
        "quoted",
        rf"""{_ASSIGNMENT}(["'])(?!{_SECRET_CHAR_CLASS}*+\2)((?:\\.|(?!\2)[^\\\n])++)(?=\2)""",
        3,
        6,
    ),
    SecretRule("github", "gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", 1, 4),
)


def scan_versions(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Update the ledger and return every row of ``versions`` with the findings in its ``text``.

    The result contains the input row nested in the ``version`` struct to avoid column name collisions, its ``blob``
    hash, and its ``findings``. Each finding has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive).
    Findings are sorted by start, then by position in ``rules``; those from other rule versions are excluded.

    Null text is treated as empty and has no findings. Texts are never truncated. All rows are returned,
    including duplicates, and empty input returns an empty DataFrame.
    """
    update_ledger(versions, ledger_path, rules)
    active_rule_versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])
    findings_by_blob = (
        read_ledger(versions.sparkSession, ledger_path)
        .select("blob", F.inline("findings"))
        .withColumn(
            "rule", F.array_position(active_rule_versions, F.col("rule_version")) - 1
        )
        .filter("rule >= 0")
        .groupBy("blob")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "rule", "end"))).alias("found")
        )
    )
    labelled_findings = F.transform(
        "found",
        lambda span: F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    hashed = versions.select(F.struct("*").alias("version"), _text_hash().alias("blob"))
    joined = sparse_lookup_join(hashed, findings_by_blob, "blob")
    return joined.select(
        "version", "blob", F.coalesce(labelled_findings, F.array()).alias("findings")
    )


def update_ledger(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = RULES
) -> None:
    """Scan the (text, rule version) pairs missing from the ledger and append the results.

    Pending scans are identified from hashes alone. Each pending blob is then read from one representative row,
    so duplicates of a blob cannot skew a task. A bitmap filter keeps the other rows' texts out of that
    shuffle, so its size scales with the new data rather than the full history.
    """
    active_rule_versions = F.lit([rule.version for rule in rules])
    row_hash = F.xxhash64(F.to_json(F.struct("*").withField("text", F.lit(0)))).alias(
        "holder"
    )
    hashed = versions.select(
        _text_hash().alias("blob"),
        row_hash,
        F.coalesce("text", F.lit("")).alias("text"),
    )
    scanned = read_ledger(versions.sparkSession, ledger_path).groupBy("blob")
    scanned = scanned.agg(F.flatten(F.collect_set("rule_versions")).alias("seen"))
    pending = store(
        hashed.groupBy("blob")
        .agg(F.min("holder").alias("holder"))
        .join(scanned, "blob", "left")
        .select(
            "blob",
            "holder",
            F.array_except(active_rule_versions, F.coalesce("seen", F.array())).alias(
                "rule_versions"
            ),
        )
        .filter("size(rule_versions) > 0")
    )
    scans = [
        F.when(
            F.array_contains("rule_versions", rule.version),
            _find_rule_matches(F.col("text"), rule),
        )
        for rule in rules
    ]
    findings = F.flatten(F.array_compact(F.array(*scans))).cast(_FINDINGS_TYPE)
    candidates, _ = split_by_bitmap_filter(hashed, pending, ["blob", "holder"])
    pending_texts = candidates.dropDuplicates(["blob", "holder"]).join(
        pending, ["blob", "holder"]
    )
    pending_texts.select(
        "blob", "rule_versions", findings.alias("findings")
    ).write.mode("append").parquet(ledger_path)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read all recorded scans, or return an empty DataFrame if the ledger does not exist yet."""
    if HadoopPath(spark, ledger_path).exists():
        return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{_LEDGER_SCHEMA}>>))")


def redact(text: Column, findings: Column, mask: str = "[SECRET]") -> Column:
    """Replace each run of overlapping findings with a single ``mask``. Text without findings is unchanged.

    Spark locates a code point by scanning from the start, so unmasked spans are sliced from chunks, not the full text.
    """

    def apply_masks(chunks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_chunk, last_chunk = (
                (offset / _CHUNK_CHARS).cast("int") for offset in (start, end)
            )
            enclosing_text = F.concat_ws(
                "", F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1)
            )
            return F.substr(enclosing_text, start % _CHUNK_CHARS + 1, end - start)

        def redact_segment(finding: Column, index: Column) -> Column:
            start = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                finding.start >= start,
                F.concat(slice_text(start, finding.start), F.lit(mask)),
            )

        return F.concat_ws(
            "",
            F.transform(findings, redact_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    running_max_ends = prefix_scan(findings.end, F.greatest)
    chunked = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}+"), 0)
    redacted = let(
        chunked,
        lambda chunks: let(
            running_max_ends, lambda max_ends: apply_masks(chunks, max_ends)
        ),
    )
    return F.when(F.size(findings) > 0, redacted).otherwise(text)


def _text_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def _find_rule_matches(text: Column, rule: SecretRule) -> Column:
    """Return a rule's findings, or null if nothing matches. End offsets are a running sum of gap and match lengths."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, 0)
    gaps = F.split(text, rule.pattern)
    ends = prefix_scan(
        F.array_compact(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
    )

    def span_length(match: Column, secret: Column) -> Column:
        return F.when(
            F.length(secret) >= rule.min_length,
            F.length(match if rule.whole_match else secret),
        )

    spans = F.zip_with(
        F.zip_with(
            matches, F.regexp_extract_all(text, pattern, rule.group), span_length
        ),
        ends,
        lambda length, end: F.struct(
            F.lit(rule.version).alias("rule_version"),
            (end - length).alias("start"),
            end.alias("end"),
        ),
    )
    return F.when(
        text.rlike(rule.pattern), F.filter(spans, lambda span: span.start.isNotNull())
    )
