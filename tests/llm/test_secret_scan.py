"""Tests for secret scanning and the scan ledger. All credentials are fake and grant no access."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from millage.llm.queries import secret_findings
from millage.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    read_ledger,
    redact,
    scan_versions,
)
from tests.llm.support import EDGE_CASE_ROWS, assert_native_plan, documents
from tests.support import LARGE_DATA_SETTINGS, frame, in_order, rows, spark_settings

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2


def find_baseline_secrets(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        {"kind": kind, "start": match.start(group), "end": match.end(group)}
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding["start"])


def test_findings_match_brute_force(spark, tmp_path):
    rng = Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
        "\n",
        "é🏠",
        "AKIA",
        ACCESS,
        HEX,
        HEX[:12],
    ]
    random_texts = (
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(500)
    )
    records = [
        *EDGE_CASE_ROWS,
        (20, "token: token: abcdefgh"),
        (21, f"é {HEX}" * 20_000),
        *enumerate(random_texts, 100),
    ]
    with spark_settings(spark, LARGE_DATA_SETTINGS):
        scanned_df = scan_versions(
            documents(spark, records), str(tmp_path / "ledger"), BASE_RULES
        )
        actual = rows(scanned_df.select("version.doc_id", "findings"))
    assert actual == in_order(
        (doc_id, find_baseline_secrets(text)) for doc_id, text in records
    )
    assert_native_plan(scanned_df)


def test_report_spans_full_matches_and_redaction_preserves_key_name(spark, tmp_path):
    cases = {
        '🏠 Api_Key" : "madeup"': "assign:2:20",
        "password=short": "",
        "token: token: abcdefgh": "",
        f"secret={HEX} my_token={ACCESS}": "assign:0:39,hex:7:39,assign:43:69,access:49:69",
        None: "",
    }
    docs = documents(spark, list(enumerate(cases)))
    ledger_path = str(tmp_path / "ledger")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(secret_findings(spark, str(tmp_path), ledger_path)) == [
        (
            doc_id,
            *map(spans.count, ("assign", "access", "hex")),
            sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, spans in enumerate(cases.values())
    ]
    scanned_df = scan_versions(docs, ledger_path).filter("version.doc_id = 0")
    assert rows(
        scanned_df.select(redact(F.col("version.text"), F.col("findings")))
    ) == [('🏠 Api_Key" : "[SECRET]"',)]


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    seen_entries = []
    digits = SecretRule("digits", "[0-9]+")
    letters = SecretRule("letters", "[a-z]+")
    strict_digits = digits._replace(min_length=3)

    def run_scan(history, rules):
        scanned_df = scan_versions(
            frame(spark, "path string, commit int, text string", history),
            ledger_path,
            rules,
        )
        entries = rows(
            read_ledger(spark, ledger_path).selectExpr("blob", "explode(rule_versions)")
        )
        for entry in seen_entries:
            entries.remove(entry)
        seen_entries.extend(entries)
        return entries, rows(
            scanned_df.select("version.path", "version.commit", "findings.kind")
        )

    def make_entries(*scans):
        return in_order(
            (sha256(text.encode()).digest(), rule.version) for text, rule in scans
        )

    history = [("a", 1, "12"), ("copy", 1, "12"), ("a", 2, ""), ("a", 2, "")]
    expected = [
        ("a", 1, ["digits"]),
        ("a", 2, []),
        ("a", 2, []),
        ("copy", 1, ["digits"]),
    ]
    assert run_scan(history, [digits]) == (
        make_entries(("12", digits), ("", digits)),
        expected,
    )
    assert run_scan(history, [digits]) == ([], expected)

    history += [("moved", 3, "12"), ("new", 3, "x345")]
    new_entries, result = run_scan(history, [digits, letters])
    assert new_entries == make_entries(
        ("12", letters), ("", letters), ("x345", digits), ("x345", letters)
    )
    assert result == [
        *expected,
        ("moved", 3, ["digits"]),
        ("new", 3, ["letters", "digits"]),
    ]

    new_entries, result = run_scan(history, [strict_digits, letters])
    assert new_entries == make_entries(
        ("12", strict_digits), ("", strict_digits), ("x345", strict_digits)
    )
    assert [row for row in result if row[2]] == [("new", 3, ["letters", "digits"])]


def test_redacts_all_secret_types_and_merges_overlapping_spans(spark, tmp_path):
    pem_marker = "-----{} PRIVATE KEY-----"
    pgp_marker = "-----{} PGP PRIVATE KEY BLOCK-----"
    encrypted_body = (
        f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n{'MADEUP' * 10}"
    )
    cases = {
        f'🏠 token = "x{HEX}y{HEX}z" é {ACCESS}': '🏠 token = "[SECRET]" é [SECRET]',
        f"{pem_marker.format('BEGIN RSA')}\nMADEUP\n{pem_marker.format('END RSA')}\n": "[SECRET]\n",
        f"{pem_marker.format('BEGIN RSA')}\n{encrypted_body}\n{pem_marker.format('END RSA')}!": "[SECRET]!",
        f"{pem_marker.format('BEGIN EC')}\n{encrypted_body}\nand so on": "[SECRET]\nand so on",
        f"{pgp_marker.format('BEGIN')}\nVersion: made-up\n\nMADEUP\n=abcd\n{pgp_marker.format('END')}": "[SECRET]",
        'password="madeup!Tail#9", secret: \'a "b" \\\' c\';': "password=\"[SECRET]\", secret: '[SECRET]';",
        f"ghp_{'X' * 36} xoxb-{'X' * 10}": "[SECRET] [SECRET]",
        f"Bearer eyJ{'X' * 8}.eyJ{'X' * 8}.{'X' * 8}.": "Bearer [SECRET].",
        "db://user:madeup@host:5432/a http://host:8080/a@b": "db://user:[SECRET]@host:5432/a http://host:8080/a@b",
        "a token of thanks": "a token of thanks",
        None: None,
    }
    scanned_df = scan_versions(
        documents(spark, enumerate(cases)), str(tmp_path / "ledger")
    )
    assert (
        dict(
            rows(
                scanned_df.select(
                    "version.text", redact(F.col("version.text"), F.col("findings"))
                )
            )
        )
        == cases
    )


def test_fully_redacts_large_text_and_text_with_many_findings(spark, tmp_path):
    def build_texts_expr(secret):
        return f"explode(array(repeat('some words ', 3000000) || '{secret}', repeat('é🏠 {secret}\\n', 30000))) AS text"

    scanned_df = scan_versions(
        spark.range(1).selectExpr(build_texts_expr(HEX)),
        str(tmp_path / "ledger"),
        BASE_RULES[2:],
    )
    redacted_hashes = scanned_df.select(
        F.md5(redact(F.col("version.text"), F.col("findings")))
    )
    assert rows(redacted_hashes) == rows(
        spark.range(1).selectExpr(build_texts_expr("[SECRET]")).select(F.md5("text"))
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert rows(scan_versions(documents(spark, []), str(tmp_path / "ledger"))) == []
