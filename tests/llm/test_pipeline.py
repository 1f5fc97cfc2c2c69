"""Tests for the pipeline stages and queries on corpus directories. All texts and the password are synthetic."""

import shutil
import zlib
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from millage.llm import queries
from millage.llm.corpus import CORPUS_SCHEMAS
from millage.llm.secret_scan import read_ledger
from millage.operators import joins
from tests.llm.support import (
    EDGE_CASE_ROWS,
    generate_text,
    encode_texts,
    unpack,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, in_order, rows

QUESTION = "what is the airspeed of an unladen swallow flying north over the river in late autumn"
TEXTS = {doc_id: generate_text(doc_id, 200) for doc_id in range(100, 160)}
TEXTS |= {
    doc_id: generate_text(doc_id, 200).upper().replace(" ", "!! ")
    for doc_id in range(200, 220)
}
TEXTS |= {
    doc_id: generate_text(doc_id, 200).replace(", ", " rude ")
    for doc_id in range(300, 320)
}
TEXTS |= {
    400: TEXTS[100].replace(" ", "  "),
    401: f"{generate_text(401, 300)} {QUESTION.replace('north', 'south')}",
    402: f"password=madeup123 {generate_text(402, 200)}",
}


def make_corpus_df(spark, table_name, records):
    return frame(spark, CORPUS_SCHEMAS[table_name], records)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": [
            (doc_id, text, "en", "site", len(text)) for doc_id, text in TEXTS.items()
        ],
        "labels": [
            (n, int(n // 100 != 2), int(n // 100 == 3))
            for n in TEXTS
            if n < 400 and n % 5
        ],
        "benchmark": [(0, QUESTION)],
    }
    for name, records in tables.items():
        make_corpus_df(spark, name, records).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_stages_filter_expected_documents_and_rerun_skips_completed_stages(
    spark, corpus_dir, tmp_path
):
    packed_rows = rows(
        corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).select(
            "doc_id", "start", "ids"
        )
    )
    stage_dfs = [
        spark.read.parquet(str(stage_dir / "attempt-1"))
        for stage_dir in sorted(tmp_path.glob("[1-5]_*"))
    ]
    stage_docs = [{row[0]: row for row in rows(stage_df)} for stage_df in stage_dfs[:4]]

    assert [sorted(set(docs) - set(range(100, 160))) for docs in stage_docs] == [
        [400, 401, 402],
        [401, 402],
        [402],
        [402],
    ]
    redacted = TEXTS[402].replace("madeup123", "[SECRET]")
    assert stage_docs[3].pop(402) == (402, redacted, "en", "site", len(redacted))
    assert stage_docs[3] == {
        n: (n, TEXTS[n], "en", "site", len(TEXTS[n])) for n in range(100, 160)
    }
    token_ids = unpack(b"".join(ids for doc_id, _, ids in packed_rows if doc_id == 402))
    assert [token_ids] == encode_texts(queries.PACKING_TOKENIZER, [redacted])

    output_paths = set(tmp_path.rglob("*"))
    corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    assert len(stage_dfs) == 5 and set(tmp_path.rglob("*")) == output_paths


def test_incomplete_stage_is_retried_in_new_attempt_directory(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    partial_file = tmp_path / "1_copy" / "attempt-1" / "part-0.parquet"
    partial_file.parent.mkdir(parents=True)
    # Simulate a truncated Parquet file.
    partial_file.write_text("PAR1")
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == len(TEXTS)
    assert (
        partial_file.exists()
        and (tmp_path / "1_copy" / "attempt-2" / "_SUCCESS").exists()
    )


def test_rerun_with_same_ledger_skips_scanned_texts(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[3:4])
    ledger_path = str(tmp_path / "ledger")
    first, second = (
        rows(corpus_pipeline.run(spark, corpus_dir, ledger_path=ledger_path))
        for _ in range(2)
    )
    assert (
        first == second
        and "[SECRET]" in second[-1][1]
        and read_ledger(spark, ledger_path).count() == len(TEXTS)
    )


def test_rejects_work_dir_when_input_or_settings_change(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    data_dir = str(shutil.copytree(corpus_dir, tmp_path / "corpus"))
    work_dir = str(tmp_path / "work")
    corpus_pipeline.run(spark, data_dir, work_dir)
    with pytest.raises(ValueError, match="other settings"):
        corpus_pipeline.run(spark, data_dir, work_dir, min_leak_words=9)
    make_corpus_df(spark, "benchmark", [(1, "new")]).write.mode("append").parquet(
        f"{data_dir}/benchmark.parquet"
    )
    with pytest.raises(ValueError, match="another input"):
        corpus_pipeline.run(spark, data_dir, work_dir)


EXPECTED_EDGE_CASE_ROWS = {
    "quality_classifier": [row for row in EDGE_CASE_ROWS if split_words(row[1])],
    "simhash_near_dedup": [
        row
        for row in EDGE_CASE_ROWS
        if row[0] not in (2, 3) and row not in (EDGE_CASE_ROWS[8], (None, None))
    ],
    "benchmark_decontamination": EDGE_CASE_ROWS,
    "secret_scan": EDGE_CASE_ROWS,
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, corpus_dir, name, stage):
    docs = with_conflicting_columns(
        make_corpus_df(
            spark, "documents", [(*row, None, None, None) for row in EDGE_CASE_ROWS]
        )
    )
    result = stage(spark, docs, corpus_dir)
    if name == "packing":
        assert result.filter("start = 0").count() == len(EDGE_CASE_ROWS)
    else:
        assert result.dtypes == docs.dtypes
        assert rows(result) == [
            row for row in rows(docs) if row[:2] in EXPECTED_EDGE_CASE_ROWS[name]
        ]
    assert (
        rows(
            stage(
                spark,
                with_conflicting_columns(make_corpus_df(spark, "documents", [])),
                corpus_dir,
            )
        )
        == []
    )


def test_dedup_keeps_one_copy_and_decontamination_keeps_clean_texts_with_shared_ids(
    spark, corpus_dir
):
    records = [
        (doc_id, text, "en", "site", 0)
        for doc_id in (None, None, 1, 1)
        for text in (QUESTION, f"by {doc_id}")
    ]
    docs = make_corpus_df(spark, "documents", records)
    deduplicated = [
        row[:2] for row in rows(corpus_pipeline.deduplicate(spark, docs, corpus_dir))
    ]
    assert deduplicated == [(None, "by None"), (1, "by 1"), (1, QUESTION)]
    assert rows(corpus_pipeline.decontaminate(spark, docs, corpus_dir)) == in_order(
        records[1::2]
    )


@pytest.mark.parametrize(
    "name", ["simhash_near_dedup", "benchmark_decontamination", "secret_scan"]
)
def test_stage_output_is_unchanged_above_broadcast_threshold(
    spark, corpus_dir, monkeypatch, name
):
    docs = make_corpus_df(
        spark,
        "documents",
        [(*row, None, None, None) for row in (*TEXTS.items(), *EDGE_CASE_ROWS)],
    )
    docs = with_conflicting_columns(docs)
    stage = dict(corpus_pipeline.STAGES)[name]
    expected = rows(stage(spark, docs, corpus_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    assert rows(stage(spark, docs, corpus_dir)) == expected != rows(docs)


def test_queries_return_expected_values_for_known_documents(
    spark, corpus_dir, tmp_path
):
    def get_doc_row(query, doc_id=402, **options):
        result = query(spark, corpus_dir, **options).toArrow().to_pylist()
        assert {row["doc_id"] for row in result} == set(TEXTS)
        return min(
            (row for row in result if row["doc_id"] == doc_id),
            key=lambda row: row.get("start"),
        )

    def checksum(tokenizer, n_tokens=None):
        return zlib.crc32(
            np.array(encode_texts(tokenizer, [TEXTS[402]])[0][:n_tokens], "<u4")
        )

    assert (
        get_doc_row(queries.quality_grades)["kept"]
        and get_doc_row(queries.host_verdicts)["kept"]
    )
    assert get_doc_row(queries.lattice_scores)["held_out"] == (
        zlib.crc32(b"402") % 7 == 2
    )
    assert get_doc_row(queries.stored_tokens, store_path=str(tmp_path))[
        "ids_crc32"
    ] == checksum(queries.STORE_TOKENIZER)
    assert Path(tmp_path, "index").is_dir()
    packed_row = get_doc_row(queries.packed_pieces)
    assert packed_row["ids_crc32"] == checksum(
        queries.PACKING_TOKENIZER, packed_row["length"]
    )
    assert get_doc_row(queries.contamination, 401)["substitutions"] == 1
    duplicate = get_doc_row(queries.near_duplicates, 400)
    assert (
        duplicate["component_id"] == 100
        and duplicate["fingerprint"] == f"{int(duplicate['fingerprint'], 16):016x}"
    )
    findings = list(get_doc_row(queries.secret_findings).values())
    assert findings == [402, 1, 0, 0, sha256(b"assign:0:18").hexdigest(), "assign:0:18"]
