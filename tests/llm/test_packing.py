"""Tests for sequence packing with the sum-of-squares bin packing heuristic."""

from collections import Counter, defaultdict
from random import Random

import pytest

from millage.llm.packing import (
    OpenWindows,
    Piece,
    assemble_sequences,
    fill_windows,
    pack_documents,
)
from millage.llm.queries import PACKING_TOKENIZER
from millage.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    encode_texts,
    unpack,
)
from tests.support import frame, rows, spark_settings


def make_blank_documents(sizes):
    return (
        Piece(doc_id, size, 0, bytes(4 * size)) for doc_id, size in enumerate(sizes)
    )


def pack(docs_df, **options):
    return pack_documents(docs_df, resolve_tokenizer_path(PACKING_TOKENIZER), **options)


def test_placement_minimizes_sum_of_squares():
    windows, level_counts = OpenWindows(20), Counter()

    def simulate_placement(level, size):
        updated_counts = level_counts - Counter([level]) + Counter([level + size])
        return Counter(
            {
                fill_level: count
                for fill_level, count in updated_counts.items()
                if fill_level < 20
            }
        )

    for piece in make_blank_documents(Random(0).choices(range(1, 21), k=2000)):
        candidates = [
            level for level in (0, *level_counts) if level + piece.length <= 20
        ]
        best_level = min(
            candidates,
            key=lambda level: (
                sum(n * n for n in simulate_placement(level, piece.length).values()),
                -level,
            ),
        )
        assert windows.best_level(piece.length) == best_level
        assert (windows.place(piece) is not None) == (best_level + piece.length == 20)
        level_counts = simulate_placement(best_level, piece.length)


def test_heuristic_packs_efficiently_without_splitting_documents():
    sizes = Random(1).choices(range(1, 60), k=20_000)
    windows = list(fill_windows(make_blank_documents(sizes), 100, max_gap=100))
    assert sum(map(len, windows)) == len(sizes) and 100 * len(windows) < 1.005 * sum(
        sizes
    )


def test_flushes_open_windows_when_token_limit_is_exceeded():
    doc_stream = make_blank_documents([51] * 500)
    assert (
        sum(
            piece.length
            for piece in next(fill_windows(doc_stream, 100, 0, max_open_tokens=1000))
        )
        == 100
    )
    assert next(doc_stream).doc_id == 20


def test_early_close_flushes_only_fullest_windows():
    windows = OpenWindows(100)
    for piece in make_blank_documents([60, 95, 55, 90]):
        windows.place(piece)
    assert [
        [piece.length for piece in window]
        for window in windows.close(5, keep_tokens=150)
    ] == [[95], [90, 10]]
    assert windows.tokens == 105 and windows.counts.nonzero()[0].tolist() == [45, 60]


def test_partition_count_scales_with_input_bytes(spark):
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        pieces_df = pack(
            documents(spark, [(doc_id, "word " * 200) for doc_id in range(40)]),
            bytes_per_lane=2000,
        )
        assert len(rows(pieces_df.selectExpr("spark_partition_id()").distinct())) == 5


@pytest.mark.parametrize("length", [7, 4096])
def test_every_token_is_packed_exactly_once(spark, length):
    texts = [
        *(text for _, text in EDGE_CASE_ROWS),
        *(generate_text(seed, Random(seed).randrange(900)) for seed in range(150)),
    ]
    pieces = (
        pack(documents(spark, enumerate(texts)), length=length, docs_per_lane=60)
        .toArrow()
        .to_pylist()
    )

    reconstructed = defaultdict(list)
    sequence_lengths = Counter()
    expected = encode_texts(PACKING_TOKENIZER, texts)
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert (piece["start"], piece["doc_tokens"]) == (
            len(reconstructed[piece["doc_id"]]),
            len(expected[piece["doc_id"]]),
        )
        reconstructed[piece["doc_id"]] += unpack(piece["ids"])
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert (piece["offset"], piece["length"]) == (
            sequence_lengths[piece["sequence_id"]],
            len(unpack(piece["ids"])),
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert reconstructed == dict(enumerate(expected))
    assert max(sequence_lengths.values()) == length
    assert sum(size < 0.995 * length for size in sequence_lengths.values()) <= 3


def test_packing_is_order_independent_with_null_and_duplicate_ids(spark):
    packed_rows = rows(pack(documents(spark, EDGE_CASE_ROWS), docs_per_lane=5))
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert packed_rows == rows(
            pack(
                documents(spark, reversed(EDGE_CASE_ROWS)).repartition(3),
                docs_per_lane=5,
            )
        )
    assert Counter(row[0] for row in packed_rows if row[1] == 0) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    )
    assert rows(pack(documents(spark, []))) == []


def test_pads_sequences_unless_length_is_power_of_two(spark):
    token_1 = (1).to_bytes(4, "little")
    token_2 = (2).to_bytes(4, "little")
    pieces = [(0, 1, 2, token_2 * 2), (0, 0, 1, token_1), (1, 0, 2, token_1 * 2)]
    sequences_df = assemble_sequences(
        frame(spark, "sequence_id long, offset long, length long, ids binary", pieces),
        6,
        9,
    )
    assert [(*row[:3], unpack(row[3])) for row in rows(sequences_df)] == [
        (0, 3, [0, 1], [1, 2, 2, 9, 9, 9]),
        (1, 2, [0], [1, 1]),
    ]
