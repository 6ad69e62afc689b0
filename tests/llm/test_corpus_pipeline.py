import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tallyhouse.llm import queries

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "kept": pa.string(),
    }
)


def generate_text(seed, num_words=40):
    """Generate random words that pass all quality rules."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulmnrst", k=5)) for _ in range(num_words))


def write_tables(data_dir, rows, benchmark_texts=()):
    docs = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    pq.write_table(docs, data_dir / "documents.parquet")
    items = {
        "item_id": pa.array(range(9, 9 + len(benchmark_texts)), pa.int64()),
        "text": pa.array(benchmark_texts, pa.string()),
    }
    pq.write_table(pa.table(items), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(
    spark, vocabularies, tmp_path
):
    low_quality_text = generate_text(3).replace(" ", " | ")
    rows = [
        (0, f"{low_quality_text}\n{generate_text(2)}"),
        (1, f"{generate_text(1)}\n{generate_text(2)}", None, "extra"),
        (2, f"{generate_text(2)} more\n{generate_text(4)}"),
        *[(3, generate_text(5))] * 2,
        (4, generate_text(5)[:119] + "\n" + generate_text(5)[120:]),
        (5, f"{generate_text(6)} {generate_text(7, 12).upper()}"),
        (6, None),
        (None, generate_text(8, 4000)),
    ]
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, rows, [generate_text(7, 12)])
    )
    assert result.columns == [
        *DOCUMENT_SCHEMA.names,
        "token_ids",
        "round_trip",
        "n_tokens",
    ]
    encode = SentencePieceProcessor(
        model_file=str(vocabularies / "piece_bpe_32k.model")
    ).encode
    expected_rows = [
        (1, rows[1][1], "extra"),
        (2, generate_text(4), None),
        (3, generate_text(5), None),
        (None, generate_text(8, 4000), None),
    ]
    assert sorted(map(tuple, result.collect()), key=str) == [
        (doc_id, text, len(text), extra, encode(text), True, len(encode(text)))
        for doc_id, text, extra in expected_rows
    ]


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [])).isEmpty()


@pytest.mark.parametrize(
    ("query", "text", "expected"),
    [
        (queries.token_counts, "é" + " a" * 2048, (4098, 2049, True)),
        (
            queries.license_labels,
            "x MIT license, cc by sa; mit\nLICENSE",
            (8, 2, 1, 6, "mit", "cc-by-sa,mit", 1.0),
        ),
        (
            queries.benchmark_hits,
            "One, two; THREE four",
            (4, 3, 2, hashlib.sha256(b"10,9").hexdigest(), True),
        ),
        (
            queries.quality_verdicts,
            "a b c d é#\na b c d é#\n\n\nz",
            (11, 13, 2, 1, 10, True, False),
        ),
        (
            queries.simhash_groups,
            "Two\twords",
            (xxhash.xxh64_hexdigest(b"two words", 42), 7),
        ),
        (queries.piece_round_trip, "the", (1, [272], True)),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_hand_computed_results(spark, tmp_path, query, text, expected):
    (row,) = query(
        spark, write_tables(tmp_path, [(7, text)], ["one two", "two three"])
    ).collect()
    assert row[: len(expected) + 1] == (7, *expected)
