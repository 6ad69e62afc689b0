import struct
from collections import Counter
from functools import reduce
from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallyhouse.llm.piece_lattice import (
    NO_PIECE,
    Lattice,
    PieceModel,
    find_boundary_states,
    product,
)
from tallyhouse.llm.sentence_pieces import SentencePieceTokenizer
from tests.llm.support import EDGE_CASE_ROWS, documents

FRAGMENTS = [
    "a",
    "aaaaaaa",
    "the",
    "ing",
    "tion",
    "inter",
    " ",
    " " * 9,
    "=" * 11,
    "\n",
    "1",
    "漢",
    "\N{WRENCH}",
    "<s>",
]


def unigram_model(scores):
    """Serialize piece scores as a minimal SentencePiece unigram model without byte fallback."""

    def encode_first_field(payload):
        return b"\x0a" + bytes([len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_first_field(
            encode_first_field(text.encode())
            + b"\x15"
            + struct.pack("<f", score)
            + b"\x18"
            + piece_type
        )

    return encode_piece("<unk>", 0, b"\x02") + b"".join(
        encode_piece(text, score, b"\x01") for text, score in scores.items()
    )


@pytest.fixture(scope="module")
def model_path(vocabularies):
    return vocabularies / "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def lattice(model_path):
    return Lattice(PieceModel(model_path.read_bytes()))


@settings(deadline=None, max_examples=150)
@given(
    raw=st.lists(st.sampled_from(FRAGMENTS), min_size=1, max_size=40).map("".join),
    size=st.integers(16, 24),
)
def test_chunked_encoding_matches_whole_text_encoding(lattice, library, raw, size):
    text = library.normalize(raw)
    spans = [
        (start, min(start + size, len(text))) for start in range(0, len(text), size)
    ]
    matrices = [lattice.transfer(text, *span) for span in spans]
    state_pairs = pairwise(find_boundary_states(matrices, NO_PIECE, NO_PIECE))
    token_ids = [
        token_id
        for span, states in zip(spans, state_pairs)
        for token_id in lattice.backtrace(text, *span, *states)
    ]
    assert token_ids == library.encode(raw)
    assert reduce(product, matrices) == reduce(
        lambda right, left: product(left, right), reversed(matrices)
    )


def test_encoding_matches_sentencepiece_and_round_trips(
    spark, sample_rows, model_path, library
):
    rows = [
        *sample_rows[:40],
        *EDGE_CASE_ROWS,
        *[(1, "ab" * 700)] * 2,
        (None, " " * 333),
        (3, "=" * 257),
    ]
    tokenizer = SentencePieceTokenizer(spark, str(model_path))
    docs = documents(spark, rows, "token_ids", "decoded", "document", "row")
    result = tokenizer.decode(tokenizer.encode(docs, chunk_chars=128, fan_in=12))
    assert result.columns == [
        "doc_id",
        "text",
        "document",
        "row",
        "token_ids",
        "decoded",
    ]
    assert Counter(
        (row.doc_id, row.text, tuple(row.token_ids), row.decoded)
        for row in result.collect()
    ) == Counter(
        (doc_id, text, tuple(library.encode(text or "")), text or "")
        for doc_id, text in rows
    )


def test_unigram_segmentation_of_first_chunk_depends_on_last_chunk(spark, tmp_path):
    path = tmp_path / "unigram.model"
    path.write_bytes(
        unigram_model(
            {
                "▁": -1,
                "▁a": -2,
                "a": -3,
                "b": -9,
                "c": -30,
                "ab": -1,
                "ba": -1,
                "bc": -1,
            }
        )
    )
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    texts = [
        "ab" * 20,
        "ab" * 20 + "c",
        "ab" + "?" * 30 + "ab",
        " " * 20,
        "  ab   ba  ab",
    ]
    result = SentencePieceTokenizer(spark, str(path)).encode(
        documents(spark, enumerate(texts)), chunk_chars=5
    )
    token_ids = dict(result.select("doc_id", "token_ids").collect())
    assert (
        token_ids == dict(enumerate(reference_tokenizer.encode(texts)))
        and token_ids[0][1] != token_ids[1][1]
    )


def test_handles_invalid_token_ids_and_empty_input(spark, model_path):
    tokenizer = SentencePieceTokenizer(spark, str(model_path))
    encoded_docs = spark.sql(
        "VALUES (1, array(272)), (2, NULL), (3, array(272, NULL)), (4, array(32000)) AS (key, token_ids)"
    )
    assert dict(tokenizer.decode(encoded_docs).select("key", "decoded").collect()) == {
        1: "the",
        2: None,
        3: None,
        4: None,
    }
    assert tokenizer.encode(documents(spark, [])).isEmpty()
