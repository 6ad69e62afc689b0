from collections import Counter

import pyarrow.dataset as ds
import pytest
import sentencepiece
import tokenizers

from tallyhouse.llm.token_counts import Tokenizer, count_tokens
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import values

# Synthetic texts with special tokens and unusual whitespace.
EDGE_CASE_TEXTS = [
    "one<|endoftext|>two <|ENDOFTEXT|> <|startoftext|>",
    "it 's  ΟΔΟΣ \N{COMBINING ACUTE ACCENT}x\N{IDEOGRAPHIC SPACE}y\x85z\x1cw\r\n'll 1234",
    "Don't, (can't). 'Tis!'s ...'d \"quoted\", İ. x<|endoftext|>. <|endoftext|>, a.b,",
    "x" * 70_000 + " tail",
]


def test_counts_match_reference_and_only_cache_misses_are_appended(
    spark, sample_rows, vocabularies, tmp_path
):
    path = str(vocabularies / "word_bpe_49k.json")
    reference_tokenizer = tokenizers.Tokenizer.from_file(path)
    tokenizer = Tokenizer(spark, path, ignores_spacing=True)

    def get_expected_counts(rows, cached):
        texts = ((doc_id, text or "") for doc_id, text in rows)
        return Counter(
            (
                doc_id,
                len(text.encode()),
                len(reference_tokenizer.encode(text, add_special_tokens=False)),
                cached,
            )
            for doc_id, text in texts
        )

    def get_actual_counts(rows):
        return values(
            count_tokens(
                documents(spark, rows, "n_tokens", "content"), tokenizer, str(tmp_path)
            )
        )

    initial_rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        *enumerate(EDGE_CASE_TEXTS),
        *((doc_id, "a hot text") for doc_id in range(600)),
    ]
    assert get_actual_counts(initial_rows) == get_expected_counts(initial_rows, False)
    initial_cache_size = ds.dataset(tmp_path).count_rows()
    respaced_rows = [(1, "\ta  hot\ntext ")]
    new_rows = [(2, "a new text"), (3, "a new text")]
    assert get_actual_counts(respaced_rows + new_rows) == get_expected_counts(
        respaced_rows, True
    ) + get_expected_counts(new_rows, False)
    digests = ds.dataset(tmp_path).to_table()["content_digest"].to_pylist()
    assert len(digests) == len(set(digests)) == initial_cache_size + 1


def test_cache_is_isolated_per_tokenizer(spark, vocabularies, tmp_path):
    sentencepiece_path, byte_bpe_path = (
        str(vocabularies / name)
        for name in ("piece_bpe_32k.model", "byte_bpe_50k.json")
    )
    encoders = {
        sentencepiece_path: sentencepiece.SentencePieceProcessor(
            model_file=sentencepiece_path
        ).encode,
        byte_bpe_path: tokenizers.Tokenizer.from_file(byte_bpe_path).encode,
    }
    rows = list(enumerate(["a   b\n\n", "a b", *EDGE_CASE_TEXTS[:2]]))
    for path, encode in encoders.items():
        counts = count_tokens(
            documents(spark, rows), Tokenizer(spark, path), str(tmp_path)
        )
        assert values(counts.drop("n_bytes")) == {
            (doc_id, len(encode(text)), False): 1 for doc_id, text in rows
        }


def test_rejects_incorrect_ignores_spacing_flag_and_handles_empty_input(
    spark, vocabularies, tmp_path
):
    path = str(vocabularies / "piece_bpe_32k.model")
    with pytest.raises(ValueError, match="white space"):
        Tokenizer(spark, path, ignores_spacing=True)
    assert count_tokens(
        documents(spark, []), Tokenizer(spark, path), str(tmp_path)
    ).isEmpty()
