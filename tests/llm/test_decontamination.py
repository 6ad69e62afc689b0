import random
from collections import Counter

import pytest

from tallyhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import EDGE_CASE_ROWS, documents, tokenize_words
from tests.support import executed_plan, values


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_overlap(text, items, window_size):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text)
        ngram_size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + ngram_size])
            for start in range(len(item_words) - ngram_size + 1)
        } - {()}
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_item_ids - {None}))),
        tuple(words[i] for i in sorted(matched_positions)),
    )


@pytest.mark.parametrize("automaton_text_bytes", [2**20, 120])
def test_contamination_matches_brute_force_with_single_or_multiple_automata(
    spark, automaton_text_bytes
):
    rng = random.Random(1)

    def generate_text(num_words):
        return "".join(
            rng.choice(["a", "A", "b", "ab", "é", "É"]) + rng.choice(" ,\n")
            for _ in range(num_words)
        )

    items = [(item_id, generate_text(rng.randint(2, 7))) for item_id in range(6, 18)]
    items += [(None, "another TEXT"), (3, None), (4, "?")]
    rows = [
        *((doc_id, generate_text(rng.randint(0, 60))) for doc_id in range(60)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows, "spans", "row", "document")
    result = find_contamination(
        docs,
        benchmark(spark, items * 2),
        window=4,
        automaton_text_bytes=automaton_text_bytes,
    )

    def summarize_row(row):
        span_words = tuple(
            word
            for span in row.spans
            for word in tokenize_words(row.text[span.start : span.end])
        )
        assert row.contaminated == (row.n_hit > 0) and (row["row"], row.document) == (
            "row",
            "document",
        )
        return row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), span_words

    assert Counter(map(summarize_row, result.collect())) == Counter(
        (doc_id, *brute_force_overlap(text, items, 4)) for doc_id, text in rows
    )


def test_finds_question_and_answer_spans_without_shuffle(spark):
    items = spark.sql(
        "SELECT 'q1' AS item_id, 'Who wrote it?' AS question, 'Émile did' AS answer"
    )
    docs = spark.sql(
        "VALUES (1, '漢字 WHO, wrote\nit... émile did? Émile did!'), (2, 'who wrote its') AS (doc_id, text)"
    )
    result = find_contamination(docs, items, ("question", "answer"))
    assert "Exchange" not in executed_plan(result)
    assert [tuple(span) for span in result.filter("doc_id = 1").first().spans] == [
        (1, 4, 3, 16),
        (6, 8, 31, 40),
    ]
    assert values(drop_contaminated(docs, items, ("question", "answer"))) == {
        (2, "who wrote its"): 1
    }


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
