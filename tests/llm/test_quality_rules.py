import time
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import quality_rules as quality
from tallyhouse.llm.quality_rules import STANDARD_RULES, Rule, CascadeStep, TextMetrics
from tests.llm.support import EDGE_CASE_ROWS, documents, split_on_whitespace
from tests.support import values

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_measures(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def rejection_reasons(text):
    return {
        rule.name for rule in STANDARD_RULES if rule.rejects(TextMetrics(text or ""))
    }


@given(
    st.lists(
        st.sampled_from(["a ", "a ", "b ", "é#", "\n", "\t", "\r", "\x1c", "\xa0"]),
        max_size=80,
    ).map("".join)
)
def test_text_metrics_match_reference_implementation(text):
    assert tuple(
        getattr(TextMetrics(text), measure) for measure in MEASURES
    ) == compute_measures(text)


def test_cascade_is_equivalent_to_evaluating_all_rules(spark, sample_rows):
    rows = [*sample_rows, *EDGE_CASE_ROWS]
    docs = documents(spark, rows, "KEPT", "n_words", "a.b")
    result = quality.evaluate_quality(
        docs, quality.plan_cascade(docs, sample_size=50), MEASURES
    )
    assert result.columns == ["doc_id", "text", "a.b", *MEASURES, "kept", "rejected_by"]
    expected = Counter(
        (doc_id, *compute_measures(text), not rejection_reasons(text))
        for doc_id, text in rows
    )
    assert values(result, "doc_id", *MEASURES, "kept") == expected
    assert values(quality.drop_low_quality(docs)) == Counter(
        (*row, "KEPT", "n_words", "a.b")
        for row in rows
        if not rejection_reasons(row[1])
    )


def test_cascade_orders_rules_by_marginal_rejections_per_cost(spark):
    def make_rule(name, cost_seconds, rejected_values):
        def rejects(metrics):
            deadline = time.thread_time() + cost_seconds
            while time.thread_time() < deadline:
                pass
            return int(metrics.text) in rejected_values

        return Rule(name, rejects)

    rules = [
        make_rule("slow", 0.02, range(16)),
        make_rule("redundant", 0.002, range(8)),
        make_rule("broad", 0.001, range(10)),
        make_rule("narrow", 0.001, range(17, 20)),
    ]
    cascade = quality.plan_cascade(
        documents(spark, [(doc_id, str(doc_id)) for doc_id in range(20)]), rules
    )
    assert [(step.rule.name, step.selectivity) for step in cascade] == [
        ("broad", 10 / 20),
        ("narrow", 3 / 10),
        ("slow", 6 / 7),
        ("redundant", 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [
        Rule("empty", lambda metrics: not metrics.n_words),
        Rule("fragile", lambda metrics: 1 / metrics.n_words < 1),
    ]
    docs = documents(spark, [(1, None), (2, "one"), (3, "two words")])
    result = quality.evaluate_quality(docs, [CascadeStep(rule, 0, 0) for rule in rules])
    assert dict(result.select("doc_id", "rejected_by").collect()) == {
        1: "empty",
        2: None,
        3: "fragile",
    }


def test_standard_rules_agree_with_quality_labels(sample_data):
    texts, labels = (
        pq.read_table(sample_data / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    rows = texts.join(labels, "doc_id", join_type="inner").to_pylist()
    low_quality_rejections = [
        bool(rejection_reasons(row["text"])) for row in rows if not row["quality"]
    ]
    assert sum(low_quality_rejections) >= 0.98 * len(low_quality_rejections)
    assert not [
        row
        for row in rows
        if row["quality"]
        and rejection_reasons(row["text"]) - {"too_short", "repeated_phrases"}
    ]


def test_blocklist_matches_whole_words_case_insensitively():
    rule = quality.blocked_words(["Rubbish"], allowed=1)
    assert [
        rule.rejects(TextMetrics(text))
        for text in ("rubbish, RUBBISH!", "rubbish and rubbishy")
    ] == [True, False]


def test_blocklist_threshold_scales_with_text_length():
    rule = quality.blocked_words(["rubbish"], allowed=1, allowed_share=0.01)
    assert [
        rule.rejects(TextMetrics("rubbish " * 2 + "fine " * num_clean_words))
        for num_clean_words in (0, 197, 198)
    ] == [True, True, False]
    assert not rule.rejects(TextMetrics("")) and not quality.blocked_words([]).rejects(
        TextMetrics("rubbish")
    )


def test_handles_empty_input_and_invalid_utf8(spark):
    assert quality.drop_low_quality(documents(spark, [])).isEmpty()
    malformed_docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF2062') AS text")
    assert values(
        quality.evaluate_quality(malformed_docs, [], ["word_chars"]), "word_chars"
    ) == {3: 1}
