import random
import re
from collections import Counter
from fractions import Fraction

import pytest

from tallyhouse.llm import line_dedup
from tallyhouse.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tallyhouse.sources.scratch import checkpoint
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import values


def brute_force_dedup(rows, threshold):
    numerator, denominator = Fraction(str(threshold)).as_integer_ratio()
    seen_word_sets, result = [], {}
    for doc_id, text in sorted(rows):
        retained_lines, removed_indices = [], []
        for line_index, line in enumerate(text.split("\n")):
            words = set(re.findall("[^ \t\r]+", line))
            if words and any(
                denominator * len(words & other) >= numerator * len(words | other)
                for other in seen_word_sets
            ):
                removed_indices.append(line_index)
            else:
                retained_lines.append(line)
            seen_word_sets.append(words)
        result[doc_id] = "\n".join(retained_lines), removed_indices
    return result


def generate_near_duplicates(rng, num_words, num_lines, max_edits):
    """Yield variants of a random base line, each with up to ``max_edits`` words replaced, deleted or inserted."""

    def generate_word():
        return f"w{int(rng.paretovariate(0.25))}"

    base_words = [generate_word() for _ in range(num_words)]
    for _ in range(num_lines):
        words = list(base_words)
        for _ in range(rng.randint(0, max_edits)):
            position = rng.randrange(len(words) + 1)
            words[position : position + rng.randint(0, 1)] = [
                generate_word()
            ] * rng.randint(0, 1)
        yield rng.choice([" ", " ", "  ", "\t"]).join(words)


@pytest.mark.parametrize(("threshold", "frequent_level"), [(0.8, 32), (0.55, 8)])
def test_line_deduplication_matches_brute_force(
    spark, monkeypatch, threshold, frequent_level
):
    monkeypatch.setattr(line_dedup, "_FREQUENT_TOKEN", frequent_level << 32)
    monkeypatch.setattr(line_dedup, "_LINES_PER_SALT", 8)
    rng = random.Random(2)
    cluster_specs = [
        (num_words, 12, 2 + num_words // 3)
        for num_words in (1, 2, 4, 5, 8, 9, 10, 20, 45, 70, 130, 400)
        for _ in range(3)
    ]
    lines = [
        line
        for spec in [*cluster_specs, (30, 200, 6)]
        for line in generate_near_duplicates(rng, *spec)
    ]
    rng.shuffle(lines)
    rows = [
        (start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    result = deduplicate_lines(documents(spark, rows), threshold, counter_bits=8)
    assert {
        row.doc_id: (row.text, row.removed_lines) for row in result.collect()
    } == brute_force_dedup(rows, threshold)


def test_threshold_boundary_chained_duplicates_and_edge_cases(spark):
    rows = [
        (1, "a b c d\n\na b c d e\n\nb c d e\na b c x y"),
        (2, "d c b a a\r"),
        (3, EDGE_CASE_ROWS[3][1]),
        (4, EDGE_CASE_ROWS[-1][1] + " and more"),
    ]
    extra_columns = ("row", "document", "lines", "removed_lines")
    result = drop_repeated_lines(
        documents(spark, [*rows, *EDGE_CASE_ROWS], *extra_columns), counter_bits=8
    )
    expected = [
        (1, "a b c d\n\n\na b c x y"),
        (2, ""),
        (3, ""),
        rows[3],
        *EDGE_CASE_ROWS[:-1],
        (EDGE_CASE_ROWS[-1][0], ""),
    ]
    assert values(result) == Counter((*row, *extra_columns) for row in expected)


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    result = deduplicate_lines(documents(spark, [], "N_LINES"), counter_bits=4)
    assert (result.columns, result.count()) == (
        ["doc_id", "text", "n_lines", "removed_lines"],
        0,
    )
    with pytest.raises(ValueError, match="threshold"):
        deduplicate_lines(result, threshold=0)


def test_prefix_postings_reuse_exchange_and_avoid_python_udfs(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines = checkpoint(line_dedup._get_distinct_lines(documents(spark, EDGE_CASE_ROWS)))
    bounds = line_dedup._JaccardBounds(0.8)
    candidates = line_dedup._filter_candidate_postings(
        line_dedup._build_prefix_postings(lines, bounds, 16), bounds
    )
    candidates.collect()
    candidates.explain()
    plan = capsys.readouterr().out
    assert (
        re.search(r"ReusedExchange \[line_id", plan)
        and "AS levels" not in plan
        and "Python" not in plan
    )
