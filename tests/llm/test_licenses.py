import random
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pytest

from tallyhouse.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, documents, tokenize_words


def brute_force_license_matches(text, templates, threshold):
    words = tokenize_words(text)
    for start in range(0, len(words), 32):
        block_bigrams = set(pairwise(words[start : start + 65]))
        for index, (label, template) in enumerate(templates):
            template_bigrams = set(pairwise(tokenize_words(template)))
            if Fraction(
                len(block_bigrams & template_bigrams), len(template_bigrams)
            ) >= Fraction(str(threshold)):
                yield start, index, label, len(block_bigrams & template_bigrams) / len(
                    template_bigrams
                )


@pytest.mark.parametrize("threshold", [0.8, 0.6, 1])
def test_license_scan_matches_brute_force(spark, threshold):
    rng = random.Random(5)

    def generate_text(num_words):
        return " ".join(rng.choices("abcdefg", range(1, 8), k=num_words))

    templates = [
        (f"label {i % 5}", generate_text(rng.randint(2, 30))) for i in range(20)
    ]
    rows = [
        *((doc_id, generate_text(rng.randint(0, 200))) for doc_id in range(40)),
        *[(40, templates[0][1])] * 2,
        *EDGE_CASE_ROWS,
    ]
    result = scan_licenses(
        documents(spark, rows, "labels", "row_id"),
        templates,
        {"g g": "twice"},
        threshold,
    )

    def build_expected_row(doc_id, text):
        phrase_matches = tuple(
            (start, "twice")
            for start, bigram in enumerate(pairwise(tokenize_words(text)))
            if bigram == ("g", "g")
        )
        return (
            doc_id,
            len(tokenize_words(text)),
            phrase_matches,
            tuple(brute_force_license_matches(text, templates, threshold)),
        )

    actual = (
        (row.doc_id, row.n_words, tuple(row.places), tuple(row.matches))
        for row in result.collect()
    )
    assert Counter(actual) == Counter(build_expected_row(*row) for row in rows)


def test_detects_wrapped_or_reworded_standard_notices(spark):
    mit_notice = "Permission is hereby granted, free of charge, to any\n# party obtaining a copy of this software"
    cases = {
        "filler " * 55 + mit_notice: (["mit"], 13 / 15),
        "The MIT-License and the Apache\nLicense": (["apache", "mit"], 1),
        "Licensed under CC BY-NC 4.0.": (["cc-by-nc"], 1),
        "Released under the same license, all rights waived. Submit licenses.": ([], 0),
        None: ([], 0),
    }
    result = scan_licenses(documents(spark, enumerate(cases))).orderBy("doc_id")
    assert [(row.labels, row.score) for row in result.collect()] == list(cases.values())


def test_handles_empty_input_and_rejects_single_word_template(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [("short", "word")])
