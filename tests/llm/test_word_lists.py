"""Tests for indicator word learning. Inline texts and labels are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyhouse.llm.word_lists import learn_indicator_words
from tallyhouse.sources.extracts import read_table
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import values

CLEAN_DOCS = [(doc_id, f"plain talk n{doc_id}") for doc_id in range(100, 200)]
OFFENSIVE_DOCS = [
    (1, "plain OAF, dolt"),
    (2, "talk oaf dolt"),
    (3, "oaf! dolt! lout!"),
    (4, "plain oaf lout"),
]


def make_labels(spark, flagged, clean):
    rows = [
        *((doc_id, 1) for doc_id, _ in flagged),
        *((doc_id, 0) for doc_id, _ in clean),
        (100, None),
    ]
    return spark.createDataFrame(rows, "doc_id long, rude int").withColumn(
        "text", lit("a clashing column")
    )


def test_words_in_at_least_three_flagged_texts_are_ranked_by_score(spark):
    duplicates = [(doc_id, "one text in many copies") for doc_id in range(10, 20)]
    docs = documents(
        spark,
        [*OFFENSIVE_DOCS, *duplicates, *CLEAN_DOCS, *EDGE_CASE_ROWS],
        "rude",
        "word",
        "is_flagged",
    )
    labels = make_labels(
        spark,
        [*OFFENSIVE_DOCS, *duplicates, *EDGE_CASE_ROWS[:5]],
        [*CLEAN_DOCS, OFFENSIVE_DOCS[0], *EDGE_CASE_ROWS[5:]],
    )
    assert learn_indicator_words(docs, labels, "rude", clean_share=0.001) == [
        "oaf",
        "dolt",
    ]


def test_flagged_near_duplicates_do_not_blocklist_common_words(spark):
    near_duplicates = [(doc_id, f"oaf talk variant{doc_id}") for doc_id in range(60)]
    docs = documents(spark, [*near_duplicates, *CLEAN_DOCS])
    labels = make_labels(spark, near_duplicates, CLEAN_DOCS)
    assert learn_indicator_words(docs, labels, "rude", lift=0.5, clean_share=0.01) == [
        "oaf"
    ]


@pytest.mark.parametrize(("flagged", "clean"), [([], []), (OFFENSIVE_DOCS, [])])
def test_learns_no_words_without_both_classes(spark, flagged, clean):
    assert (
        learn_indicator_words(
            documents(spark, [*flagged, *clean]),
            make_labels(spark, flagged, clean),
            "rude",
        )
        == []
    )


def test_quality_rules_drop_toxic_and_keep_clean_held_out_documents(
    spark, sample_data, tmp_path
):
    texts, labels = (
        pq.read_table(sample_data / "sf0.1" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    holdout_size = len(labels) // 3
    pq.write_table(texts, tmp_path / "documents.parquet")
    docs = read_table(spark, str(tmp_path), "documents")
    well_formed_ids = values(
        corpus_pipeline.quality_rules(spark, docs, str(tmp_path)), "doc_id"
    )
    pq.write_table(labels.slice(holdout_size), tmp_path / "labels.parquet")
    retained_ids = values(
        corpus_pipeline.quality_rules(spark, docs, str(tmp_path)), "doc_id"
    )
    held_out = [
        row
        for row in labels.slice(0, holdout_size).to_pylist()
        if row["doc_id"] in well_formed_ids
    ]
    clean, toxic = (
        [row["doc_id"] in retained_ids for row in held_out if row["toxic"] == label]
        for label in (0, 1)
    )
    assert sum(clean) >= 0.995 * len(clean) and sum(toxic) <= 0.1 * len(toxic)
