"""Word lists for the quality rules, learned from labelled documents so that the rules work in any language."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, desc, explode, expr, xxhash64

from tallyhouse.llm.documents import folded_words, whole_text
from tallyhouse.llm.workers import make_arrow_udf
from tallyhouse.sources.scratch import materialize_result

_MIN_DOCUMENTS = 3


def _count_document_frequencies(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Count the distinct ``flagged`` and ``clean`` texts in the sample that contain each ``word``."""
    flags = labels.select(
        "doc_id", col(label_col).cast("boolean").alias("is_flagged")
    ).dropna()
    flags = flags.groupBy("doc_id").agg(bool_or("is_flagged").alias("is_flagged"))
    sample = flags.orderBy(xxhash64("doc_id")).limit(sample_size)
    texts = docs.select("doc_id", whole_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    texts = texts.groupBy("text").agg(bool_or("is_flagged").alias("is_flagged"))
    words_udf = make_arrow_udf(
        docs.sparkSession,
        "array<string>",
        lambda: lambda text: list(set(folded_words(text))),
    )
    tokens = texts.select("is_flagged", explode(words_udf("text")).alias("word"))
    return tokens.groupBy("word").agg(
        expr("count_if(is_flagged) flagged"), expr("count_if(NOT is_flagged) clean")
    )


def learn_indicator_words(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    sample_size: int = 10_000,
    lift: float = 20,
    clean_share: float = 0.0005,
    max_words: int = 10_000,
) -> list[str]:
    """Return the ``folded_words`` that predict the ``label_col`` flag in ``labels``, strongest first.

    Training uses the full text of at most ``sample_size`` labelled ids. A word must occur in at least three flagged
    texts and be ``lift`` times as frequent there as in clean texts. The list is truncated at ``max_words``, or before
    it exceeds ``clean_share`` of the word occurrences in clean texts, so near-duplicates of one flagged text cannot
    add common vocabulary to it.

    Labels with a null id or value are dropped, and null texts have no words. Duplicate texts count once and are
    flagged if any of their labels is set. Other columns are ignored. The list is empty unless both classes are present.
    """
    counts = materialize_result(
        docs.sparkSession,
        lambda: _count_document_frequencies(docs, labels, label_col, sample_size),
    )
    n_flagged, n_clean = counts.agg(F.sum("flagged"), F.sum("clean")).first()
    if not (n_flagged and n_clean):
        return []
    # Apply add-one smoothing to the clean counts, since absence from a sample is weak evidence.
    odds = counts.filter(col("flagged") >= _MIN_DOCUMENTS).withColumn(
        "odds", expr("flagged / (clean + 1)")
    )
    top_words = (
        odds.filter(col("odds") >= lift * n_flagged / n_clean)
        .orderBy(desc("odds"), "word")
        .take(max_words)
    )
    cumulative_clean = accumulate(row.clean + 1 for row in top_words)
    return [
        row.word
        for row, coverage in zip(top_words, cumulative_clean)
        if coverage <= clean_share * n_clean
    ]
