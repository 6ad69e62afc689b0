"""Convert raw documents to token ids for training: filter, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output, and the source table directory. All stages except the
last preserve the input columns. Handling of nulls, ties and duplicate rows is documented on the operator that each
stage calls. All stages accept empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.line_dedup import drop_repeated_lines
from tallyhouse.llm.quality_rules import drop_low_quality
from tallyhouse.llm.queries import load_standard_sentencepiece, build_standard_rules
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.sources.extracts import read_table
from tallyhouse.sources.scratch import materialize_result


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a quality rule flags as low quality or abusive."""
    return drop_low_quality(docs, build_standard_rules(spark, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, keeping every document. Recompute ``n_chars`` if present."""
    deduplicated = drop_repeated_lines(docs, threshold=0.8)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def simhash_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def sentence_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores the text)."""
    return (
        load_standard_sentencepiece(spark)
        .encode(docs, verify=True)
        .withColumn("n_tokens", size("token_ids").cast("long"))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_dedup", simhash_dedup),
    ("decontamination", decontamination),
    ("sentence_pieces", sentence_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
