"""Text processing queries over a folder of Parquet tables: ``documents``, ``labels``, ``benchmark`` and ``pages``.

Vocabulary files are loaded from the directory set in the TOKENIZER_DIR environment variable.
"""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    expr,
    length,
    lower,
    lpad,
    sha1,
    sha2,
    size,
    sort_array,
)

from tallyhouse.llm import (
    decontamination,
    licenses,
    line_dedup,
    pseudonyms,
    quality_rules,
    simhash,
    warc,
)
from tallyhouse.llm.sentence_pieces import SentencePieceTokenizer
from tallyhouse.llm.token_counts import Tokenizer, count_tokens
from tallyhouse.llm.word_lists import learn_indicator_words
from tallyhouse.sources import files
from tallyhouse.sources.extracts import read_table, table_path
from tallyhouse.sources.scratch import scratch_folder

KEY_SETTING = "spark.tallyhouse.pseudonym.secret"
CACHE_SETTING = "spark.tallyhouse.tokenCache.dir"
CONTEXT_TOKENS = 2048

_DEMO_KEY = "a public key for trial runs"


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _resolve_vocabulary_path(filename: str) -> str:
    folder = os.environ["TOKENIZER_DIR"]
    return files.join(
        folder if "://" in folder else f"file://{os.path.abspath(folder)}", filename
    )


def _count(array_col: str) -> Column:
    return size(array_col).cast("long")


def load_standard_sentencepiece(spark: SparkSession) -> SentencePieceTokenizer:
    """Load the SentencePiece tokenizer used by the built-in jobs."""
    return SentencePieceTokenizer(
        spark, _resolve_vocabulary_path("piece_bpe_32k.model")
    )


def build_standard_rules(spark: SparkSession, folder: str) -> list[quality_rules.Rule]:
    """Return the standard quality rules, plus a toxic-word blocklist learned from ``labels`` if that table exists.

    To allow for quotations, a text may contain one blocklisted word, or one per hundred words if that is more.
    """
    rules = list(quality_rules.STANDARD_RULES)
    if files.exists(spark, table_path(folder, "labels")):
        toxic_words = learn_indicator_words(
            _read_documents(spark, folder), read_table(spark, folder, "labels"), "toxic"
        )
        rules.append(
            quality_rules.blocked_words(toxic_words, allowed=1, allowed_share=0.01)
        )
    return rules


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret key in the ``KEY_SETTING`` session config."""
    secret_key = spark.conf.get(KEY_SETTING, _DEMO_KEY)
    if secret_key == _DEMO_KEY:
        warnings.warn(
            f"{KEY_SETTING} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    docs = pseudonyms.pseudonymize(_read_documents(spark, folder), secret_key.encode())
    return docs.select(
        "doc_id", "text", _count("pii_spans").alias("n_pii"), "pii_spans"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each document's lines that are near-duplicates of an earlier line in the corpus."""
    docs = line_dedup.deduplicate_lines(_read_documents(spark, folder))
    return docs.select(
        "doc_id",
        "text",
        "n_lines",
        _count("removed_lines").alias("n_removed"),
        "removed_lines",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens in each document. Token counts are cached across runs if ``CACHE_SETTING`` is set."""
    tokenizer = Tokenizer(
        spark, _resolve_vocabulary_path("word_bpe_49k.json"), ignores_spacing=True
    )
    cache_dir = spark.conf.get(CACHE_SETTING, None) or scratch_folder(
        spark, "token-cache"
    )
    counts_df = count_tokens(_read_documents(spark, folder), tokenizer, cache_dir)
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document with SentencePiece and check whether the token IDs decode to the original text."""
    docs = load_standard_sentencepiece(spark).encode(
        _read_documents(spark, folder), verify=True
    )
    return docs.select(
        "doc_id", _count("token_ids").alias("n_tokens"), "token_ids", "round_trip"
    )


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licenses from explicit mentions (the base labels) and from license notices."""
    return licenses.scan_licenses(_read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        _count("places").alias("n_base"),
        array_min("places.first_word").alias("first_word"),
        array_max("places.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("places.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Report benchmark contamination per document: the overlapping word count, matched items and spans."""
    return decontamination.find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "spans",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's base metrics, whether it fails the base checks, and whether it passes the full cascade."""
    docs = _read_documents(spark, folder)
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    cascade = quality_rules.plan_cascade(docs, build_standard_rules(spark, folder))
    evaluated_df = quality_rules.evaluate_quality(docs, cascade, metric_names)
    base_failed = expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    return evaluated_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to new WARC archives and read back each page's full payload size, digest and record metadata."""
    pages_df = read_table(spark, folder, "pages")
    archive_dir = files.join(scratch_folder(spark, "warc"), "archives")
    warc.write_archives(pages_df, archive_dir)
    summary_cols = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records_df = warc.read_archives(spark, archive_dir).withColumns(summary_cols)
    records_df = records_df.select(
        "page_id", "record_type", "record_id", "refers_to", *summary_cols
    )
    id_type = pages_df.select("page_id").schema[0].dataType
    return warc.resolve_revisits(records_df, list(summary_cols)).select(
        col("page_id").cast(id_type),
        *summary_cols,
        "record_type",
        col("original_page_id").cast(id_type).alias("refers_to"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(
        _read_documents(spark, folder), shingle_words=3, max_distance=3
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
