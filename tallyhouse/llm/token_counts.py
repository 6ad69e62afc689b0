"""Token counts through a cache, so that a text is encoded once for each version of a tokenizer.

The cache is a folder of Parquet files with one subfolder for each tokenizer digest, and a row holds the SHA-256 of
a normalised text and its count. Files are only ever added, so a run that fails or overlaps with another can at
worst store a count twice.
"""

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from tallyhouse.llm.documents import whole_text
from tallyhouse.llm.workers import make_arrow_udf
from tallyhouse.operators.joins import join_salted
from tallyhouse.sources import files
from tallyhouse.sources.scratch import materialize

_CACHE_SCHEMA = "content_digest binary, n_tokens long"
_WORD_CACHE_SIZE = 500_000
_BLOCK_CHARACTERS = 2**16
_PROBE_WORDS = ("It's", "A", "naïve", "test,", "12", "(x)")


def _build_token_counter(
    model: bytes, is_json: bool
) -> Callable[[list[str]], list[int]]:
    """Counts of one text or of several words, by the model's own library, without added tokens, cuts or padding."""
    if not is_json:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda parts: [len(processor.encode(part)) for part in parts]
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(parts: list[str]) -> list[int]:
        # A call costs as much as a word, so all words go in one and their tokens are told apart by offset.
        encoding = tokenizer.encode(" ".join(parts), add_special_tokens=False)
        if len(parts) == 1:
            return [len(encoding)]
        starts = sorted(start for start, _ in encoding.offsets)
        ends = np.cumsum([len(part) + 1 for part in parts]) - 1
        return np.diff(np.searchsorted(starts, ends), prepend=0).tolist()

    return count


def _split_word_blocks(text: str) -> Iterator[list[str]]:
    start = 0
    while (end := text.find(" ", start + _BLOCK_CHARACTERS)) >= 0:
        yield text[start:end].split(" ")
        start = end + 1
    yield text[start:].split(" ")


def _build_per_word_counter(
    count: Callable[[list[str]], list[int]],
) -> Callable[[str], int]:
    known: dict[str, int] = {}

    def count_block(words: list[str]) -> int:
        if len(known) > _WORD_CACHE_SIZE:
            known.clear()
        new = list(set(words).difference(known))
        known.update(zip(new, count(new)))
        return sum(map(known.__getitem__, words))

    return lambda text: sum(map(count_block, _split_word_blocks(text)))


class Tokenizer:
    """A ``.json`` file of the tokenizers library or a SentencePiece model, on any file system that Spark reads.

    Set ``ignores_spacing`` for one to which white space only separates words. Texts that differ in nothing else
    then share a cache entry, and a task encodes each word only once. The claim is tried on a probe text.
    """

    def __init__(
        self, spark: SparkSession, path: str, ignores_spacing: bool = False
    ) -> None:
        model = files.read_bytes(spark, path)
        is_json = path.endswith(".json")
        if ignores_spacing:
            *singly, together = _build_token_counter(model, is_json)(
                [*_PROBE_WORDS, " \t\n\v\f\r ".join(["", *_PROBE_WORDS, ""])]
            )
            if together != sum(singly):
                raise ValueError(f"white space changes the token count of {path}")
        library = tokenizers if is_json else sentencepiece
        version = f"{library.__name__} {library.__version__} {ignores_spacing=}\n"
        self.digest = hashlib.sha256(version.encode() + model).hexdigest()
        self._ignores_spacing = ignores_spacing
        shared = spark.sparkContext.broadcast(model)

        def start() -> Callable[[str], int]:
            count = _build_token_counter(shared.value, is_json)
            return (
                _build_per_word_counter(count)
                if ignores_spacing
                else lambda text: count([text])[0]
            )

        self._count = make_arrow_udf(spark, "long", start)

    def normalised(self, text: Column) -> Column:
        """The text without the differences that cannot change its count."""
        return (
            trim(regexp_replace(text, r"[\t-\r]\s*| \s+", " "))
            if self._ignores_spacing
            else text
        )

    def count(self, normalised: Column) -> Column:
        """The number of tokens in a ``normalised`` text."""
        return self._count(normalised)


def _read_cached_counts(spark: SparkSession, folder: str) -> DataFrame:
    folders = [folder] if files.exists(spark, folder) else []
    stored = spark.read.schema(_CACHE_SCHEMA).parquet(*folders)
    return stored.groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache: str) -> DataFrame:
    """For each row: ``doc_id``, ``n_bytes`` of UTF-8, ``n_tokens``, and whether the count was ``cached`` before.

    Distinct texts that the folder ``cache`` lacks are encoded and appended to it before this returns. If there are
    none, no text is shuffled or leaves the JVM. A null text counts as empty, null ids and repeated rows each get
    their row, and other columns are ignored.
    """
    spark = docs.sparkSession
    folder = files.join(cache, f"tokenizer={tokenizer.digest}")
    content = tokenizer.normalised(whole_text()).alias("content")
    contents = docs.select(
        "doc_id", octet_length(whole_text()).cast("long").alias("n_bytes"), content
    )
    contents = contents.withColumn("content_digest", unhex(sha2("content", 256)))
    digests = materialize(contents.drop("content"))

    wanted = digests.select("content_digest").distinct()
    misses = materialize(
        wanted.join(_read_cached_counts(spark, folder), "content_digest", "anti")
    )
    if not misses.isEmpty():
        texts = contents.dropDuplicates(["content_digest"]).join(
            misses, "content_digest", "semi"
        )
        counted = texts.select(
            "content_digest", tokenizer.count(col("content")).alias("n_tokens")
        )
        counted.write.mode("append").parquet(folder)

    counts = _read_cached_counts(spark, folder).join(
        misses.withColumn("missed", lit(True)), "content_digest", "left"
    )
    rows = join_salted(digests, counts, ["content_digest"], "left", col("doc_id"))
    return rows.select(
        "doc_id", "n_bytes", "n_tokens", isnull("missed").alias("cached")
    )
