"""Detect benchmark questions and answers in documents using an Aho-Corasick automaton.

Both sides are normalized to space-delimited ``folded_words``, so case, punctuation and line breaks do not hide
contamination. The automaton holds every benchmark n-gram and scans each text in a single pass, regardless of the
number of n-grams. Matches are mapped back to offsets in the original text.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import (
    document_key,
    expand_struct,
    folded_words,
    pack_columns,
    whole_text,
    word_spans,
)
from tallyhouse.llm.workers import make_arrow_udf
from tallyhouse.operators.joins import join_on
from tallyhouse.sources.scratch import materialize

WINDOW_WORDS = 10
# An automaton takes about 400 bytes of memory for each byte of benchmark text.
AUTOMATON_TEXT_BYTES = 2**20

_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")
_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, start: long, end: long>>"
)


def _join_words(words: Sequence[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _add_text_offsets(
    text: str, word_ranges: list[tuple[int, int]]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each word range with its start and end offsets in the text. Ranges must be in ascending order."""
    spans, words_consumed = word_spans(text), 0
    for first_word, end_word in word_ranges:
        offsets = list(
            islice(spans, first_word - words_consumed, end_word - words_consumed)
        )
        words_consumed = end_word
        yield first_word, end_word, offsets[0][0], offsets[-1][1]


def _build_scanner(
    items: Iterable[tuple[str | None, str]], window: int
) -> Callable[[str], tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = folded_words(text)
        for first_word in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[_join_words(words[first_word : first_word + window])].add(
                item_id
            )
    automaton = ahocorasick.Automaton()
    for ngram, item_ids in item_ids_by_ngram.items():
        automaton.add_word(ngram, (ngram.count(" ") - 1, frozenset(item_ids - {None})))
    automaton.make_automaton()

    def scan(text: str) -> tuple:
        words = folded_words(text)
        normalized_text = _join_words(words)
        word_ranges = []
        matched_id_sets = set()
        end_word = prev_match_end = 0
        for match_end, (ngram_length, item_ids) in (
            automaton.iter(normalized_text) if len(automaton) else ()
        ):
            end_word += normalized_text.count(" ", prev_match_end, match_end)
            prev_match_end = match_end
            first_word = end_word - ngram_length
            while word_ranges and first_word <= word_ranges[-1][1]:
                first_word = min(first_word, word_ranges.pop()[0])
            word_ranges.append((first_word, end_word))
            matched_id_sets.add(item_ids)
        return (
            len(words),
            list(frozenset().union(*matched_id_sets)),
            list(_add_text_offsets(text, word_ranges)),
        )

    return scan


def _build_scan_columns(
    benchmark: DataFrame,
    text_columns: Sequence[str],
    window: int,
    automaton_text_bytes: int,
) -> Iterator[Column]:
    """Shard the benchmark and return one document scan expression per shard, each with its own automaton."""
    texts = explode(array(*map(whole_text, text_columns)))
    items = benchmark.select(
        col("item_id").cast("string"), texts.alias("text")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    num_shards = math.ceil(total_bytes / automaton_text_bytes)
    spark = benchmark.sparkSession

    def build_shard_scan(shard: int) -> Column:
        rows = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).collect()
        broadcast_items = spark.sparkContext.broadcast([tuple(row) for row in rows])
        result_schema = f"n_words long, item_ids array<string>, spans {_SPANS_SCHEMA}"
        return make_arrow_udf(
            spark, result_schema, lambda: _build_scanner(broadcast_items.value, window)
        )(whole_text())

    return map(build_shard_scan, range(num_shards))


def _merge_spans(spans: Column) -> Column:
    """Sort spans in ascending order and merge overlapping or adjacent ones."""

    def merge_span(acc: Column, span: Column) -> Column:
        last_span = try_element_at(acc, lit(-1))
        merged_span = last_span.withField(
            "end_word", greatest(last_span["end_word"], span["end_word"])
        )
        merged_span = merged_span.withField(
            "end", greatest(last_span["end"], span["end"])
        )
        updated_spans = array_append(F.slice(acc, 1, size(acc) - 1), merged_span)
        return when(
            span["first_word"] <= last_span["end_word"], updated_spans
        ).otherwise(array_append(acc, span))

    return aggregate(sort_array(spans), array().cast(_SPANS_SCHEMA), merge_span)


def _merge_additional_hits(scanned: DataFrame, hits: list[DataFrame]) -> DataFrame:
    aggregates = (
        flatten(collect_set(name)).alias(f"more_{name}")
        for name in ("item_ids", "spans")
    )
    additional_hits = reduce(DataFrame.union, hits).groupBy("document").agg(*aggregates)
    item_ids, spans = (
        coalesce(array_union(name, f"more_{name}"), name)
        for name in ("item_ids", "spans")
    )
    return join_on(scanned, additional_hits, ["document"], "left").withColumns(
        {"item_ids": item_ids, "spans": _merge_spans(spans)}
    )


def _scan_documents(
    docs: DataFrame, row_struct: Column, scans: Iterator[Column]
) -> DataFrame:
    doc_key = document_key().alias("document")
    scanned = docs.select(row_struct, doc_key, expand_struct(next(scans)))
    hits = [
        materialize(docs.select(doc_key, expand_struct(scan)).filter(size("spans") > 0))
        for scan in scans
    ]
    return _merge_additional_hits(scanned, hits) if hits else scanned


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids``, ``spans`` and ``contaminated`` to each document.

    The benchmark has ``item_id`` and the given ``text_columns``, such as a question and an answer. Each text is split
    into n-grams of ``window`` words; a shorter text forms a single n-gram. A document word is a hit if it falls within
    a matched n-gram. ``spans`` holds the contiguous ranges of hits, as word indices and text offsets. ``item_ids``
    holds the distinct ids of the matched items, as sorted strings.

    Null and empty texts have no words, on either side. Items with a null id can match but are not listed. Duplicate
    items count once, while duplicate documents are all returned. Result columns overwrite inputs of the same name.

    A benchmark of up to ``automaton_text_bytes`` needs one automaton, one scan and no shuffle. A larger one is
    hash-partitioned into shards of about that size, which need one scan each and produce the same result.
    """
    scanned = _scan_documents(
        docs,
        pack_columns(docs, _RESULT_COLUMNS),
        _build_scan_columns(benchmark, text_columns, window, automaton_text_bytes),
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end_word"] - span["first_word"],
    )
    results = (
        col("n_words"),
        n_hit,
        sort_array("item_ids"),
        col("spans"),
        size("spans") > 0,
    )
    return scanned.select(
        "row.*", *(result.alias(name) for name, result in zip(_RESULT_COLUMNS, results))
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, leaving the columns unchanged."""
    scanned = _scan_documents(
        docs,
        pack_columns(docs),
        _build_scan_columns(benchmark, text_columns, window, automaton_text_bytes),
    )
    return scanned.filter(size("spans") == 0).select("row.*")
