"""Remove near-duplicate lines across a corpus using an exact set-similarity join.

Each line is treated as a set of words. With words ordered rarest first, two similar lines must share one of their
first few words (prefix filter), share it early enough for the rest to overlap (positional filter), and have similar
sizes (length filter); see Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Two more
filters also prune without false negatives: a 128-bit parity bitmap of each set (Sandes et al., 2020), and extended
prefixes for long lines, which must then share several words (Wang et al., 2012). The remaining candidates are
verified against the actual words.

One earlier match is enough to remove a line, so the pairs within a near-duplicate cluster are never enumerated:

1. Exact duplicates are merged, map-side where possible.
2. A semi join, which stops at the first match, prunes prefix words that produce no candidates.
3. The remaining lines are compared with growing batches of earlier lines. A line with a verified match skips
   later batches.

Only built-in Spark functions are used.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode_outer,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.documents import (
    document_key,
    expand_struct,
    pack_columns,
    whole_text,
)
from tallyhouse.operators.joins import join_on, join_salted
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpoint, materialize, materialize_result

# A token is a word's hash with its frequency level in the high bits, so that rare words sort first. Hash
# collisions only let more candidates through the filters.
_HASH_BITS = 32
_LEVELS_PER_DOUBLING = 2
# Words in over 2**16 lines bypass the semi join check, since the join cannot split a hot key across tasks.
_FREQUENT_TOKEN = (16 * _LEVELS_PER_DOUBLING) << _HASH_BITS
_OVERLAP_PER_SHARED_TOKEN = 48
_BATCH_GROWTH_FACTOR = 32
_LINES_PER_SALT = 256
_RESULT_COLUMNS = ("n_lines", "removed_lines")


def _evaluate_once(value: Column) -> Column:
    """Wrap an expression so that Spark does not re-evaluate it at each downstream reference."""
    return explode(array(value))


def _word_set(line: Column) -> Column:
    # Splitting on a single character is twice as fast as on a regex, and few lines contain other whitespace.
    normalized = when(
        line.contains("\t") | line.contains("\r"), regexp_replace(line, "[\t\r]", " ")
    ).otherwise(line)
    return array_remove(array_distinct(split(normalized, " ")), "")


def _floor_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


class _JaccardBounds:
    """Filter bounds for a Jaccard threshold, computed with integer arithmetic so rounding cannot drop a match."""

    def __init__(self, threshold: float) -> None:
        if not 0.001 <= threshold <= 1:
            raise ValueError("the threshold must lie between 0.001 and 1")
        self._part, self._whole = (
            Fraction(threshold).limit_denominator(1000).as_integer_ratio()
        )

    def _least_overlap(self, size: Column) -> Column:
        return _floor_div(size * self._part + self._whole - 1, self._whole)

    def shared_tokens(self, size: Column) -> Column:
        """Return the number of prefix tokens a set must share with any similar set of equal or greater size."""
        return 1 + _floor_div(self._least_overlap(size) - 1, _OVERLAP_PER_SHARED_TOKEN)

    def prefix_length(self, size: Column) -> Column:
        """Return the number of rarest tokens needed to cover the ``shared_tokens`` (prefix filter)."""
        return size - self._least_overlap(size) + self.shared_tokens(size)

    def largest_partner(self, size: Column, position: Column) -> Column:
        """Return the maximum size of a similar set sharing the token at ``position`` (length and positional filters)."""
        overlap = least(size, size - position + self.shared_tokens(size) - 1)
        return _floor_div(overlap * (self._part + self._whole), self._part) - size

    def allows(self, hamming_distance: Column, total_size: Column) -> Column:
        """Check whether two sets meet the threshold, given their Hamming distance and the sum of their sizes."""
        return hamming_distance * (self._whole + self._part) <= total_size * (
            self._whole - self._part
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Explode documents into one row per ``line``, with its document key and line number in ``place``."""
    texts = docs.select(document_key().alias("document"), whole_text().alias("text"))
    lines = texts.select(
        "document", posexplode_outer(split("text", "\n")).alias("line_no", "line")
    )
    return lines.select(struct("document", "line_no").alias("place"), "line")


def _get_distinct_lines(docs: DataFrame) -> DataFrame:
    """Return the first occurrence (``place``) and hashed ``words`` of each distinct non-blank line."""
    word_hashes = _evaluate_once(
        transform(_word_set(col("line")), lambda word: F.hash(word))
    )
    lines = (
        _explode_lines(docs)
        .withColumn("digest", xxhash64("line"))
        .withColumn("words", word_hashes)
    )
    distinct_lines = (
        lines.filter(F.size("words") > 0)
        .groupBy("digest", "words")
        .agg(F.min("place").alias("place"))
    )
    return distinct_lines.select(
        monotonically_increasing_id().alias("line_id"), "place", "words"
    )


def _build_frequency_sketch(lines: DataFrame, num_counters: int) -> DataFrame:
    """Build a single fixed-size array holding the log-scaled line frequency of each word hash bucket."""
    buckets = lines.select(explode("words").alias("word")).select(
        col("word").bitwiseAND(num_counters - 1).alias("id")
    )
    counts = (
        buckets.groupBy("id")
        .count()
        .union(lines.sparkSession.range(num_counters).withColumn("count", lit(1)))
    )
    levels = counts.groupBy("id").agg(
        floor(log2(F.max("count")) * _LEVELS_PER_DOUBLING).alias("level")
    )
    entries = sort_array(collect_list(col("id") * 128 + col("level")))
    return levels.agg(transform(entries, lambda entry: (entry % 128).cast("tinyint")))


def _build_prefix_postings(
    lines: DataFrame, bounds: _JaccardBounds, num_counters: int
) -> DataFrame:
    """Build one posting per prefix ``token``, with its ``position`` and the line's ``size`` and two-part bitmap."""

    def to_token(word_hash: Column) -> Column:
        level = col("levels")[word_hash.bitwiseAND(num_counters - 1)].cast("long")
        # Tokens are never null, but Spark only uses a primitive sort if the array's element type is non-nullable.
        return coalesce(shiftleft(level, _HASH_BITS) + word_hash, lit(0).cast("long"))

    def build_parity_bitmap(get_bit: Callable[[Column], Column]) -> Column:
        def toggle_bit(bitmap: Column, word_hash: Column) -> Column:
            # The shift uses only the lowest six bits of the hash.
            return bitmap.bitwiseXOR(
                call_function("shiftleft", get_bit(word_hash).cast("long"), word_hash)
            )

        return aggregate("words", lit(0).cast("long"), toggle_bit)

    size = F.size("words").cast("long")
    # The levels column is referenced only once, so Spark inlines the lookup instead of copying the array into each row.
    signatures = lines.withColumn(
        "levels", _build_frequency_sketch(lines, num_counters).scalar()
    ).select(
        "line_id",
        size.alias("size"),
        build_parity_bitmap(lambda _: lit(1)).alias("both"),
        build_parity_bitmap(
            lambda word_hash: shiftrightunsigned(word_hash, _HASH_BITS - 1)
        ).alias("high"),
        F.slice(
            sort_array(transform("words", to_token)), 1, bounds.prefix_length(size)
        ).alias("prefix"),
    )
    low = col("both").bitwiseXOR(col("high")).alias("low")
    return signatures.select(
        "line_id",
        "size",
        low,
        "high",
        posexplode_outer("prefix").alias("position", "token"),
    )


def _passes_candidate_filters(bounds: _JaccardBounds) -> Column:
    """Check whether two postings of a token, ``one`` and ``other``, pass the bitmap, length and positional filters."""
    size = col("one.size")
    other_size = col("other.size")
    low_diff, high_diff = (
        bit_count(col(f"one.{half}").bitwiseXOR(col(f"other.{half}")))
        for half in ("low", "high")
    )
    return (
        bounds.allows(low_diff + high_diff, size + other_size)
        & (other_size <= bounds.largest_partner(size, col("one.position")))
        & (size <= bounds.largest_partner(other_size, col("other.position")))
    )


def _filter_candidate_postings(
    postings: DataFrame, bounds: _JaccardBounds
) -> DataFrame:
    """Keep the postings that may match another line, earlier or later. Both sides of the self-join share one shuffle."""

    def join_key(side: str) -> Column:
        token = col(f"{side}.token")
        return coalesce(
            when(token < _FREQUENT_TOKEN, token), xxhash64(token, f"{side}.line_id")
        )

    is_candidate = _passes_candidate_filters(bounds) & expr(
        "one.line_id != other.line_id"
    )
    condition = (join_key("one") == join_key("other")) & (
        is_candidate | (col("one.token") >= _FREQUENT_TOKEN)
    )
    return postings.alias("one").join(postings.alias("other"), condition, "semi")


def _get_candidate_lines(
    candidate_postings: DataFrame, lines: DataFrame, docs: DataFrame
) -> DataFrame:
    """Return each candidate ``line`` with its ``postings`` and the length of its longest posting list (``crowd``)."""
    hot_tokens = (
        candidate_postings.groupBy("token")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") >= _BATCH_GROWTH_FACTOR)
    )
    postings = join_salted(
        candidate_postings, hot_tokens, ["token"], "left", col("line_id")
    ).repartition("line_id")
    candidates = postings.groupBy("line_id").agg(
        collect_list(struct("token", "position", "size", "low", "high")).alias(
            "postings"
        ),
        F.max(nvl("crowd", lit(1))).alias("crowd"),
    )
    candidates_with_location = candidates.join(
        lines.select("line_id", "place"), "line_id"
    )
    return candidates_with_location.join(_explode_lines(docs), "place").dropDuplicates(
        ["place"]
    )


def _match_lines(
    later: DataFrame, earlier: DataFrame, bounds: _JaccardBounds, num_salts: int
) -> DataFrame:
    """Return the ``place`` of each line in ``later`` that is similar to a preceding line in ``earlier``."""
    later = later.withColumn("salt", pmod(F.hash("line_id"), lit(num_salts)))
    earlier = earlier.withColumn("salt", explode(sequence(lit(0), lit(num_salts - 1))))
    probes, prefix_index = (
        side.select("line_id", "place", "salt", inline("postings"))
        for side in (later, earlier)
    )
    condition = expr(
        "one.token = other.token AND one.salt = other.salt"
    ) & _passes_candidate_filters(bounds)
    token_matches = probes.alias("one").join(
        prefix_index.alias("other"), condition & expr("other.place < one.place")
    )

    min_shared = bounds.shared_tokens(least("one.size", "other.size")).alias("needed")
    pairs = token_matches.groupBy(
        "one.line_id", col("other.line_id").alias("other_id"), "one.salt", min_shared
    ).count()
    pairs = pairs.filter("count >= needed").join(
        later.select("line_id", "place", "line"), "line_id"
    )
    pairs = join_on(
        pairs,
        earlier.selectExpr("line_id AS other_id", "salt", "line AS other"),
        ["other_id", "salt"],
    )
    word_sets = struct(
        _word_set(col("line")).alias("words"),
        _word_set(col("other")).alias("other_words"),
    )
    total_size = F.size("words").cast("long") + F.size("other_words")
    hamming_distance = total_size - 2 * F.size(array_intersect("words", "other_words"))
    return (
        pairs.select("place", expand_struct(word_sets))
        .filter(bounds.allows(hamming_distance, total_size))
        .select("place")
        .distinct()
    )


def _find_duplicate_lines(candidates: DataFrame, bounds: _JaccardBounds) -> DataFrame:
    """Return the ``place`` of each line that is a near duplicate of an earlier line.

    The final batch compares all unmatched lines with all lines, so the result does not depend on the preceding
    batches. Those sample the earlier lines at rates of 1/32, 1/1024 and so on, smallest sample first, so that a
    line is compared with only a few of its duplicates instead of all of them.
    """
    matches: list[DataFrame] = []
    for exponent in range(
        int(
            math.log(
                candidates.agg(F.max("crowd")).first()[0] or 1, _BATCH_GROWTH_FACTOR
            )
        ),
        -1,
        -1,
    ):
        stride = _BATCH_GROWTH_FACTOR**exponent
        eligible = candidates.filter(col("crowd") >= stride)
        unmatched = (
            eligible.join(reduce(DataFrame.union, matches), "place", "anti")
            if matches
            else eligible
        )
        num_salts = min(
            math.ceil(stride / _LINES_PER_SALT),
            shuffle_partitions(candidates.sparkSession),
        )
        matches.append(
            materialize(
                _match_lines(
                    unmatched,
                    eligible.filter(xxhash64("line_id") % stride == 0),
                    bounds,
                    num_salts,
                )
            )
        )
    return reduce(DataFrame.union, matches)


def _get_retained_lines(
    docs: DataFrame, bounds: _JaccardBounds, num_counters: int
) -> DataFrame:
    """Return the numbers of the non-blank lines that match no earlier line, for each document that has any."""
    lines = checkpoint(_get_distinct_lines(docs))
    candidate_postings = materialize(
        _filter_candidate_postings(
            _build_prefix_postings(lines, bounds, num_counters), bounds
        )
    )
    matches = _find_duplicate_lines(
        checkpoint(_get_candidate_lines(candidate_postings, lines, docs)), bounds
    )
    matches = matches.select("place.document", col("place.line_no").alias("matched"))
    line_numbers = (
        lines.select("place.*")
        .unionByName(matches, allowMissingColumns=True)
        .repartition("document")
    )
    retained_numbers = array_except(collect_list("line_no"), collect_list("matched"))
    return line_numbers.groupBy("document").agg(retained_numbers.alias("firsts"))


def _rewrite_documents(
    docs: DataFrame, packed_row: Column, threshold: float, counter_bits: int
) -> DataFrame:
    bounds = _JaccardBounds(threshold)
    retained_lines = materialize_result(
        docs.sparkSession, lambda: _get_retained_lines(docs, bounds, 2**counter_bits)
    )
    df = join_on(
        docs.select(packed_row, document_key().alias("document")),
        retained_lines,
        ["document"],
        "left",
    )
    df = df.withColumn("lines", _evaluate_once(split(whole_text("row.text"), "\n")))
    line_numbers = sequence(lit(0), F.size("lines") - 1)
    duplicate_or_blank = coalesce(array_except(line_numbers, "firsts"), line_numbers)
    df = df.withColumn(
        "removed_lines",
        F.filter(
            duplicate_or_blank, lambda line_no: col("lines")[line_no].rlike("[^ \t\r]")
        ),
    )
    output_lines = transform(
        array_except(line_numbers, "removed_lines"),
        lambda line_no: col("lines")[line_no],
    )
    text = when(F.size("removed_lines") > 0, array_join(output_lines, "\n")).otherwise(
        col("row.text")
    )
    n_lines = F.size("lines").cast("long")
    return df.select(
        col("row").withField("text", text).alias("row"),
        n_lines.alias("n_lines"),
        "removed_lines",
    )


def deduplicate_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 18
) -> DataFrame:
    """Remove lines from ``text`` whose word-level Jaccard similarity to an earlier line is at least ``threshold``.

    Lines are split on line feeds. Words are case-sensitive and split on spaces, tabs and carriage returns. Lines
    are ordered by ``doc_id`` and then by line number, and an earlier line counts as a match even if it is itself
    removed. The result adds ``n_lines`` (the original line count) and ``removed_lines`` (zero-based line numbers).

    Blank lines are always kept. Null text stays null and counts as one blank line, and a document that loses all
    its lines is kept with empty text. Null IDs sort first, and texts that share an ID are ordered by their hash.
    Rows with the same ID and text are treated as one document and get the same result. Existing columns with the
    same names as the result columns are replaced.

    Corpus-wide word frequencies are estimated with ``2**counter_bits`` hashed counters, which only affects speed.
    """
    return _rewrite_documents(
        docs, pack_columns(docs, _RESULT_COLUMNS), threshold, counter_bits
    ).select("row.*", *_RESULT_COLUMNS)


def drop_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, counter_bits: int = 18
) -> DataFrame:
    """Deduplicate ``text`` as ``deduplicate_lines`` does, without adding or changing any other columns."""
    return _rewrite_documents(docs, pack_columns(docs), threshold, counter_bits).select(
        "row.*"
    )
