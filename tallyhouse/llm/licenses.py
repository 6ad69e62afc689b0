"""Detect license notices in documents using an exact containment join between text blocks and templates.

Blocks and templates are sets of tokens, where each token is a word bigram. A block matches a template if it contains
a given fraction of the template's tokens. With tokens ordered by block frequency across the corpus, a matching block
must contain one of the template's rarest tokens (prefix filter), enough template tokens in total (length filter), and
enough of them after the first shared token (positional filter). Candidates are then verified against the full sets.
"""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import compress, count, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    col,
    collect_list,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallyhouse.llm.documents import expand_struct, folded_words, whole_text
from tallyhouse.llm.workers import make_arrow_udf
from tallyhouse.sources.scratch import materialize

# Maps phrases that name a license to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, text) pairs covering the names and best-known sentences of public licenses.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "www.apache.org/licenses/LICENSE-2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0"),
    ("gpl", "licensed under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl", "Mozilla Public License"),
    ("proprietary", "All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_MIN_STRIDE = 32
# Every task holds the template vocabulary in memory. All common licenses combined stay well below this limit.
_MAX_TEMPLATE_TOKENS = 1_000_000

_Token = tuple[bytes, bytes]


def _build_text_parser(
    vocabulary: Mapping[_Token, int], phrases: Mapping[str, str], stride: int
) -> Callable[[str], tuple]:
    """Build a parser that returns a text's word count, its phrase matches and the template tokens in each block."""
    phrase_patterns = [
        (b" ".join([b"", *folded_words(phrase), b""]), label)
        for phrase, label in phrases.items()
    ]

    def parse_text(text: str) -> tuple:
        words = folded_words(text)
        normalized_text = b" ".join([b"", *words, b""])
        phrase_matches = []
        for pattern, label in phrase_patterns:
            word_index = prev_offset = 0
            offset = normalized_text.find(pattern)
            while offset >= 0:
                word_index = word_index + normalized_text.count(
                    b" ", prev_offset, offset
                )
                prev_offset = offset
                phrase_matches.append((word_index, label))
                offset = normalized_text.find(pattern, offset + 1)
        blocks: dict[int, set[int]] = {}
        for word_index in compress(
            count(), map(vocabulary.__contains__, pairwise(words))
        ):
            for block_index in {max(word_index // stride - 1, 0), word_index // stride}:
                blocks.setdefault(block_index * stride, set()).add(
                    vocabulary[words[word_index], words[word_index + 1]]
                )
        return (
            len(words),
            phrase_matches,
            [(first_word, list(tokens)) for first_word, tokens in blocks.items()],
        )

    return parse_text


def _rank_tokens_by_rarity(blocks: DataFrame, num_tokens: int) -> list[int]:
    """Return each template token's frequency rank, rarest first. Collects at most one count per token."""
    counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    tokens_by_frequency = sorted(
        range(num_tokens), key=lambda token: counts.get(token, 0)
    )
    return sorted(range(num_tokens), key=tokens_by_frequency.__getitem__)


def _match_templates(
    blocks: DataFrame,
    labels: Sequence[str],
    token_sets: Sequence[set[int]],
    threshold: float,
) -> DataFrame:
    """Return one row per (block, template) pair whose containment meets the threshold."""
    spark = blocks.sparkSession
    min_containment = Fraction(threshold).limit_denominator(10**6)
    ranks = _rank_tokens_by_rarity(blocks, len(set().union(*token_sets)))
    columns = {
        "template": range(len(token_sets)),
        "label": labels,
        "wanted": [sorted(ranks[token] for token in tokens) for tokens in token_sets],
        "overlap": [math.ceil(min_containment * len(tokens)) for tokens in token_sets],
    }
    templates = spark.createDataFrame(pa.table(columns))
    prefix = F.slice("wanted", 1, size("wanted") - col("overlap") + 1)
    prefix_index = templates.select(
        "template", "overlap", explode(prefix).alias("token")
    )

    ranked_tokens = sort_array(transform("tokens", lambda token: col("ranks")[token]))
    blocks = blocks.withColumn(
        "ranks", spark.createDataFrame(pa.table({"ranks": [ranks]})).scalar()
    )
    blocks = blocks.select("row_id", "first_word", ranked_tokens.alias("tokens"))
    probes = blocks.select("*", posexplode_outer("tokens").alias("position", "token"))
    length_filter = size("tokens") >= col("overlap")
    positional_filter = size("tokens") - col("position") >= col("overlap")
    candidates = probes.join(broadcast(prefix_index), "token").filter(
        length_filter & positional_filter
    )

    # Keep each pair only at its first shared token, which deduplicates pairs without a shuffle.
    shared_tokens = array_intersect("tokens", "wanted")
    verified = candidates.join(broadcast(templates.drop("overlap")), "template")
    verified = verified.filter(
        (shared_tokens[0] == col("token")) & (size(shared_tokens) >= col("overlap"))
    )
    containment = (size(shared_tokens) / size("wanted")).alias("containment")
    return verified.select(
        "row_id", struct("first_word", "template", "label", containment).alias("match")
    )


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
) -> DataFrame:
    """Scan each row for licenses and return ``doc_id``, ``n_words``, ``places``, ``matches``, ``labels`` and ``score``.

    Text is tokenized with ``folded_words``, and word indexes are zero-based. ``places`` holds the first word index
    and label of each occurrence of one of the ``phrases``. ``matches`` holds the blocks that contain at least
    ``threshold`` of a template, each with its first word index, the template's index and label, and the containment.
    ``labels`` is the sorted union of the labels in both. Blocks are twice as long as the longest template (at least
    64 words) and overlap by half, so a notice always fits in a single block regardless of line wrapping. ``score``
    is 1 if a phrase matches, otherwise the highest containment, or 0 if nothing matches.

    Null or empty text has no words. Rows with null IDs and duplicate rows each produce an output row. Other input
    columns are ignored.
    """
    labels, token_lists = zip(
        *((label, list(pairwise(folded_words(text)))) for label, text in templates)
    )
    if not (
        0 < threshold <= 1 and all(token_lists) and all(map(folded_words, phrases))
    ):
        raise ValueError(
            "the threshold must lie in (0, 1], a template needs two words and a phrase needs one"
        )
    if sum(map(len, token_lists)) > _MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"scan for templates of more than {_MAX_TEMPLATE_TOKENS} words in several calls"
        )
    vocabulary: dict[_Token, int] = {}
    token_sets = [
        {vocabulary.setdefault(token, len(vocabulary)) for token in tokens}
        for tokens in token_lists
    ]
    stride = max(_MIN_STRIDE, *map(len, token_lists))

    result_schema = (
        "n_words long, places array<struct<first_word: long, label: string>>, "
        "blocks array<struct<first_word: long, tokens: array<int>>>"
    )
    parse_udf = make_arrow_udf(
        docs.sparkSession,
        result_schema,
        lambda: _build_text_parser(vocabulary, phrases, stride),
    )
    df = docs.select("doc_id", expand_struct(parse_udf(whole_text())))
    df = materialize(df.withColumn("row_id", monotonically_increasing_id()))
    matches = _match_templates(
        df.select("row_id", inline("blocks")), labels, token_sets, threshold
    )
    df = df.join(
        matches.groupBy("row_id").agg(collect_list("match").alias("matches")),
        "row_id",
        "left",
    )
    df = df.withColumns(
        {"places": sort_array("places"), "matches": sort_array(nvl("matches", array()))}
    )

    matched_labels = sort_array(array_union("places.label", "matches.label"))
    score = when(size("places") > 0, 1.0).otherwise(
        nvl(array_max("matches.containment"), lit(0.0))
    )
    return df.select(
        "doc_id",
        "n_words",
        "places",
        "matches",
        matched_labels.alias("labels"),
        score.alias("score"),
    )
