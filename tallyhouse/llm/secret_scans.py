"""Secret scanning: regular expressions find candidates, and a random forest filters out false positives.

The forest is trained on labelled findings with MLlib and then compiled to a single SQL expression, so scanning
uses only built-in Spark functions.
"""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    sqrt,
    struct,
    substr,
    transform,
    translate,
    when,
)

from tallyhouse.llm.documents import document_key, whole_text
from tallyhouse.llm.sampling import sample_rows
from tallyhouse.sources.scratch import materialize

_SECRET_NAME_PATTERN = r"(?i:passw(?:or)?d|pwd|secret|token|credential|key)\w{0,20}"
_PEM_LABEL_PATTERN = "[A-Z ]{0,20}PRIVATE KEY-----"
# Patterns for the text preceding an assigned value or a password in a URL.
_PREFIX_PATTERNS = {
    "assignment": _SECRET_NAME_PATTERN
    + r"""["']?[ \t]{0,8}(?::=|=>|[:=])[ \t]{0,8}["']?""",
    "url_password": r"://[^\s/:@]{1,64}:",
}
# Documented formats of well-known credentials.
_CREDENTIAL_PATTERNS = {
    "private_key": rf"-----BEGIN {_PEM_LABEL_PATTERN}(?:[A-Za-z0-9+/=\s]*+-----END {_PEM_LABEL_PATTERN})?",
    "aws_access_key": r"(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "github_token": r"gh[pousr]_[A-Za-z0-9]{36,}+",
    "slack_token": r"xox[abprs]-[A-Za-z0-9-]{10,}+",
    "json_web_token": r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
}
_OPAQUE_TOKEN_PATTERN = (
    r"(?=[\w+/-]{20})(?=[A-Za-z_+/-]*+\d)[\w+/-]++(?!=[^\s=\"',;])={0,2}"
)
_CANDIDATE_PATTERN = "|".join(
    [
        rf"""{_PREFIX_PATTERNS["assignment"]}(?!-----)[^\s"',;]{{6,}}+""",
        rf"{_PREFIX_PATTERNS['url_password']}[^\s/@]++(?=@)",
        rf"(?<![\w-])(?:{'|'.join(_CREDENTIAL_PATTERNS.values())}|(?<![+/]){_OPAQUE_TOKEN_PATTERN})",
    ]
)

# Words common in placeholders, identifiers and prose, but unlikely in randomly generated credentials.
DICTIONARY = tuple("""
    access account admin and api app args auth base build cache change class client code config data default demo
    dummy empty enter env error example fake false field file foo form function get handler hash here hidden host
    index input insert item key list load local login main manager model name new none null number object options
    params pass path placeholder private public read redacted replace request required response result sample secret
    self server service session set settings string test text the this todo token true type undefined update user
    util value version with word your
    """.split())

_CONTEXT_CHARACTERS = 64
_CONTEXT_WORDS = 3
_CHARACTER_CLASSES = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "0": string.digits,
}
_SEQUENTIAL_CHARACTERS = string.ascii_lowercase + " 01234567890"


def find_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Return candidate secrets: ``doc_id``, ``path``, ``start``, ``end``, ``kind``, ``value``, ``before``, ``after``.

    Candidates are credentials in well-known formats, values assigned to names such as "password", passwords in URLs,
    and other long opaque strings. ``before`` and ``after`` hold the surrounding context, stopping at any adjacent
    candidate. ``path_col`` names the column with the document's source path; an omitted or null path becomes empty.

    Null or empty text yields no candidates. Rows are deduplicated by ID, path and text; other columns are ignored.
    """
    source_path = (whole_text(path_col) if path_col else lit("")).alias("path")
    texts_df = docs.select(
        document_key().alias("document"), source_path, whole_text().alias("text")
    )
    texts_df = texts_df.select(
        "*",
        explode(array(regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0))).alias(
            "matches"
        ),
    )
    texts_df = texts_df.filter(size("matches") > 0).withColumn(
        "gaps", explode(array(split("text", _CANDIDATE_PATTERN)))
    )

    def add_context(match: Column, index: Column) -> Column:
        gap = col("gaps")[index]
        context_chars = lit(_CONTEXT_CHARACTERS)
        fields = (
            match,
            length(gap),
            right(gap, context_chars),
            left(col("gaps")[index + 1], context_chars),
        )
        names = "match", "gap", "before", "after"
        return struct(
            index.alias("index"),
            *(field.alias(name) for name, field in zip(names, fields)),
        )

    matches_df = texts_df.select(
        "document", "path", inline(transform("matches", add_context))
    ).distinct()
    running_window = (
        Window.partitionBy("document", "path")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix = regexp_extract("match", f"^(?:{'|'.join(_PREFIX_PATTERNS.values())})", 0)
    matches_df = matches_df.withColumns(
        {
            "end": F.sum(col("gap") + length("match")).over(running_window),
            "lead": prefix,
        }
    )
    value = substr("match", length("lead") + 1)
    kind = coalesce(
        *(
            when(value.rlike(f"^{pattern}"), name)
            for name, pattern in _CREDENTIAL_PATTERNS.items()
        ),
        *(
            when(col("match").rlike(f"^{pattern}"), name)
            for name, pattern in _PREFIX_PATTERNS.items()
        ),
        lit("opaque"),
    )
    return matches_df.select(
        "document.doc_id",
        "path",
        (col("end") - length(value)).alias("start"),
        "end",
        kind.alias("kind"),
        value.alias("value"),
        concat("before", "lead").alias("before"),
        "after",
    )


def _words(col_name: str) -> Column:
    return regexp_extract_all(lower(whole_text(col_name)), lit("[a-z]+"), 0)


def _extract_context_tokens() -> Column:
    """Return the distinct words in the path and around the value, each prefixed with its source column name."""
    words_by_source = {
        "path": _words("path"),
        "before": F.slice(reverse(_words("before")), 1, _CONTEXT_WORDS),
        "after": F.slice(_words("after"), 1, _CONTEXT_WORDS),
    }

    def prefix_words(source: str) -> Column:
        return transform(
            words_by_source[source], lambda word: concat(lit(f"{source} "), word)
        )

    return array_distinct(concat(*map(prefix_words, words_by_source)))


def _with_features(
    findings_df: DataFrame, context_tokens: Sequence[str], dictionary: Sequence[str]
) -> DataFrame:
    """Add ``features``: length, character classes and transitions, dictionary coverage, and context token flags."""
    value = whole_text("value")

    def match_ratio(text: Column, pattern: str) -> Column:
        return (length(text) - length(regexp_replace(text, pattern, ""))) / greatest(
            length(text), lit(1)
        )

    class_symbols = "".join(
        symbol * len(chars) for symbol, chars in _CHARACTER_CLASSES.items()
    )
    char_classes = regexp_replace(
        translate(value, "".join(_CHARACTER_CLASSES.values()), class_symbols),
        "[^aA0]",
        "-",
    )
    sequence_pattern = "|".join(
        f"{char}(?={next_char})"
        for char, next_char in zip(_SEQUENTIAL_CHARACTERS, _SEQUENTIAL_CHARACTERS[1:])
    )
    dictionary_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    value_features = array(
        length(value).cast("double"),
        *(match_ratio(char_classes, symbol) for symbol in "aA0-"),
        *(
            match_ratio(char_classes, pattern)
            for pattern in (r"(.)(?!\1|$)", "a(?=A)", "[aA](?=0)|0(?=[aA])")
        ),
        *(
            match_ratio(lower(value), pattern)
            for pattern in (
                r"(.)(?=\1)",
                sequence_pattern,
                "[0-9a-f]",
                dictionary_pattern,
            )
        ),
    )
    token_array = lit(list(context_tokens)).cast("array<string>")
    token_flags = transform(
        token_array, lambda token: array_contains("features", token).cast("double")
    )
    context_df = findings_df.withColumn(
        "features", explode(array(_extract_context_tokens()))
    )
    return context_df.withColumn(
        "features", explode(array(concat(value_features, token_flags)))
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Consume the next tree from the lines of an MLlib forest's debug string and convert it to a SQL expression."""
    line = next(lines)
    if line.startswith("Predict:"):
        return f"{line.split()[1]}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    return f"IF(features[{feature}] <= {threshold}D, {_tree_to_sql(lines)}, {_tree_to_sql(lines)})"


class SecretForest(NamedTuple):
    """A trained random forest. Its fields hold only strings, so the result of ``_asdict`` is JSON-serializable."""

    clues: Sequence[str]
    dictionary: Sequence[str]
    trees: Sequence[str]

    def score(self, findings_df: DataFrame) -> DataFrame:
        """Add ``score``, the fraction of trees that classify a finding as a real secret."""
        votes = aggregate(
            array(*map(expr, self.trees)), lit(0.0), lambda acc, vote: acc + vote
        )
        features_df = _with_features(findings_df, self.clues, self.dictionary)
        return features_df.withColumn("score", votes / len(self.trees)).drop("features")


def train_forest(
    findings_df: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    n_trees: int = 31,
    max_depth: int = 10,
    n_context_tokens: int = 48,
    sample_size: int = 20_000,
) -> SecretForest:
    """Fit a forest on about ``sample_size`` findings with ``value``, ``before``, ``after``, ``path``, ``is_secret``.

    The ``n_context_tokens`` surrounding and path words that best separate the two classes are selected as features.
    Unlabelled findings are dropped and null text is treated as empty. If the sample does not contain both classes,
    training is skipped and the returned forest classifies every candidate as a secret.
    """
    labelled_df = findings_df.select(
        "value",
        "before",
        "after",
        "path",
        col("is_secret").cast("double").alias("label"),
    )
    labelled_df = labelled_df.filter(isnotnull("label"))
    sample_df = materialize(sample_rows(labelled_df, sample_size, labelled_df.count()))
    positive_rate = sample_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        return SecretForest((), dictionary, ["1D"])
    association_score = F.round(
        F.abs(F.sum("label") - count("*") * positive_rate) / sqrt(count("*")), 9
    ).alias("leaning")
    token_scores_df = (
        sample_df.select("label", explode(_extract_context_tokens()).alias("clue"))
        .groupBy("clue")
        .agg(association_score)
    )
    context_tokens = [
        row.clue
        for row in token_scores_df.orderBy(desc("leaning"), "clue").take(
            n_context_tokens
        )
    ]

    train_df = _with_features(sample_df, context_tokens, dictionary).select(
        "features", "label"
    )
    # A deterministic row order makes the seeded bootstrap samples reproducible.
    train_df = (
        materialize(train_df)
        .repartition(4, "features")
        .sortWithinPartitions("features", "label")
    )
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="onethird", seed=0
    )
    forest = classifier.fit(
        train_df.withColumn("features", array_to_vector("features"))
    )
    nodes = iter(
        re.findall(r"^ *((?:If|Predict).*)$", forest.toDebugString, re.MULTILINE)
    )
    return SecretForest(
        context_tokens, dictionary, [_tree_to_sql(nodes) for _ in range(n_trees)]
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the ``find_candidates`` rows with the forest's ``score`` and ``is_secret`` (``score >= threshold``)."""
    return forest.score(find_candidates(docs, path_col)).withColumn(
        "is_secret", col("score") >= threshold
    )
