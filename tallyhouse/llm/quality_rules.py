"""Document quality filters, applied as a short-circuiting cascade of rules.

A document is rejected if any rule rejects it, so rule order affects the cost but never which documents are kept.
Rules are profiled on a sample and ordered greedily: the next rule is the one that rejects the most remaining
documents per unit of time (Babu et al., "Adaptive Ordering of Pipelined Stream Filters", 2004).
"""

import operator
import string
import time
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from tallyhouse.llm.documents import folded_words, whole_text, with_struct_fields
from tallyhouse.llm.sampling import sample_rows
from tallyhouse.llm.workers import make_arrow_udf

_WHITESPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_NOT_LETTERS = (string.digits + string.punctuation).encode()
_NGRAM_SIZE = 5
_UNSPACED_SCRIPT = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


class TextMetrics:
    """Quality metrics for one text. Metrics are computed lazily, so skipped rules cost nothing.

    Words are split on ASCII whitespace and lines on line feeds.
    """

    def __init__(self, text: str) -> None:
        self.text = text
        self._utf8 = text.encode()

    def count(self, characters: bytes) -> int:
        """Count the occurrences of any of the given ASCII characters."""
        return len(self._utf8) - len(self._utf8.translate(None, characters))

    @cached_property
    def words(self) -> list[bytes]:
        """The words as UTF-8 byte strings."""
        return self._utf8.split()

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.text) - self.count(_WHITESPACE)

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbol characters typical of markup, menus and spam."""
        return self.count(_SYMBOLS)

    @cached_property
    def n_letterless_words(self) -> int:
        """The number of words containing only ASCII digits and punctuation."""
        return self.n_words - len(self._utf8.translate(None, _NOT_LETTERS).split())

    @cached_property
    def n_doubled_words(self) -> int:
        """The number of words identical to the preceding word."""
        return sum(map(operator.eq, self.words, self.words[1:]))

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self._utf8.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated 5-grams, including their first occurrences."""
        n_ngrams = self.n_words - _NGRAM_SIZE + 1
        if n_ngrams < 2:
            return 0
        first_seen: dict[bytes, int] = {}
        word_ids = np.fromiter(
            map(first_seen.setdefault, self.words, range(self.n_words)),
            np.int64,
            self.n_words,
        )
        starts = np.arange(n_ngrams)
        ngram_ids = word_ids[:n_ngrams]
        for offset in range(1, _NGRAM_SIZE):
            extended_ids = ngram_ids * self.n_words + word_ids[starts + offset]
            _, ngram_ids, counts = np.unique(
                extended_ids, return_inverse=True, return_counts=True
            )
            is_repeated = counts[ngram_ids] > 1
            starts = starts[is_repeated]
            ngram_ids = ngram_ids[is_repeated]
            if not len(starts):
                return 0
        return int(np.minimum(np.diff(starts), _NGRAM_SIZE).sum()) + _NGRAM_SIZE


class Rule(NamedTuple):
    """A named predicate that returns true if a text should be rejected."""

    name: str
    rejects: Callable[[TextMetrics], bool]


class CascadeStep(NamedTuple):
    """A rule with its mean cost in seconds per document and its rejection rate among the documents that reach it."""

    rule: Rule
    cost: float
    selectivity: float


def _has_excessive_uppercase(text: TextMetrics) -> bool:
    n_uppercase = text.count(string.ascii_uppercase.encode())
    return 3 * n_uppercase > text.word_chars and n_uppercase > text.count(
        string.ascii_lowercase.encode()
    )


def _has_abnormal_word_length(text: TextMetrics) -> bool:
    return (
        not 2 * text.n_words <= text.word_chars <= 15 * text.n_words
        and not _UNSPACED_SCRIPT.search(text.text)
    )


# The standard rules use no word lists, so they apply to any language with space-delimited words.
STANDARD_RULES = (
    Rule("too_short", lambda text: text.n_words < 10),
    Rule(
        "repeated_phrases", lambda text: 100 * text.n_repeat_words > 20 * text.n_words
    ),
    Rule("repeated_lines", lambda text: 100 * text.n_dup_lines > 50 * len(text.lines)),
    Rule("doubled_words", lambda text: 100 * text.n_doubled_words > 35 * text.n_words),
    Rule("symbols", lambda text: 100 * text.n_symbols > 10 * text.n_words),
    Rule(
        "letterless_words",
        lambda text: 100 * text.n_letterless_words > 40 * text.n_words,
    ),
    Rule("exclamations", lambda text: 100 * text.count(b"!") > 30 * text.n_words),
    Rule("shouting", _has_excessive_uppercase),
    Rule("word_length", _has_abnormal_word_length),
)


def blocked_words(
    words: Iterable[str], allowed: int = 0, allowed_share: float = 0.0
) -> Rule:
    """Build a rule that rejects texts whose blocklisted words exceed both the allowed count and the allowed share."""
    blocklist = frozenset(folded_words(" ".join(words)))

    def exceeds_limit(text: TextMetrics) -> bool:
        doc_words = folded_words(text.text)
        return sum(map(blocklist.__contains__, doc_words)) > max(
            allowed, allowed_share * len(doc_words)
        )

    return Rule("blocked_words", exceeds_limit)


def _profile_rules(spark: SparkSession, rules: Sequence[Rule]) -> Column:
    def profile_document(content: str) -> tuple[list[bool], list[float]]:
        rejections, durations = [], []
        for rule in rules:
            metrics = TextMetrics(content)
            start = time.thread_time()
            rejections.append(bool(rule.rejects(metrics)))
            durations.append(time.thread_time() - start)
        return rejections, durations

    return make_arrow_udf(
        spark,
        "verdicts array<boolean>, seconds array<double>",
        lambda: profile_document,
    )(whole_text())


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES, sample_size: int = 2000
) -> list[CascadeStep]:
    """Order the rules by rejections per unit cost, measured on about ``sample_size`` documents.

    An empty sample preserves the input order. Executors run every rule on the sample, and the driver collects only
    one row per combination of rule outcomes.
    """
    profile_df = sample_rows(docs, sample_size, docs.count()).select(
        _profile_rules(docs.sparkSession, rules).alias("trial")
    )
    total_seconds = array(
        *(F.sum(col("trial.seconds")[index]) for index in range(len(rules)))
    )
    outcomes = (
        profile_df.groupBy("trial.verdicts")
        .agg(F.count("*").alias("docs"), total_seconds.alias("seconds"))
        .collect()
    )
    remaining = Counter({tuple(outcome.verdicts): outcome.docs for outcome in outcomes})
    n_sampled = max(remaining.total(), 1)
    costs = {
        index: sum(outcome.seconds[index] for outcome in outcomes) / n_sampled
        for index in range(len(rules))
    }

    cascade = []
    while costs:
        n_rejected = {
            index: sum(
                count for rejections, count in remaining.items() if rejections[index]
            )
            for index in costs
        }
        best = min(
            costs,
            key=lambda index: (
                -n_rejected[index] / max(costs[index], 1e-9),
                costs[index],
            ),
        )
        cascade.append(
            CascadeStep(
                rules[best],
                costs.pop(best),
                n_rejected[best] / max(remaining.total(), 1),
            )
        )
        remaining = Counter(
            {
                rejections: count
                for rejections, count in remaining.items()
                if not rejections[best]
            }
        )
    return cascade


def _evaluate_cascade(
    spark: SparkSession,
    cascade: Sequence[CascadeStep],
    metric_names: Sequence[str] = (),
) -> Column:
    def evaluate_document(content: str) -> tuple:
        metrics = TextMetrics(content)
        rejected_by = next(
            (step.rule.name for step in cascade if step.rule.rejects(metrics)), None
        )
        return (
            *(getattr(metrics, name) for name in metric_names),
            rejected_by is None,
            rejected_by,
        )

    fields = [
        *(f"{name} long" for name in metric_names),
        "kept boolean",
        "rejected_by string",
    ]
    return make_arrow_udf(spark, ", ".join(fields), lambda: evaluate_document)(
        whole_text()
    )


def evaluate_quality(
    docs: DataFrame, cascade: Sequence[CascadeStep], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add the requested ``TextMetrics`` columns, then ``kept`` and ``rejected_by``, in one scan without a shuffle.

    ``rejected_by`` names the first rule that rejects the text, or is null if the text is kept. Null or empty text
    has all-zero metrics, and the standard rules reject it as too short. Rows are evaluated independently, so IDs
    and duplicates have no effect. Input columns with the same names as the output columns are replaced.
    """
    return with_struct_fields(
        docs, _evaluate_cascade(docs.sparkSession, cascade, metric_names)
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged. See ``evaluate_quality``."""
    return docs.filter(
        _evaluate_cascade(docs.sparkSession, plan_cascade(docs, rules))["kept"]
    )
