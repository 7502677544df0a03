"""Heuristic quality rules with a bounded false rejection rate, implemented with SQL functions only.

Two *base* rules are fixed: a document needs at least 50 words, and at most half of them may be in repeated word
trigrams. Every other rule has a signal and a nominal limit, and all limits of a stratum (e.g. a language) are scaled by
one factor from a fixed grid. The factor is selected on labelled holdout documents, as in "Learn then Test"
(Angelopoulos et al. 2021):

1. A factor is *certified* if an exact binomial test rejects the hypothesis that it drops more than ``risk`` of the
   stratum's good documents. Factors are tested from loosest to strictest until one fails (fixed-sequence testing,
   which needs no correction), and the significance level is divided among the strata (Bonferroni).
2. Among the certified factors that misclassify the fewest holdout documents, the median is selected.

With the stated confidence, and in all strata simultaneously, the cutoffs therefore reject at most ``risk`` of the good
documents that pass the base rules, provided that the labelled documents are a random sample. A stratum with too few
good labels to certify any factor gets no cutoffs, and only the base rules apply to it.

Edge cases: null text has no words and fails the base rules. Null is treated as its own stratum. Labels other than 0
and 1 are ignored, and a document with conflicting labels counts as good. Duplicate rows get equal results and count
once in the holdout. Long texts are not truncated, empty input gives an empty result, and extra columns are ignored.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions.numeric import as_column, safe_divide
from keelwatch.llm.discrete import binomial_cdf, cdf_at
from keelwatch.llm.tables import (
    passthrough_columns,
    document_key,
    materialize,
    restore_columns,
)
from keelwatch.operators.staging import join_group_summary, null_safe_join, stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
NOMINAL_LIMITS = {
    "symbols_per_word": 0.1,
    "capital_share": 0.2,
    "non_letter_share": 0.25,
    "duplicate_line_share": 0.3,
    "mean_word_length": 10.0,
    "words_per_character": 1 / 3,
}
# Factors form a geometric grid from 1/2 to 16, with four grid points (rungs) per doubling.
_RUNGS_PER_DOUBLING = 4
_LOWEST_RUNG = -4
_HIGHEST_RUNG = 16
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Rules that reject at most ``risk`` of the good documents of each ``stratum``, with the given ``confidence``."""

    stratum: str = "lang"
    risk: float = 0.05
    confidence: float = 0.95
    limits: Mapping[str, float] = field(default_factory=NOMINAL_LIMITS.copy)

    def __post_init__(self) -> None:
        if not (0 < self.risk < 1 and 0 < self.confidence < 1):
            raise ValueError("Risk and confidence lie strictly between 0 and 1")
        if (
            not self.limits
            or not self.limits.keys() <= NOMINAL_LIMITS.keys()
            or min(self.limits.values()) <= 0
        ):
            raise ValueError(
                f"Give positive limits for some of {', '.join(NOMINAL_LIMITS)}"
            )

    def assess(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Calibrate cutoffs on ``labels`` and apply :meth:`judge` to ``documents`` (doc_id, text, stratum column)."""
        return self._assessed(documents, labels).drop("key")

    def keep(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        """Return the documents that pass :meth:`assess`."""
        rejected = (
            self._assessed(documents, labels)
            .where(~F.col("kept"))
            .select("key", "stratum")
        )
        keyed_documents = documents.select(
            *passthrough_columns(documents), document_key(), self._stratum()
        )
        return restore_columns(
            null_safe_join(
                keyed_documents,
                rejected.hint("shuffle_hash"),
                ["key", "stratum"],
                "left_anti",
            ),
            documents,
        )

    def measure(self, documents: DataFrame) -> DataFrame:
        """Return each document's key, doc_id, stratum, :func:`text_counts` and ``base_failed`` flag."""
        counts = documents.select(
            document_key(),
            "doc_id",
            self._stratum(),
            F.inline(text_counts(F.col("text"))),
        )
        n_words = F.col("n_words")
        return counts.withColumn(
            "base_failed",
            (n_words < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words),
        )

    def calibrate(self, metrics: DataFrame, labels: DataFrame) -> DataFrame:
        """Return one row per stratum for which ``labels`` (doc_id, quality: 1 is good) certify a factor.

        Each row has the ``factor``, the ``cutoffs`` by rule, the holdout's n_good and n_bad, how many of each the
        cutoffs reject, the test's ``p_value`` and the corrected significance ``level``.
        """
        valid_labels = labels.where(F.col("quality").isin(0, 1))
        doc_labels = valid_labels.groupBy("doc_id").agg(
            (F.max("quality") == 1).alias("is_good")
        )
        base_passed = (
            metrics.where(~F.col("base_failed"))
            .select("doc_id", "stratum", self._rung_needed())
            .distinct()
        )
        label_counts = stage(
            base_passed.join(doc_labels, "doc_id")
            .groupBy("stratum", "needed")
            .agg(
                F.count_if("is_good").alias("good"),
                F.count_if(~F.col("is_good")).alias("bad"),
            )
        )
        alpha = (1 - self.confidence) / max(
            label_counts.select("stratum").distinct().count(), 1
        )

        is_rejected = (F.col("needed") > F.col("rung")).cast("int")
        rejection_counts = (
            label_counts.withColumn(
                "rung", F.explode(F.sequence(F.lit(_LOWEST_RUNG), F.lit(_HIGHEST_RUNG)))
            )
            .groupBy("stratum", "rung")
            .agg(
                F.sum("bad").alias("n_bad"),
                F.sum(is_rejected * F.col("good")).alias("good_rejected"),
                F.sum(is_rejected * F.col("bad")).alias("bad_rejected"),
            )
        )
        sample_sizes = label_counts.groupBy("stratum").agg(
            F.sum("good").alias("n_good")
        )
        cdfs = binomial_cdf(sample_sizes, "stratum", F.col("n_good"), self.risk)
        test_results = cdf_at(
            rejection_counts, cdfs, "stratum", F.col("good_rejected")
        ).withColumnRenamed("cdf", "p_value")
        # A stricter factor never rejects fewer documents, so this filter is equivalent to fixed-sequence testing.
        certified = test_results.where(F.col("p_value") <= alpha)

        stratum_window = Window.partitionBy("stratum")
        gain = F.col("bad_rejected") - F.col("good_rejected")
        best = certified.withColumn(
            "place", F.rank().over(stratum_window.orderBy(gain.desc()))
        ).where("place = 1")
        is_median = (
            F.row_number().over(stratum_window.orderBy("rung"))
            == F.floor(F.count("*").over(stratum_window) / 2) + 1
        )
        factor = F.pow(2, F.col("rung") / _RUNGS_PER_DOUBLING)
        cutoffs = F.struct(
            *((factor * limit).alias(rule) for rule, limit in self.limits.items())
        )
        diagnostic_columns = [
            "n_good",
            "good_rejected",
            "n_bad",
            "bad_rejected",
            "p_value",
            F.lit(alpha).alias("level"),
        ]
        selected = best.withColumn("is_middle", is_median).where("is_middle")
        return selected.select(
            "stratum",
            factor.alias("factor"),
            cutoffs.alias("cutoffs"),
            *diagnostic_columns,
        )

    def judge(self, metrics: DataFrame, calibration: DataFrame) -> DataFrame:
        """Add the stratum's ``factor`` (if any), ``failed_rules`` and ``kept`` to the output of :meth:`measure`."""
        signals = _signals()
        failed_rules = F.array(
            *(
                F.when(signals[rule] > F.col("cutoffs")[rule], rule)
                for rule in self.limits
            )
        )
        return (
            join_group_summary(
                metrics,
                calibration.select("stratum", "factor", "cutoffs"),
                ["stratum"],
                "left",
            )
            .withColumn("failed_rules", F.array_compact(failed_rules))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("cutoffs")
        )

    def _assessed(self, documents: DataFrame, labels: DataFrame) -> DataFrame:
        metrics = materialize(self.measure(documents), "quality-counts")
        return self.judge(metrics, self.calibrate(metrics, labels))

    def _stratum(self) -> Column:
        return as_column(self.stratum).alias("stratum")

    def _rung_needed(self) -> Column:
        """Return the lowest grid index at which a document passes all rules."""
        signals = _signals()
        factor = F.greatest(
            F.lit(0.0), *(signals[rule] / limit for rule, limit in self.limits.items())
        )
        grid_index = F.greatest(
            F.ceil(F.log2(factor) * _RUNGS_PER_DOUBLING), F.lit(_LOWEST_RUNG)
        )
        return F.least(grid_index, F.lit(_HIGHEST_RUNG + 1)).alias("needed")


def text_counts(text: Column) -> Column:
    """Return a text's counts as a single-element array of structs. Words are split on ASCII whitespace.

    The fields are n_words, word_chars (code points in words), n_symbols (characters in ``#*$%&|<>``), n_letters
    (including combining marks), n_capitals, n_lines (non-blank lines), n_dup_lines (duplicates of an earlier line) and
    n_repeat_words (words in trigrams that occur more than once).
    """
    text = F.coalesce(text, F.lit(""))
    all_words = F.array_remove(F.split(text, f"[{_WHITESPACE_CHARS}]+"), "")
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )

    def count_chars(char_class: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, f"[{char_class}]+", ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return F.zip_with(F.array(all_words), F.array(non_blank_lines), build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, found by sorting each row's n-grams and comparing neighbours.

    Integers sort much faster than strings, so a first pass on hashes narrows the n-grams down to a few candidates.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_REPEAT_WINDOW)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start)

    def resolve_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("content"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    all_starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    candidates = _find_duplicate_entries(
        F.transform(all_starts, pack_hash_and_start),
        lambda entry: F.shiftright(entry, 32),
    )
    duplicates = _find_duplicate_entries(
        F.transform(candidates, resolve_ngram), lambda entry: entry.content
    )
    return F.when(
        F.size(words) > _REPEAT_WINDOW,
        _bind_once(F.sort_array(duplicates["start"]), count_covered_words),
    ).otherwise(0)


def _find_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the array entries whose key occurs more than once. ``key_fn`` must return a prefix of the sort key."""

    def make_duplicate_predicate(
        sorted_entries: Column,
    ) -> Callable[[Column, Column], Column]:
        return lambda entry, i: key_fn(entry).isin(
            key_fn(F.get(sorted_entries, i - 1)), key_fn(F.get(sorted_entries, i + 1))
        )

    return _bind_once(
        F.sort_array(entries),
        lambda sorted_entries: F.filter(
            sorted_entries, make_duplicate_predicate(sorted_entries)
        ),
    )


def _bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` once. Inlined in a lambda, it would be recomputed for every element."""
    return F.transform(F.array(value), fn)[0]


def _signals() -> dict[str, Column]:
    """Return each rule's signal as an expression over the count columns. Higher is worse."""
    return {
        "symbols_per_word": safe_divide("n_symbols", "n_words"),
        "capital_share": safe_divide("n_capitals", "n_letters"),
        "non_letter_share": safe_divide(
            F.col("word_chars") - F.col("n_letters"), "word_chars"
        ),
        "duplicate_line_share": safe_divide("n_dup_lines", "n_lines"),
        "mean_word_length": safe_divide("word_chars", "n_words"),
        "words_per_character": safe_divide("n_words", "word_chars"),
    }
