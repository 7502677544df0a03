import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelwatch.llm import queries
from keelwatch.llm.discrete import binomial_cdf, cdf_at
from keelwatch.llm.quality_rules import QualityRules
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    index_by_key,
    records,
    read_table_records,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def counts_by_brute_force(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    }


def binomial_tail(errors, trials, probability):
    def log_pmf(k):
        log_coefficient = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        return (
            log_coefficient
            + k * math.log(probability)
            + (trials - k) * math.log1p(-probability)
        )

    return math.fsum(math.exp(log_pmf(k)) for k in range(errors + 1))


def make_text_with_symbols(seed, n_symbols):
    return generate_text(seed, 100) + "#" * n_symbols


def make_labelled_corpus(spark, rows):
    """Build the documents and labels DataFrames from (lang, text, quality) tuples."""
    docs_df = make_df(
        spark,
        [(i, text, lang, "web", 0) for i, (lang, text, _) in enumerate(rows)],
        DOCUMENT_SCHEMA,
    )
    return with_conflicting_columns(docs_df), make_df(
        spark, [(i, row[2]) for i, row in enumerate(rows)], LABEL_SCHEMA
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "A\n", "<é> ", "\n", "\r", "\x0c"], k=size))
        for size in range(90)
    ]
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    boundary_texts = [
        "a a a",
        "a a a a",
        half_repeated,
        half_repeated[4:] + " x",
        generate_text(3, 49),
        generate_text(3, 50),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *boundary_texts,
        generate_text(4, 30_000) * 2,
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, half_repeated)]
    expected = [counts_by_brute_force(*row) for row in rows]
    assert_same_rows(
        QualityRules().measure(documents(spark, rows)).select(*expected[0]), expected
    )


def test_binomial_cdf_matches_exact_values(spark):
    trials_df = make_df(spark, [(0,), (1,), (90,), (40_000,)], "n bigint")
    actual = index_by_key(binomial_cdf(trials_df, "n", F.col("n"), 0.05), "n", "k")
    for n, k in [(0, 0), (1, 0), (90, 0), (90, 3), (40_000, 1880), (40_000, 2000)]:
        assert actual[n, k]["cdf"] == pytest.approx(binomial_tail(k, n, 0.05), rel=1e-8)


def test_binomial_cdf_lookup_covers_extreme_tails(spark):
    cdf_df = binomial_cdf(
        make_df(spark, [(40_000,)], "n bigint"), "n", F.col("n"), 0.05
    )
    observed_df = make_df(
        spark, [(40_000, k) for k in (0, 1000, 2000, 40_000)], "n bigint, seen bigint"
    )
    actual = {
        row["seen"]: row["cdf"]
        for row in records(cdf_at(observed_df, cdf_df, "n", F.col("seen")))
    }
    expected = {0: 0, 40_000: 1} | {
        k: binomial_tail(k, 40_000, 0.05) for k in (1000, 2000)
    }
    assert actual == pytest.approx(expected, rel=1e-8, abs=0)


def test_calibration_on_large_holdout_rejects_no_good_documents(spark):
    rules = QualityRules()
    docs_df, _ = make_labelled_corpus(
        spark,
        [
            ("en", make_text_with_symbols(0, 0), 1),
            ("en", make_text_with_symbols(0, 40), 0),
        ],
    )
    copies_df = spark.range(20_000).withColumn(
        "doc_id", (F.col("id") < 100).cast("bigint")
    )
    metrics_df = (
        rules.measure(docs_df)
        .join(copies_df, "doc_id")
        .withColumn("doc_id", F.col("id"))
    )
    labels_df = copies_df.select(
        F.col("id").alias("doc_id"), (1 - F.col("doc_id")).alias("quality")
    )
    (actual,) = records(rules.calibrate(metrics_df, labels_df))
    assert (
        actual["n_good"],
        actual["good_rejected"],
        actual["bad_rejected"],
        actual["p_value"],
    ) == (19_900, 0, 100, 0)


def test_thresholds_are_calibrated_per_stratum(spark, assert_native):
    rows = [("en", make_text_with_symbols(seed, 0), 1) for seed in range(100)]
    rows += [(None, make_text_with_symbols(seed, 40), 1) for seed in range(100)]
    rows += [("fr", make_text_with_symbols(seed, 0), 1) for seed in range(79)]
    rows += [
        ("en", make_text_with_symbols(0, 40), 0),
        (None, make_text_with_symbols(0, 150), 0),
        ("fr", make_text_with_symbols(0, 150), 0),
    ]
    rows += [
        ("en", generate_text(5, 80).upper(), None),
        ("en", generate_text(5, 10), 1),
        ("en", None, 7),
        ("xx", generate_text(5, 80), None),
    ]
    docs_df, labels_df = make_labelled_corpus(spark, rows)
    verdicts_df = QualityRules().assess(docs_df, labels_df)
    assert_native(verdicts_df)
    rejected = {
        doc_id: row["failed_rules"]
        for doc_id, row in index_by_key(verdicts_df, "doc_id").items()
        if not row["kept"]
    }
    # 0.95 ** 79 is just above 0.05 / 3, so the French labels would suffice only without the Bonferroni correction.
    assert rejected == {
        279: ["symbols_per_word"],
        280: ["symbols_per_word"],
        282: ["capital_share"],
        283: [],
        284: [],
    }

    duplicated_df = docs_df.unionByName(docs_df)
    filtered_df = QualityRules().keep(duplicated_df, labels_df.unionByName(labels_df))
    assert filtered_df.columns == docs_df.columns
    assert Counter(row["doc_id"] for row in records(filtered_df)) == {
        i: 2 for i in range(len(rows)) if i not in rejected
    }


def test_false_rejection_bound_takes_priority_over_rejecting_bad_documents(spark):
    rows = [("en", make_text_with_symbols(seed, seed % 100), 1) for seed in range(400)]
    docs_df, labels_df = make_labelled_corpus(
        spark,
        rows
        + [
            ("en", make_text_with_symbols(seed, 65 + seed % 30), 0)
            for seed in range(900)
        ],
    )
    metrics_df = QualityRules().measure(docs_df).cache()
    (low_risk,), (high_risk,) = (
        records(QualityRules(risk=risk).calibrate(metrics_df, labels_df))
        for risk in (0.25, 0.6)
    )
    # The candidate thresholds allow 80 and 56.6 symbols, which 19% and 43% of good documents exceed.
    assert (low_risk["good_rejected"], high_risk["good_rejected"]) == (76, 172)
    assert low_risk["bad_rejected"] < high_risk["bad_rejected"] == 900
    assert (
        low_risk["p_value"] == pytest.approx(binomial_tail(76, 400, 0.25))
        and low_risk["p_value"] <= low_risk["level"]
    )


def test_handles_empty_tables(spark):
    empty_labels_df = make_df(spark, [], LABEL_SCHEMA)
    assert QualityRules().assess(documents(spark, []), empty_labels_df).count() == 0
    filtered_df = QualityRules().keep(
        documents(spark, [(None, "short"), (None, "#" + generate_text(0, 60))]),
        empty_labels_df,
    )
    assert [row["text"][0] for row in records(filtered_df)] == ["#"]


def test_quality_verdicts_query_keeps_good_and_rejects_bad_documents(spark):
    data_dir = get_data_dir("sf0.1")
    verdicts = index_by_key(queries.quality_verdicts(spark, data_dir), "doc_id")
    for row in read_table_records(data_dir, "documents"):
        assert (
            counts_by_brute_force(row["doc_id"], row["text"]).items()
            <= verdicts[row["doc_id"]].items()
        )
    labelled = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_table_records(data_dir, "labels")
    ]
    outcomes = Counter(
        (quality, row["kept"]) for quality, row in labelled if not row["base_failed"]
    )
    assert (
        outcomes[1, False] <= 0.005 * outcomes[1, True]
        and outcomes[0, True] <= 0.05 * outcomes[0, False]
    )
