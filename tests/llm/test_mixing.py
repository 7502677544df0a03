import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from keelwatch.functions.randomness import DEFAULT_SEED, uniform
from keelwatch.llm import queries
from keelwatch.llm.mixing import Mixture
from keelwatch.llm.tables import document_key
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    documents,
    make_df,
    with_conflicting_columns,
)
from tests.support import index_by_key, records, read_table_records

SOURCES = ["web"] * 6000 + ["books"] * 1500 + [None] * 500 + ["spam"] * 50


@pytest.fixture
def corpus(spark):
    rows = [
        (i, f"text {i}", "en", source, 30 if source == "books" else 10)
        for i, source in enumerate(SOURCES)
    ]
    return with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))


def poisson_quantile(probability, mean):
    count, cdf = 0, 0.0
    while (
        cdf := cdf + math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    ) < probability:
        count += 1
    return count


def test_copy_counts_match_poisson_quantiles_and_source_weights(corpus, assert_native):
    mixed_df = Mixture(
        {"web": 1, "books": 2, None: 1, "absent": 4}, budget=200_000
    ).mix(corpus)
    assert_native(mixed_df)
    rates = {"web": 50_000 / 60_000, "books": 100_000 / 45_000, None: 50_000 / 5_000}
    draws = records(
        corpus.select(
            "doc_id", "source", uniform(DEFAULT_SEED, document_key()).alias("draw")
        )
    )
    eligible_rows = [row for row in draws if row["source"] in rates]
    expected_counts = {
        row["doc_id"]: poisson_quantile(row["draw"], rates[row["source"]])
        for row in eligible_rows
    }
    actual = index_by_key(mixed_df, "doc_id", "copy")
    assert actual.keys() == {
        (doc_id, copy)
        for doc_id, count in expected_counts.items()
        for copy in range(count)
    }
    chars_by_source = Counter()
    for row in actual.values():
        chars_by_source[row["source"]] += row["n_chars"]
    assert chars_by_source == pytest.approx(
        {"web": 50_000, "books": 100_000, None: 50_000}, rel=0.06
    )
    assert mixed_df.columns == [*corpus.columns, "copy", "n_copies", "shuffle_key"]


def test_shuffle_order_is_global_random_and_independent_of_partitioning(corpus):
    rows = records(Mixture().mix(corpus))
    assert [row["shuffle_key"] for row in rows] == sorted(
        row["shuffle_key"] for row in rows
    )
    assert (
        sum(
            row["doc_id"] == next_row["doc_id"] for row, next_row in zip(rows, rows[1:])
        )
        < 10
    )
    assert rows == records(Mixture().mix(corpus.repartition(5, "source")))
    assert rows != records(Mixture(seed=1).mix(corpus))


@pytest.mark.parametrize(("exponent", "web_share"), [(0, 1 / 4), (1, 6000 / 8050)])
def test_exponent_interpolates_between_uniform_and_proportional_shares(
    corpus, exponent, web_share
):
    rates = index_by_key(Mixture(exponent=exponent, size=None).rates(corpus), "source")
    assert (rates["web"]["share"], rates["web"]["rate"]) == pytest.approx(
        (web_share, web_share * 8050 / 6000)
    )


def test_large_sampling_rate_is_not_capped_and_does_not_underflow(spark):
    copies = [
        row["copy"]
        for row in records(
            Mixture(budget=20_000, size=None).mix(documents(spark, [(1, "a")]))
        )
    ]
    assert (
        sorted(copies) == list(range(len(copies))) and abs(len(copies) - 20_000) < 600
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        (None, None, None, "a", None),
        (1, "", "en", "a", -4),
        (2, "x" * 10**6, "en", "a", 5),
    ]
    rows.append((3, "of a source without size", "en", "b", None))
    mixed_df = Mixture(budget=100).mix(
        make_df(spark, rows + rows[2:3], DOCUMENT_SCHEMA).withColumn(
            "copy", F.lit("mine")
        )
    )
    row_counts = Counter(
        (row["doc_id"], row["n_copies"]) for row in records(mixed_df.drop("text"))
    )
    assert {
        doc_id: count / n_copies for (doc_id, n_copies), count in row_counts.items()
    } == {None: 1, 1: 1, 2: 2}
    assert Mixture().mix(documents(spark, [])).count() == 0
    assert Mixture({}).mix(documents(spark, [(1, "a")])).count() == 0
    with pytest.raises(ValueError, match="not negative"):
        Mixture({"web": -1})


def test_mixed_sources_query_roughly_preserves_corpus_size(spark, dirty):
    docs_by_id = index_by_key(read_table_records(dirty, "documents"), "doc_id")
    mixed_rows = records(queries.mixed_sources(spark, dirty))
    assert all(docs_by_id[row["doc_id"]].items() <= row.items() for row in mixed_rows)
    assert len(mixed_rows) == pytest.approx(len(docs_by_id), rel=0.15)
