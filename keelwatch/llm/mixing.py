"""Mixing sources to target weights by Poisson replication, from SQL functions alone.

A source that should make up the share w of a mixture of size B, and has the size S, must be repeated w * B / S times.
Each of its documents draws its number of copies from the Poisson distribution of that mean, by looking up a hash of its
id in the cumulative distribution. No document needs to know of another, so a dominant source is never gathered, and a
task that runs again draws the same copies. The shares are met in expectation; for a source with n copies in the
mixture, the relative error is of the order of 1 / sqrt(n).

Odd rows: a null source is a source, named by ``None`` among the weights. A null or negative size is 0. A source without
weight or without size gets no copies, and the others share the whole budget. Repeated rows draw equal counts. Texts are
copied whole, an empty table gives an empty mixture, and further columns pass through.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keelwatch.functions.numeric import as_column, total
from keelwatch.functions.randomness import DEFAULT_SEED, uniform
from keelwatch.llm.discrete import poisson_cdf
from keelwatch.llm.tables import passthrough_columns, document_key, restore_columns
from keelwatch.operators.staging import join_group_summary, stage
from keelwatch.session import get_parallelism

# Copies are numbered in runs of this length, so that no row ever holds an array as long as a huge count.
_RUN_SIZE = 4096


@dataclass(frozen=True)
class Mixture:
    """The target: ``weights`` by source or, without them, weights in proportion to size ** ``exponent``.

    An exponent of 1 keeps the natural shares and 0 makes them equal. ``size`` is the column in whose units shares are
    meant, or ``None`` to count documents. ``budget`` is the size of the mixture, by default that of the corpus.
    """

    weights: Mapping[str | None, float] | None = None
    exponent: float = 0.5
    budget: float | None = None
    size: str | None = "n_chars"
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if not all(
            0 <= number < math.inf
            for number in [*(self.weights or {}).values(), self.budget or 0]
        ):
            raise ValueError("Weights and budget must be finite and not negative")

    def rates(self, documents: DataFrame) -> DataFrame:
        """Per source: n_documents, its ``size``, its target ``share`` and the ``rate`` at which it is repeated."""
        size = (
            F.greatest(as_column(self.size).cast("double"), F.lit(0.0))
            if self.size
            else F.lit(1.0)
        )
        sources = documents.groupBy("source").agg(
            F.count("*").alias("n_documents"), F.sum(size).alias("size")
        )
        sources = stage(
            sources.withColumn("weight", F.when(F.col("size") > 0, self._weight()))
        )
        corpus_size, all_weight = sources.agg(total("size"), total("weight")).first()
        share = F.zeroifnull(F.try_divide("weight", F.lit(all_weight)))
        rate = F.zeroifnull(
            F.try_divide(
                share * (corpus_size if self.budget is None else self.budget), "size"
            )
        )
        return sources.select(
            "source", "n_documents", "size", share.alias("share"), rate.alias("rate")
        )

    def mix(self, documents: DataFrame) -> DataFrame:
        """The copies of ``documents`` (doc_id, text, source, the size), shuffled across and within partitions.

        Three columns are added: ``copy``, from 0; the document's ``n_copies``; and ``shuffle_key``, which lies between
        0 and 1, ascends in the order of the rows, and restores that order once they have been stored.
        """
        table = poisson_cdf(
            self.rates(documents).where("rate > 0"), "source", F.col("rate")
        )
        steps = F.sort_array(F.collect_list("cdf")).alias("cdf")
        tables = table.groupBy("source").agg(F.min("k").alias("fewest"), steps)
        rows = documents.select(
            *passthrough_columns(documents), "source", document_key()
        )
        draw = uniform(self.seed, "key")
        count = F.col("fewest") + F.size(
            F.filter("cdf", lambda reached: reached < draw)
        )
        last = F.col("n_copies") - 1
        partitions = get_parallelism(documents.sparkSession)
        copies = (
            join_group_summary(rows, tables, ["source"])
            .withColumn("n_copies", count)
            .withColumn(
                "run",
                F.explode(
                    F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(_RUN_SIZE)))
                ),
            )
            .withColumn(
                "copy",
                F.explode(
                    F.sequence("run", F.least(F.col("run") + _RUN_SIZE - 1, last))
                ),
            )
            .withColumn("shuffle_key", uniform(self.seed, "key", "copy"))
        )
        # The keys are uniform, so equal ranges of them are balanced and need no pass that samples the rows.
        dealt = copies.repartitionById(
            partitions, (F.col("shuffle_key") * partitions).cast("int")
        )
        return restore_columns(
            dealt.sortWithinPartitions("shuffle_key"),
            documents,
            "copy",
            "n_copies",
            "shuffle_key",
        )

    def _weight(self) -> Column:
        if self.weights is None:
            return F.pow("size", self.exponent)
        named = {
            source: float(weight)
            for source, weight in self.weights.items()
            if source is not None
        }
        by_name = F.map_from_arrays(
            F.lit(list(named)).cast("array<string>"),
            F.lit(list(named.values())).cast("array<double>"),
        )
        own = F.try_element_at(by_name, F.col("source").cast("string"))
        return F.when(F.isnull("source"), self.weights.get(None)).otherwise(own)
