"""Model evaluation metrics, computed for any number of groups at once.

Input rows have an ``actual_value`` and a ``prediction``, and ``by`` names at least one grouping column, such
as the model. MLlib's evaluators score one group per job and approximate the curves, so they are not used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keelwatch.functions import json_values as js
from keelwatch.functions.numeric import is_finite, is_whole, safe_divide, total
from keelwatch.operators.columns import stack
from keelwatch.operators.ordering import CumulativeAggregator, running, range_partition
from keelwatch.operators.payloads import PAYLOAD
from keelwatch.operators.staging import null_safe_join, stage

CLASS_SCORES = ("precision", "recall", "f1_score")

# Lower bound on the MAPE denominator, to avoid division by zero.
_MAPE_EPSILON = 1e-8


def accuracy(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate expression for the fraction of rows whose prediction equals the actual value."""
    predicted = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.count_if(predicted == F.col("actual_value")) / F.count("*")


def confusion_counts(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``num_rows`` for each observed pair of ``actual`` and ``predicted`` classes."""
    label_cols = F.col("actual_value").alias("actual"), F.col("prediction").alias(
        "predicted"
    )
    return df.groupBy(*by, *label_cols).agg(F.count("*").alias("num_rows"))


def confusion_matrix(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Zero-fill :func:`confusion_counts` to a square matrix over each group's classes."""
    confusion = stage(confusion)
    classes = confusion.select(
        *by, F.explode(F.array("actual", "predicted")).alias("actual")
    ).distinct()
    class_pairs = null_safe_join(
        classes, classes.withColumnRenamed("actual", "predicted"), by
    )
    return null_safe_join(
        class_pairs, confusion, [*by, "actual", "predicted"], "left"
    ).fillna({"num_rows": 0})


def class_scores(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute per-class support, precision, recall and F1 from :func:`confusion_counts`, treating 0/0 as 0."""
    n, role = F.col("num_rows"), F.col("role")
    support = total(F.when(role == "actual", n))
    predicted_count = total(F.when(role == "predicted", n))
    true_positives = total(F.when((role == "actual") & F.col("is_hit"), n))
    return (
        confusion.select(
            *by,
            n,
            (F.col("actual") == F.col("predicted")).alias("is_hit"),
            stack(
                ["actual", "predicted"],
                lambda name: {"class_label": F.col(name)},
                "role",
            ),
        )
        .groupBy(*by, "class_label")
        .agg(
            support.alias("support"),
            predicted_count.alias("predicted"),
            true_positives.alias("hits"),
            safe_divide(true_positives, predicted_count).alias("precision"),
            safe_divide(true_positives, support).alias("recall"),
            safe_divide(2 * true_positives, support + predicted_count).alias(
                "f1_score"
            ),
        )
    )


def weighted_scores(
    per_class: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``num_rows``, accuracy and the support-weighted averages of :func:`class_scores`."""
    support = F.col("support")
    return per_class.groupBy(*by).agg(
        F.sum(support).alias("num_rows"),
        (F.sum("hits") / F.sum(support)).alias("accuracy"),
        *(
            (F.sum(support * F.col(name)) / F.sum(support)).alias(name)
            for name in CLASS_SCORES
        ),
        *extra_aggs,
    )


def classification_scores(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 for each group."""
    return weighted_scores(class_scores(confusion_counts(df, by), by), by)


def classification_report(confusion: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return :func:`class_scores` with the group's accuracy, macro averages and weighted averages on every row."""
    per_class = stage(class_scores(confusion, by))
    aliases = dict(zip(CLASS_SCORES, ("precision", "recall", "f1")))
    averages = weighted_scores(
        per_class,
        by,
        *(F.avg(name).alias(f"macro_{aliases[name]}") for name in aliases),
    ).select(
        *by,
        "accuracy",
        *(f"macro_{name}" for name in aliases.values()),
        *(F.col(name).alias(f"weighted_{aliases[name]}") for name in aliases),
    )
    return null_safe_join(per_class.drop("hits"), averages, by)


def score_counts(
    df: DataFrame, by: Sequence[str], score: Column, is_positive: Column
) -> DataFrame:
    """Count the ``positives`` and ``negatives`` at each distinct ``score``."""
    return df.groupBy(*by, score.alias("score")).agg(
        F.count_if(is_positive).alias("positives"),
        F.count_if(~is_positive).alias("negatives"),
    )


def ranking_scores(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute exact ``roc_auc`` (ties count half) and uninterpolated ``average_precision`` from :func:`score_counts`."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    order_by = [F.desc("score")]
    curve = running(
        range_partition(counts, *by, *order_by),
        CumulativeAggregator(
            by, order_by, sums={"found": positives, "mistaken": negatives}
        ),
    )
    true_positives = F.col("found")
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    precision = true_positives / (true_positives + F.col("mistaken"))
    return curve.groupBy(*by).agg(
        F.sum(positives).alias("support"),
        F.try_divide(
            F.sum(negatives * (true_positives - positives / 2)), pair_count
        ).alias("roc_auc"),
        F.try_divide(F.sum(positives * precision), F.sum(positives)).alias(
            "average_precision"
        ),
    )


def filter_valid_probabilities(df: DataFrame) -> DataFrame:
    """Keep rows whose label is a valid index into the model's ``classes``, with a finite probability per class."""
    actual = F.col("actual_value")
    probabilities = F.col("prediction_probability")
    return df.where(
        is_whole(actual)
        & actual.between(0, F.col("classes") - 1)
        & (F.array_size(probabilities) == F.col("classes"))
        & F.forall(probabilities, is_finite)
    )


def one_vs_rest_scores(df: DataFrame, by: Sequence[str], scores_col: str) -> DataFrame:
    """Compute one-vs-rest :func:`ranking_scores` for each observed class, plus the support-weighted ROC AUC."""
    keys = [*by, "class_index"]
    per_class = df.select(
        *by, "actual_value", F.posexplode(scores_col).alias("class_index", "score")
    )
    counts = score_counts(
        per_class, keys, F.col("score"), F.col("actual_value") == F.col("class_index")
    )
    window = Window.partitionBy(*by)
    support = F.col("support")
    return (
        ranking_scores(counts, keys)
        .where(support > 0)
        .withColumn(
            "weighted_auc",
            F.sum(support * F.col("roc_auc")).over(window)
            / F.sum(support).over(window),
        )
    )


def logit_scores(df: DataFrame, by: Sequence[str], logits_col: str) -> DataFrame:
    """Compute mean cross-entropy and top-1 accuracy from an array of logits, using log-sum-exp to avoid overflow."""
    max_logit = F.col("_top")
    actual = F.col("actual_value").cast("int")
    sum_exp = F.aggregate(
        logits_col, F.lit(0.0), lambda acc, logit: acc + F.exp(logit - max_logit)
    )
    return (
        df.withColumn("_top", F.array_max(logits_col))
        .groupBy(*by)
        .agg(
            F.count("*").alias("num_rows"),
            F.avg(F.log(sum_exp) + (max_logit - F.get(logits_col, actual))).alias(
                "cross_entropy"
            ),
            accuracy(F.array_position(logits_col, max_logit) - 1).alias("accuracy"),
        )
    )


def r_squared(mse: Column, variance: Column, is_constant: Column) -> Column:
    """Compute R-squared. For a constant target, return 1 if the predictions are exact and 0 otherwise."""
    return F.when(is_constant, (mse == 0).cast("double")).otherwise(
        1 - F.try_divide(mse, variance)
    )


def regression_scores(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute MSE, RMSE, MAE, MAPE, R-squared and explained variance for each group."""
    actual = F.col("actual_value")
    error = actual - F.col("prediction")
    mse = F.avg(error * error)
    variance = F.var_pop(actual)
    is_constant = F.min(actual) == F.max(actual)
    return df.groupBy(*by).agg(
        F.count("*").alias("num_rows"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        (
            100 * F.avg(F.abs(error) / F.greatest(F.abs(actual), F.lit(_MAPE_EPSILON)))
        ).alias("mape"),
        r_squared(mse, variance, is_constant).alias("r2_score"),
        F.when(~is_constant, 1 - F.try_divide(F.var_pop(error), variance)).alias(
            "explained_variance"
        ),
    )


def accuracy_by_attribute(
    df: DataFrame, by: Sequence[str], attributes: Sequence[str]
) -> DataFrame:
    """Compute accuracy for each value of each protected attribute, read from string fields in the logged payload."""
    return (
        df.withColumn("_groups", js.extract_string_fields(PAYLOAD, *attributes))
        .select(
            *by,
            "actual_value",
            "prediction",
            stack(
                attributes,
                lambda name: {"group_value": F.col("_groups")[name]},
                "attribute",
            ),
        )
        .where(F.col("group_value").isNotNull())
        .groupBy(*by, "attribute", "group_value")
        .agg(F.count("*").alias("num_rows"), accuracy().alias("accuracy"))
    )
