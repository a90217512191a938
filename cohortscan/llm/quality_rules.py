"""Quality rules that adapt to each language and source.

Fixed thresholds on word length or symbol ratio suit some sources and not others. Instead, a
document is rejected when its statistics are a multivariate outlier for its language and source.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.llm.robust_covariance import McdEstimator, chi2_quantile, with_distances
from cohortscan.llm.text_statistics import COUNT_COLUMNS, compute_text_statistics
from cohortscan.operators.joins import summary_join
from cohortscan.operators.row_masks import AddressableTable
from cohortscan.sources.scratch import materialize

# All of these vary in ordinary prose, so they can be standardized per group. Rare categories such
# as symbols and digits are counted within a broader category. After the Anscombe transform, a
# proportion of n words has a sampling variance of 1 / (4n), regardless of its value.
_STATISTICS = (
    "ln(word_chars / n_words)",
    *(
        f"asin(sqrt((n_{category}_words + 0.375D) / (n_words + 0.75D)))"
        for category in ("short", "signed", "capital", "echoed")
    ),
)


@dataclass(frozen=True)
class QualityRules:
    """Two fixed thresholds, and the outlier test's false positive rate on normally distributed data.

    A statistic can be constant within a group, such as capitalization in a caseless script. Every
    variance is therefore increased by the sampling variance of a text ``floor_length`` times the
    corpus's typical length.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    false_alarms: float = 1e-5
    floor_length: float = 4.0


def _geometric_mean_lengths(points: DataFrame) -> tuple[float, DataFrame]:
    """Return the geometric mean length of distinct texts, globally and per group (``typical``)."""
    bins = points.filter("x IS NOT NULL").groupBy(
        "group", F.expr("round(ln(n_words), 1) AS size")
    )
    histogram = materialize(bins.agg(F.approx_count_distinct("identity").alias("n")))
    global_mean = histogram.selectExpr(
        "coalesce(round(exp(sum(n * size) / sum(n))), 1)"
    ).first()[0]
    n_prior = McdEstimator.borrowed_rows
    smoothed_expr = f"round(exp((sum(n * size) + {n_prior} * ln({global_mean})) / (sum(n) + {n_prior}))) AS typical"
    return global_mean, histogram.groupBy("group").agg(F.expr(smoothed_expr))


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), carry: Sequence[str] = ()
) -> DataFrame:
    """Return each row's text statistics, along with ``base_failed``, ``distance`` and ``kept``.

    Texts that are too short or too repetitive, including null and empty ones, fail the base rules.
    They have a null distance and are excluded from the estimates. A null language or source forms
    its own group. Exact duplicates get the same result and, together with most near duplicates,
    count once in the estimates. Estimates for a source with few texts are shrunk toward those of
    its language. Empty input returns no rows.

    A text that is shorter than is typical of its group has noisier statistics, so its distance is
    scaled down accordingly. Equal distances get the same result, and a row exactly at the threshold
    is kept.
    """
    failed_expr = (
        f"(n_words < {max(rules.min_words, 1)}"
        f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words)"
    )
    text_stats = materialize(compute_text_statistics(docs, carry))
    points = text_stats.selectExpr(
        "*",
        f"{failed_expr} AS base_failed",
        "to_json(array(lang, source)) AS group",
        "to_json(array(lang)) AS family",
        "min_hash AS identity",
        f"IF({failed_expr}, NULL, array({', '.join(_STATISTICS)})) AS x",
    )
    threshold = chi2_quantile(1 - rules.false_alarms, len(_STATISTICS)) ** 0.5
    global_length, group_lengths = _geometric_mean_lengths(points)
    floor_words = rules.floor_length * global_length
    estimator = McdEstimator(((4 * floor_words) ** -0.5,) * len(_STATISTICS))
    scored = summary_join(
        with_distances(points, estimator), group_lengths, "group", "left"
    )
    distance_expr = (
        f"distance * sqrt(least(n_words / least(typical, {floor_words}D), 1))"
    )
    return scored.selectExpr(
        "doc_id",
        "text_hash",
        "lang",
        "source",
        *carry,
        *COUNT_COLUMNS,
        "base_failed",
        f"{distance_expr} AS distance",
        f"NOT base_failed AND {distance_expr} <= {threshold}D AS kept",
    )


def drop_outliers(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules``, with all columns, without shuffling them."""
    table = AddressableTable(docs)
    results = apply_quality_rules(
        table.select("doc_id", "text", "lang", "source"), rules, ["address"]
    )
    return table.without(results.filter("NOT kept"))
