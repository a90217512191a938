"""Streaming aggregations. In update mode, each emits only the rows changed by a micro-batch.

None uses a watermark, because late data must never be dropped. State size grows with the number
of variants, days or members, not with the number of rows processed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscan.functions.calls import call_day, has_low_quality, has_invalid_call_type
from cohortscan.operators.association import ScanOptions, associate
from cohortscan.operators.cohorts import Arms
from cohortscan.operators.frequencies import frequency_table
from cohortscan.operators.summaries import latest_revisions
from cohortscan.sources.results_csv import RESULT_COLUMNS, STATISTICS


def study_results(
    calls: DataFrame, arms: Arms, options: ScanOptions = ScanOptions()
) -> DataFrame:
    """Compute study results by ``variant_id``. ``arms`` must be fixed for the stream's lifetime."""
    return associate(frequency_table(calls, arms), options).selectExpr(*RESULT_COLUMNS)


def summary_results(
    summaries: DataFrame, options: ScanOptions = ScanOptions()
) -> DataFrame:
    """Compute results for the latest revision per ``trait``, ``site`` and ``variant_id``."""
    results = associate(latest_revisions(summaries), options)
    return results.selectExpr("trait", "site", "variant_id", "summary_id", *STATISTICS)


def daily_call_quality(calls: DataFrame) -> DataFrame:
    """Aggregate call volume and quality metrics by ``call_day``."""
    return calls.groupBy(call_day().alias("call_day")).agg(
        F.expr("count(*) AS n_calls"),
        F.expr("count_if(a_id IS NULL) AS n_unidentified"),
        F.expr("count_if(type = 'hom') AS n_hom"),
        F.count_if(F.expr("a_id IS NOT NULL") & has_invalid_call_type()).alias(
            "n_odd_type"
        ),
        F.count_if(has_low_quality()).alias("n_low_quality"),
        F.expr("avg(read_depth) AS mean_depth"),
    )


def member_listings(listings: DataFrame) -> DataFrame:
    """Count records by ``cohort_id`` and ``sample_id``. Null ids form one group per cohort."""
    return listings.groupBy("cohort_id", "sample_id").agg(
        F.expr("count(*) AS n_listings")
    )


def sizes_from_members(members: DataFrame) -> DataFrame:
    """Compute cohort sizes and null-id and duplicate counts from stored ``member_listings``."""
    return members.groupBy("cohort_id").agg(
        F.expr("count(sample_id) AS n_members"),
        F.expr("2 * count(sample_id) AS n_alleles"),
        F.expr("sum(IF(sample_id IS NULL, n_listings, 0)) AS n_null_ids"),
        F.expr("sum(IF(sample_id IS NULL, 0, n_listings - 1)) AS n_repeats"),
    )
