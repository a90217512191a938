"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. The
three filters return the retained rows unchanged, including extra columns, and never shuffle them.
No stage truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortscan.llm import jobs
from cohortscan.llm.corpus import read_table
from cohortscan.llm.quality_classifier import drop_low_grades
from cohortscan.llm.quality_rules import drop_outliers
from cohortscan.llm.simhash import drop_near_duplicates
from cohortscan.sources.files import Files
from cohortscan.sources.outputs import write_table
from cohortscan.sources.scratch import ScratchScope, resolve_output_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source.

    A null id, language or source is treated as a regular value. Duplicate rows are kept or dropped
    together, and a text exactly at the threshold is kept.
    """
    return drop_outliers(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as junk or toxic; keep all rows if there are no training labels.

    The model is trained on the unfiltered corpus, which still contains junk examples. Null and
    empty texts count as junk, duplicate rows are kept or dropped together, and a text with a
    probability of exactly 0.5 is kept.
    """
    return drop_low_grades(docs, jobs.quality_model(spark, sf_dir), jobs.CLEAN_GRADE)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null and empty texts form one group. Null ids sort last, and ties are broken by text hash.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all token ids into sequences of at most 2,048 tokens, splitting only longer documents.

    Each output row is one sequence, with its token ``ids`` and document ``pieces``. A null or empty
    text yields only the EOS token, and rows with null or duplicate ids are packed as usual.
    """
    return jobs.training_sequences(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("simhash_near_dedup", near_duplicates),
    ("best_fit_packing", packing),
]


def _apply_stages(
    stages: Sequence[tuple], docs: DataFrame, sf_dir: str, output_root: str
) -> DataFrame:
    for name, stage in stages:
        with ScratchScope():
            docs = write_table(
                stage(docs.sparkSession, docs, sf_dir), f"{output_root}/{name}"
            )
    return docs


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to ``<out_dir>/<stage>``."""
    output_root = resolve_output_folder(spark, out_dir, "corpus")
    return _apply_stages(
        STAGES, read_table(spark, sf_dir, "documents"), sf_dir, output_root
    )


def resume(
    spark: SparkSession, sf_dir: str, completed_dir: str, out_dir: str
) -> DataFrame:
    """Resume from the stage output in ``completed_dir``, running only the subsequent stages.

    The directory must still be named after its stage and must contain a ``_SUCCESS`` marker.
    """
    stage_names = list(dict(STAGES))
    completed_stage = completed_dir.rstrip("/").rpartition("/")[2]
    if completed_stage not in stage_names or not Files(spark).exists(
        f"{completed_dir}/_SUCCESS"
    ):
        raise ValueError(f"{completed_dir} is not the whole result of a stage")
    remaining_stages = STAGES[stage_names.index(completed_stage) + 1 :]
    output_root = resolve_output_folder(spark, out_dir, "corpus")
    return _apply_stages(
        remaining_stages, spark.read.parquet(completed_dir), sf_dir, output_root
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line or ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="where each stage's result goes")
    parser.add_argument(
        "--after", metavar="FOLDER", help="continue from this finished stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    if args.after:
        resume(spark, args.corpus, args.after, args.out_dir)
    else:
        run(spark, args.corpus, args.out_dir)


if __name__ == "__main__":
    main()
