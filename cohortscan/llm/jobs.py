"""Jobs that run each operator on a corpus folder with its production settings.

The folder holds ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings`` as
Parquet. Jobs with large outputs return checksums, which are enough to verify or compare runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortscan.llm import bpe, quality_classifier, toxicity
from cohortscan.llm.conversations import repair_conversations, build_repair_report
from cohortscan.llm.corpus import read_table, get_tokenizer_path
from cohortscan.llm.embedding_dedup import find_near_duplicate_vectors
from cohortscan.llm.html_extraction import extract_text
from cohortscan.llm.lm_scoring import score_documents
from cohortscan.llm.ngram_counts import count_ngrams
from cohortscan.llm.packing import (
    split_documents,
    pack_sequences,
    assign_pieces_to_sequences,
)
from cohortscan.llm.quality_rules import apply_quality_rules
from cohortscan.llm.simhash import find_near_duplicates
from cohortscan.llm.token_store import read_tokens, write_tokens
from cohortscan.llm.tokenizing import Tokenizer
from cohortscan.llm.whitening import fit_whitening, identity_error, whitened
from cohortscan.sources.outputs import write_table
from cohortscan.sources.scratch import materialize, resolve_output_folder

TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
STORE_END_ID = 2
PACKING_END_ID = 0
CLEAN_GRADE = 2
_DOC_HOLDOUT_SQL = "coalesce(crc32(string(doc_id)) % 10 = 0, false)"
_LABEL_HOLDOUT_SQL = "coalesce(crc32(string(doc_id)) % 5 = 0, false)"
# Fixed-point embeddings are quantized in steps of 1/1024, with an offset that keeps them positive.
_STEPS_PER_UNIT = 1024
_FIXED_POINT_ORIGIN = 100_000


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main statistics and whether it passes the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = apply_quality_rules(read_table(spark, sf_dir, "documents"))
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_text(read_table(spark, sf_dir, "pages"))
    return extracted.selectExpr("*", "bigint(length(text)) AS n_chars")


def quality_model(
    spark: SparkSession, sf_dir: str
) -> quality_classifier.QualityModel | None:
    """Train the quality classifier on the folder's labelled documents."""
    ratings = quality_classifier.grades_from_flags(read_table(spark, sf_dir, "labels"))
    return quality_classifier.train(read_table(spark, sf_dir, "documents"), ratings)


def document_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is more likely clean than not."""
    docs = read_table(spark, sf_dir, "documents")
    return quality_classifier.grade_documents(
        docs, quality_model(spark, sf_dir), CLEAN_GRADE
    )


def stored_tokens(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to the token store ``<out_dir>/tokens`` and summarize its contents."""
    store_dir = f"{resolve_output_folder(spark, out_dir, 'token-store')}/tokens"
    tokenizer = Tokenizer(
        spark, get_tokenizer_path(TOKENIZER, tokenizer_dir), STORE_END_ID
    )
    write_tokens(read_table(spark, sf_dir, "documents"), store_dir, tokenizer)
    return read_tokens(spark, store_dir).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and connected component."""
    return find_near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def text_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and its connected component of near duplicates."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the position of each document piece in the training sequences."""
    path = get_tokenizer_path(TOKENIZER, tokenizer_dir)
    pieces = split_documents(docs, Tokenizer(docs.sparkSession, path, PACKING_END_ID))
    return assign_pieces_to_sequences(
        pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents and pack their token ids into training sequences."""
    path = get_tokenizer_path(TOKENIZER, tokenizer_dir)
    return pack_sequences(docs, Tokenizer(docs.sparkSession, path, PACKING_END_ID))


def packed_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents with an n-gram language model trained on a 90% split."""
    docs = read_table(spark, sf_dir, "documents")
    model = count_ngrams(docs.filter(f"NOT {_DOC_HOLDOUT_SQL}"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{_DOC_HOLDOUT_SQL} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with BPE, returning token counts and checksums."""
    vocabulary = bpe.Vocabulary.from_file(
        get_tokenizer_path(MULTILINGUAL_RANKS, tokenizer_dir)
    )
    return bpe.round_trip(
        read_table(spark, sf_dir, "documents"), vocabulary
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out 20% of the labels from training.

    ``predicted`` indicates whether a text is more likely toxic than not, and ``flagged`` whether
    its score meets the per-language threshold.
    """
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    model = toxicity.train(docs, labels.filter(f"NOT {_LABEL_HOLDOUT_SQL}"))
    return toxicity.score_documents(docs, model).selectExpr(
        "doc_id",
        f"{_LABEL_HOLDOUT_SQL} AS held_out",
        "score",
        "int(score >= 0.5D) AS predicted",
        "threshold",
        "flagged",
    )


def store_repairs(turns: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write repaired conversations to ``<out_dir>/conversations`` and return a report on each."""
    output_dir = resolve_output_folder(turns.sparkSession, out_dir, "repairs")
    return build_repair_report(
        write_table(repair_conversations(turns), f"{output_dir}/conversations")
    )


def whitened_embeddings(
    spark: SparkSession, sf_dir: str, n_components: int = 8
) -> DataFrame:
    """Return each valid embedding's whitened coordinates, one row per component, with fit metrics.

    Values are first quantized to fixed point. A vector's ``deviation``, its squared distance from
    the mean times the square of ``n``, is then an exact integer, or null if it overflows 63 bits. A
    value that is too large for fixed point is treated as non-finite.
    """
    quantize_sql = f"IF(abs(c) < 1e12D, floor({_STEPS_PER_UNIT} * double(c)) + {_FIXED_POINT_ORIGIN}, NULL)"
    embeddings = read_table(spark, sf_dir, "embeddings")
    quantized = materialize(
        embeddings.selectExpr(
            "vec_id", f"transform(embedding, c -> {quantize_sql}) AS x"
        )
    )
    model = fit_whitening(quantized, n_components, "x")
    quantized = quantized.filter(
        f"size(x) = {len(model.mean)} AND size(array_compact(x)) = size(x)"
    )
    totals = quantized.selectExpr("posexplode(x)").groupBy("pos").agg(F.try_sum("col"))
    sums = F.lit([total for _, total in sorted(totals.collect())]).cast("array<bigint>")
    scaled_diffs = F.zip_with(
        "x", sums, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(model.n)), s)
    )
    deviation = F.aggregate(
        scaled_diffs, F.expr("0L"), lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
    projected = quantized.select(
        "vec_id", deviation.alias("deviation"), whitened(model, "x").alias("all")
    )
    return projected.select("*", F.posexplode("all")).select(
        "vec_id",
        F.expr("pos + 1 AS component"),
        F.expr(f"{model.n}L AS n"),
        "deviation",
        F.expr("col AS whitened"),
        F.lit(model.explained)[F.col("pos")].alias("explained"),
        F.lit(identity_error(quantized, model, "x")).alias("identity_error"),
    )
