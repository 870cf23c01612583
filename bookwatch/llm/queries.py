"""Reports that run each operator on a full corpus folder with the production settings."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, sha2, size

from bookwatch.llm.boosting import Forest
from bookwatch.llm.corpus import in_fold, read_table
from bookwatch.llm.extraction import extract_main_text
from bookwatch.llm.fingerprints import with_fingerprints
from bookwatch.llm.language import UNDETERMINED, identify_language, train_dictionaries
from bookwatch.llm.mixing import Mix, mix_sources
from bookwatch.llm.near_duplicates import near_duplicate_groups
from bookwatch.llm.neighbours import build_index
from bookwatch.llm.packing import pack_pieces
from bookwatch.llm.quality import score_quality, train_quality_model
from bookwatch.llm.secret_scan import PATTERNS, find_secrets, format_spans
from bookwatch.llm.tokens import tokenize_and_split, tokenizer_file
from bookwatch.llm.toxicity import score_toxicity, train_toxicity_model

MIN_QUALITY = 0.3
MIN_TOXICITY = 0.7

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

QUERY_EVERY = 20

DUPLICATE_GROUPS_SQL = (
    Path(__file__).parent / "sql" / "duplicate_groups.sql"
).read_text("utf-8")
"""DuckDB reference query for `duplicate_groups`, using an all-pairs comparison."""


def quality_model(spark: SparkSession, folder: str) -> Forest:
    """Train the quality model on a corpus, holding out one fifth of the labels."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(0, 5))
    return train_quality_model(read_table(spark, folder, "documents"), labels)


def training_mix(docs: DataFrame) -> Mix:
    """Build a training mix of 1.5 times the corpus size, using each document at most twice."""
    return mix_sources(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPEATS)


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the placement of each piece of `docs`, with its token ids replaced by a checksum."""
    pieces = tokenize_and_split(
        docs, tokenizer_file(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _select_predictions(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, prediction and held-out flag."""
    scored_df = score_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    return _select_predictions(scored_df, in_fold(0, 5), MIN_QUALITY)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and position assigned to each document piece."""
    return packing_manifest(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the plaintext ones."""
    plaintext_spans = F.filter("secrets", lambda span: span["layers"] == "")

    def count_spans(kind: str) -> Column:
        return size(F.filter(plaintext_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PATTERNS],
        sha2(format_spans(plaintext_spans), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return training_mix(read_table(spark, folder, "documents")).usage()


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out one third of the labels from training."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _select_predictions(score_toxicity(docs, model), held_out, MIN_TOXICITY)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    return build_index(vectors).search(vectors.filter(col("vec_id") % QUERY_EVERY == 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions as rejected."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(0, 5)
    return identify_language(docs, train_dictionaries(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        col("closest_language").alias("lang_pred"),
        col("confidence").alias("score"),
        "margin",
        (col("language") == UNDETERMINED).alias("rejected"),
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint: the hashes selected by winnowing and their positions."""
    return with_fingerprints(read_table(spark, folder, "documents")).select(
        "doc_id", "fingerprint"
    )


REPORTS = (
    document_fingerprints,
    document_languages,
    duplicate_groups,
    nearest_neighbours,
    packed_pieces,
    page_texts,
    quality_scores,
    secret_spans,
    source_mix,
    toxicity_scores,
)
