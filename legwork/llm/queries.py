"""Queries that run each corpus operator on a full table in a data directory and return compact, verifiable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legwork.llm.bpe import BytePairTokenizer
from legwork.llm.documents import text_or_empty
from legwork.llm.grid_join import link_embeddings
from legwork.llm.language import LanguageModel
from legwork.llm.lattice import PieceTrie
from legwork.llm.near_duplicates import with_duplicate_classes
from legwork.llm.packing import split_into_pieces, pack_pieces
from legwork.llm.privacy import BASE_KINDS, TERM, with_private_spans
from legwork.llm.quality_model import QualityFeatures, QualityModel
from legwork.llm.quality_rules import judge_quality
from legwork.llm.repeats import with_repeated_spans
from legwork.llm.toxicity import ToxicityModel
from legwork.llm.training import in_fold
from legwork.llm.vocabularies import resolve_vocabulary_path
from legwork.llm.word_bpe import WordTokenizer
from legwork.sources.tables import read_input


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document removal counts for repeats of 100 bytes or more, and a digest of the remaining bytes."""
    docs_with_spans = with_repeated_spans(read_input(spark, data_dir, "documents"))
    num_bytes = F.octet_length(text_or_empty()).cast("long")
    return docs_with_spans.select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one third of the labels from training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    labels = _read_training_labels(spark, data_dir, "quality", held_out)
    return _select_predictions(
        QualityModel.fit(docs, labels, QualityFeatures(metadata=("n_chars",))).score(
            docs
        ),
        held_out,
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all its spans as ``kind:start:end``, including disclosing terms."""
    docs_with_spans = with_private_spans(read_input(spark, data_dir, "documents"))

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs_with_spans.select(
        "doc_id",
        *(count_spans(kind.name) for kind in BASE_KINDS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != TERM)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a grammar, holding out one fifth of the labels when learning its lexicon."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = _read_training_labels(spark, data_dir, "toxic", held_out)
    return _select_predictions(ToxicityModel.fit(docs, labels).score(docs), held_out)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, base rule and outlier test results, and robust distance."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    verdicts = judge_quality(read_input(spark, data_dir, "documents"))
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_input(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    trie = PieceTrie.from_rank_file(
        resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    predictions = LanguageModel.fit(docs.where(~held_out), trie).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links at a cosine similarity of at least 0.95, and its connected component."""
    return link_embeddings(read_input(spark, data_dir, "embeddings"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class, identified by its first member, and whether it is that member."""
    return with_duplicate_classes(read_input(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "kept"
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count, and digests of its token ids and decoded text."""
    tokenizer = BytePairTokenizer(resolve_vocabulary_path("byte_bpe_50k.json"))
    return tokenizer.round_trip(read_input(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the 2,048-token sequences, with a checksum in place of its ids."""
    return pack_documents(read_input(spark, data_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenise documents with the word-level vocabulary and closing id 1, pack them, and add a CRC-32 of each piece's ids."""
    packed = pack_pieces(
        split_into_pieces(
            WordTokenizer(
                resolve_vocabulary_path("word_bpe_49k.json"), closing_id=1
            ).encode(docs)
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, column: str, held_out: Column
) -> DataFrame:
    return (
        read_input(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", F.col(column).alias("label"))
    )


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted_label = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted_label.alias("predicted"),
    )
