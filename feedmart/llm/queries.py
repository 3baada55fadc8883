"""Queries that apply each operator to a whole corpus, given a SparkSession and a corpus folder."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm import chat
from feedmart.llm.corpus import Corpus
from feedmart.llm.exact_dedup import mark_duplicates
from feedmart.llm.language import fit_language, identify_language
from feedmart.llm.licenses import scan_licenses
from feedmart.llm.mixing import mix_sources
from feedmart.llm.near_dedup import find_near_duplicate_groups
from feedmart.llm.packing import assemble_sequences, pack_sequences
from feedmart.llm.quality import fit_quality, quality_score
from feedmart.llm.search import quantize, top_k
from feedmart.llm.tokens import tokenize
from feedmart.llm.toxicity import fit_toxicity, toxicity_score
from feedmart.llm.training import in_fold
from feedmart.operators.joins import lookup_join
from feedmart.sources.scratch import checkpoint_eagerly

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a lexicon fitted with a fifth of the labels held out."""
    corpus = Corpus(spark, folder)
    held_out = in_fold(0, 5)
    lexicon = fit_toxicity(corpus.documents, corpus.labels.filter(~held_out))
    return _predict_labels(
        corpus.texts, held_out, toxicity_score(F.col("text"), lexicon)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality using a CRF trained with a third of the labels held out."""
    corpus = Corpus(spark, folder)
    held_out = in_fold(1, 3)
    model = fit_quality(corpus.documents, corpus.labels.filter(~held_out))
    return _predict_labels(corpus.texts, held_out, quality_score(F.col("text"), model))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a network trained with a third of them held out."""
    corpus = Corpus(spark, folder)
    held_out = in_fold(1, 3)
    model = fit_language(corpus.documents.filter(~held_out))
    predictions = corpus.texts.withColumn(
        "found", identify_language(F.col("text"), model)
    )
    language = F.col("found.language").alias("lang_pred")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), language, "found.score"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences declared in each document, with the matching sentences."""
    return scan_licenses(Corpus(spark, folder).texts).select(
        "doc_id", "license", "license_category", "licenses", "license_sentences"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    return mark_duplicates(Corpus(spark, folder).texts, keep="largest").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, marking the smallest id as kept."""
    return find_near_duplicate_groups(Corpus(spark, folder).texts)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(Corpus(spark, folder).documents)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_layout(Corpus(spark, folder).texts)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training sequence's token ids, document ids and document start offsets."""
    texts = Corpus(spark, folder).texts
    pieces = tokenize(texts, get_tokenizer_path(), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return assemble_sequences(pack_sequences(pieces, SEQUENCE_TOKENS))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations as training text with loss mask spans."""
    messages = Corpus(spark, folder).conversations
    return chat.format_chats(
        messages.withColumn("parts", chat.text_parts(F.col("text")))
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by quantised inner product."""
    vectors = quantize(Corpus(spark, folder).embeddings, scale=256)
    return top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def get_tokenizer_path() -> Path:
    """Return the path of the training tokenizer under the ``TOKENIZER_DIR`` directory."""
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packing_layout(documents: DataFrame) -> DataFrame:
    """Tokenise and pack the documents, replacing each piece's token ids with a checksum."""
    pieces = tokenize(documents, get_tokenizer_path(), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format text conversations, then hash the turns and loss text parsed from the output.

    Matching digests confirm that the template is lossless and the loss mask is aligned. SHA-256
    cannot be partially aggregated, so this audit, unlike formatting, concatenates a conversation's
    segments. Only the few conversations that may have multiple segments need a second shuffle.
    """
    messages = conversations.select(
        "conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts")
    )
    in_first_segment = F.col("turn").between(0, chat.SEGMENT_TURNS - 1).eqNullSafe(True)
    multi_segment_ids = checkpoint_eagerly(
        messages.filter(~in_first_segment).select("conv_id").distinct()
    )
    single_segment = lookup_join(
        messages, multi_segment_ids, "conv_id", "left_anti"
    ).repartition("conv_id")
    return _compute_digests(single_segment).union(
        _compute_digests(
            lookup_join(messages, multi_segment_ids, "conv_id", "left_semi")
        )
    )


def _compute_digests(messages: DataFrame) -> DataFrame:
    formatted = F.col("formatted")
    turns = F.transform(
        chat.parse_turns(formatted),
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    parsed_segments = chat.format_chats(messages).select(
        "conv_id",
        "segment",
        turns.alias("turns"),
        chat.extract_loss_texts(formatted, F.col("loss_spans")).alias("trained"),
        F.length(formatted).alias("formatted_chars"),
    )

    def concat_segments(col_name: str) -> Column:
        sorted_texts = F.sort_array(F.collect_list(F.struct("segment", col_name)))[
            col_name
        ]
        return F.array_join(F.flatten(sorted_texts), "")

    return parsed_segments.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(concat_segments("turns"), 256).alias("turns_sha256"),
        F.length(concat_segments("trained")).cast("bigint").alias("loss_chars"),
        F.sha2(concat_segments("trained"), 256).alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )


def _predict_labels(texts: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = texts.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
