"""Corpus reports over the documents and conversations tables, one per operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from traycount.llm.alignment import align_tokenizers
from traycount.llm.chat import format_chats, masked_text, read_turns, text_part
from traycount.llm.exact_duplicates import build_snapshot, exact_duplicates
from traycount.llm.katz import score_documents
from traycount.llm.language import fit_languages, predict_languages
from traycount.llm.licences import scan_licences
from traycount.llm.mixing import mix_sources
from traycount.llm.near_duplicates import near_duplicate_groups
from traycount.llm.packing import pack_documents
from traycount.llm.personal_data import KINDS, find_personal_data, written_spans
from traycount.llm.quality import judge_quality
from traycount.llm.repeats import remove_repeats
from traycount.llm.trie import digest_ends, prefix_trie


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def id_fold(folds: int) -> Column:
    """A document's fold, from 0 to ``folds`` - 1, by its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def vocabulary(folder: str | None = None, file: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def older_and_newer(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split documents at the middle of their ids, which grow with arrival; a null id is new."""
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = ((low or 0) + (high or 0)) // 2
    older = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    return docs.where(older), docs.where(~older)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of each document; a third of the ids is held out from learning."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(id_fold(3) == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return predict_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when sources are mixed at weights 1, 2, 3 in turn."""
    mixed = mix_sources(read_documents(spark, tables_dir).select("doc_id", "source", "text"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of each document: the newer half as a batch against the older half."""
    older, newer = older_and_newer(read_documents(spark, tables_dir))
    return exact_duplicates(build_snapshot(older), newer)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in each document."""
    return scan_licences(read_documents(spark, tables_dir))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of each piece of each document in training sequences of 2,048 tokens."""
    packed = pack_documents(read_documents(spark, tables_dir), vocabulary(), length=2048, end_id=1)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what reading them back gives."""
    chats = format_chats(messages.withColumn("parts", text_part(F.col("text"))))
    read = chats.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("loss")).alias("learnt"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document by a model that a tenth of the ids is held out from."""
    held_out = F.coalesce(id_fold(10) == 0, F.lit(False))
    scored = score_documents(read_documents(spark, tables_dir), train=~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document loses because a 20-word passage begins earlier, with a digest of what is kept."""
    cut = remove_repeats(read_documents(spark, tables_dir), window=20)
    return cut.select(
        "doc_id",
        "n_words",
        F.expr("aggregate(repeats, 0L, (sum, r) -> sum + r.end - r.start)").alias("n_removed"),
        F.sha2("text", 256).alias("kept_sha256"),
        "repeats",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of each document at a similarity of 0.85 over three-word shingles; the smallest doc_id stays."""
    return near_duplicate_groups(read_documents(spark, tables_dir), shingle_words=3, percent=85)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return judge_quality(read_documents(spark, tables_dir))


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentence piece tokenizer line up in each document."""
    aligned = align_tokenizers(
        read_documents(spark, tables_dir),
        vocabulary(file="byte_bpe_50k.json"),
        vocabulary(file="piece_bpe_32k.model"),
        groups_as=lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256)),
    )
    return aligned.withColumnRenamed("groups", "groups_sha256")


def shared_prefixes(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Nodes of the prefix trie of conversations, with a digest of the conversations that end at each."""
    trie = prefix_trie(messages, conversations)
    # Both sides grow with the conversations, so neither is broadcast.
    return trie.nodes.join(digest_ends(trie.ends).hint("merge"), "sequence", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by format, and all spans that formats and patterns find."""
    found = find_personal_data(read_documents(spark, tables_dir))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)) for k in range(4)]
    return found.select(
        "doc_id", *[(F.size("base") - rest).cast("long").alias(f"n_{kind}") for kind, rest in zip(KINDS, counts)], F.sha2(written_spans(F.col("base")), 256).alias("base_sha256"), written_spans(F.col("spans")).alias("spans")
    )
