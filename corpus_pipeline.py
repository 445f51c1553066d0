"""Turn the documents table into packed training sequences, stage by stage.

Each stage is written as Parquet before the next reads it, so a stage can be looked
at, and a failure costs no more than the stage it struck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from traycount.llm.columns import set_aside
from traycount.llm.exact_duplicates import build_snapshot, exact_duplicates
from traycount.llm.graph import stored
from traycount.llm.language import UNKNOWN, fit_languages, predict_languages
from traycount.llm.mixing import mix_sources
from traycount.llm.near_duplicates import near_duplicate_groups
from traycount.llm.packing import pack_documents
from traycount.llm.queries import older_and_newer, read_documents, vocabulary
from traycount.operators.broadcast import broadcast_if_small


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is recognised; texts without a letter or a clear language go.

    Null and empty texts go too. Repeated rows stay or go together. If no document has a
    language label, there is nothing to compare with, and all documents stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    docs, names = set_aside(docs, ["text", "lang"])
    return predict_languages(docs, model, keep_text=True).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5)).select(names)


def _once(docs: DataFrame) -> DataFrame:
    """Rows that share id and text, once; few ids are repeated, so most rows are left where they are."""
    again = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1").select(F.col("doc_id").alias("again"))
    again = broadcast_if_small(stored(again, "corpus-repeated-ids"))
    same = F.col("doc_id").eqNullSafe(F.col("again"))
    return docs.join(again, same, "left_anti").union(docs.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the ids in ``dropped``, which grow with the corpus and are never broadcast."""
    return docs.join(dropped.select("doc_id").hint("merge"), "doc_id", "left_anti").select(docs.columns)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest of documents with the same text; of rows with the same id and text, one.

    Null and empty texts are equal to each other. Documents without an id stay, once for each text.
    """
    docs = _once(docs)
    older, newer = older_and_newer(docs)
    return _without(docs, exact_duplicates(build_snapshot(older), newer).where("not kept"))


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that is at least 0.8 similar over five-word shingles.

    Texts without words and documents without an id stay.
    """
    return _without(docs, near_duplicate_groups(docs, shingle_words=5, percent=80).where("not kept"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source near its target weight; a document comes as often as the mix repeats it.

    Documents without words count as nothing, whether they are taken or not. Those without a source are one source.
    """
    docs, names = set_aside(docs, ["doc_id", "text", "source"])
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(names)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document's pieces, with their place in sequences of 2,048 tokens.

    An empty text is an end mark alone. Copies of a document are in different sequences.
    """
    return pack_documents(docs, vocabulary())


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_similar_texts),
    ("source mix", weighted_mix),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
