"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder) and returns a table. It is written as
Parquet and read again as the next stage's ``docs``, so a lost executor costs one
stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.llm.common import table, tokenizer_file
from logpulse.llm.language import UNKNOWN, fit_languages, identify_languages
from logpulse.llm.near_copies import drop_near_copies
from logpulse.llm.packing import pack, token_pieces
from logpulse.llm.passages import remove_passages
from logpulse.llm.ranking import fit_quality, score_quality
from logpulse.session import stage_table


#: A text this many times as surprising, letter by letter, as is usual for its likeliest language is in another one.
OTHER_LANGUAGE = 2.5


def keep_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the labelled ones are written in; set ``lang`` where it is missing.

    Short texts in a language much like a known one may stay.
    """
    found = identify_languages(docs, fit_languages(docs, tokenizer_file("piece_bpe_32k.model")))
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_surprise") < OTHER_LANGUAGE)).withColumn("lang", F.coalesce("lang", "lang_pred"))
    return kept.select(docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as poor."""
    model = fit_quality(docs, table(spark, folder, "labels"))
    return score_quality(docs, model).where("quality_score >= 0.5").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs).select(docs.columns)


def cut_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once out of the texts; texts without any stay as they are."""
    cut = remove_passages(docs).withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024."""
    return pack(token_pieces(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


STAGES = [
    ("language", keep_languages),
    ("quality", keep_quality),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
