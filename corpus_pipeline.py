"""From raw documents to token ids: keep what is language, once, and unseen by benchmarks.

Each stage works on everything that the one before it kept. Stages return the columns of
`documents`; the last one adds the token ids.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import decontaminate, language_id, line_dedup, near_dedup, pieces
from tripmart.session import scratch_path


#: A text in a known language shares at least this part of its n-grams with the language. Held-out
#: clean documents reach 0.40 and more, languages without labels up to 0.22, letter noise about 0.
MIN_COVERAGE = 0.3
#: With fewer letters, clean texts can miss the bound by one rare word, so they aren't held to it.
JUDGED_LETTERS = 20


def beside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """The rows that `operator` returns, without the columns it adds, and with input columns of these names kept."""
    own = {c: f"own {c}" for c in added if c in docs.columns}
    found = operator(docs.withColumnsRenamed(own) if own else docs)
    return found.select(*[F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns]) if own else found.select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters, and those in no language that `lang` names.

    Null and empty texts have no letters. If there are no labels to learn from, all documents with
    letters stay. Repeated rows are judged alike.
    """
    model = language_id.learn_filter(docs, "text", "lang", F.col("doc_id"))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = F.col("text").rlike(rf"(?:\p{{L}}\P{{L}}*+){{{JUDGED_LETTERS}}}")
    known = (F.col("lang_pred") != "und") & ((F.col("coverage") >= MIN_COVERAGE) | ~judged)
    return beside(docs, lambda d: language_id.identify_languages(d, model).where(known), "lang_pred", "score", "coverage")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that stand in three documents or more, except in one of them. A null text becomes empty."""
    return beside(docs, line_dedup.drop_shared_lines, "n_lines", "n_dropped")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Texts without words are near nothing and stay. Rows that repeat an id and its text are one
    document, which stays or goes as it is.
    """
    groups = near_dedup.group_near_duplicates(docs)
    return docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. Null and empty texts hold none."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return beside(docs, lambda d: decontaminate.find_benchmark_passages(d, benchmark).where(F.size("hits") == 0), "n_words", "hits", "item_ids")


def add_piece_ids(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text; a null or empty text has none."""
    return pieces.encode_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("piece_ids", add_piece_ids),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to `documents`; each result is stored in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
