"""Removal of lines that many documents share: menus, licences, notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.session import checkpoint_root

#: Most line keys that count as frequent; a frequent one makes up more than this part of all lines.
FREQUENT_KEYS = 10_000
WHITE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(WHITE))
    # lower() also changes letters beyond ASCII, so it serves only lines that have none.
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def drop_shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop lines whose key occurs in `min_docs` documents, except in the largest id holding it.

    Keys shorter than `min_chars` code points are left alone. Returns every input row with
    `text` replaced by the remaining lines, plus `n_lines` (before dropping) and `n_dropped`;
    input columns with these two names are replaced. A null text is one empty line. Rows that
    repeat an id count as one document and all keep or lose a line alike. A row without an id
    isn't counted as a document and loses every line that is dropped elsewhere.

    Only line hashes (128 bits) and positions are shuffled by line; texts move once, to meet
    the positions that they lose. Frequent keys, of which there can only be FREQUENT_KEYS, are
    sent to all tasks, so that the lines of one key never meet in one task.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(doc_id).alias("doc"), whole.alias("text"), F.xxhash64(whole).alias("version"))
    lines = (
        rows.select("doc", "version", F.posexplode(F.split("text", "\n", -1)).alias("at", "line"))
        .select("doc", "version", "at", line_key(F.col("line")).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc", "version", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    checkpoint_root(docs.sparkSession)
    counts = lines.groupBy("h1", "h2").agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("keeper"), F.count("*").alias("n"))
    shared = counts.where(F.col("docs") >= min_docs).select("h1", "h2", "keeper", "n").checkpoint()
    # A key has at least min_chars characters, which bounds the number of lines, and so that of frequent keys.
    most_lines = (rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0) // max(min_chars, 1)
    is_frequent = F.col("n") > most_lines // FREQUENT_KEYS
    frequent = shared.where(is_frequent).select(F.col("h1").alias("f1"), F.col("h2").alias("f2"), F.col("keeper").alias("frequent_keeper"))
    lost = (
        lines.join(F.broadcast(frequent), (F.col("h1") == F.col("f1")) & (F.col("h2") == F.col("f2")), "left")
        # Lines with a frequent key need no other match, so they are dealt out by document.
        .withColumn("h1", F.when(F.col("frequent_keeper").isNull(), F.col("h1")).otherwise(F.xxhash64("doc", "at")))
        .join(shared.where(~is_frequent).drop("n"), ["h1", "h2"], "left")
        .withColumn("keeper", F.coalesce("frequent_keeper", "keeper"))
        .where(F.col("keeper").isNotNull() & ~F.col("doc").eqNullSafe(F.col("keeper")))
        .groupBy(F.col("doc").alias("lost_doc"), F.col("version").alias("lost_version"))
        .agg(F.collect_set("at").alias("lost"))
    )
    found = rows.join(lost, F.col("doc").eqNullSafe(F.col("lost_doc")) & (F.col("version") == F.col("lost_version")), "left")
    n_lines = F.char_length("text") - F.char_length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    # The one-element array binds the split text to a name, so that it is split once.
    remaining = F.transform(
        F.array(F.split("text", "\n", -1)),
        lambda all_lines: F.array_join(
            F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("lost")), lambda at: all_lines[at]), "\n"
        ),
    )[0]
    outputs = {
        text: F.when(F.col("lost").isNull(), F.col("text")).otherwise(remaining),
        "n_lines": n_lines.cast("long"),
        "n_dropped": F.coalesce(F.size("lost"), F.lit(0)).cast("long"),
    }
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return found.select(*[(outputs[c] if c == text else F.col("row").getField(c)).alias(c) for c in kept], *[outputs[c].alias(c) for c in ("n_lines", "n_dropped")])


def shared_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: lines before dropping, lines dropped and a digest of the remaining text."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
