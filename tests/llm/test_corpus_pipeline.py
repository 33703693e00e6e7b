from pyspark.sql import functions as F

from corpus_pipeline import drop_benchmark_passages, drop_shared_lines, keep_known_languages, keep_one_of_near_duplicates, run
from tripmart.llm.pieces import decode_pieces

# Made-up sentences; the last three are letter noise, a language without labels, and no letters.
KNOWN = ["the quick brown fox jumps over lazy dogs while singing", "der schnelle braune fuchs springt über faule hunde und singt"]
SHORT = ["fox", "ok", "zebra"]
OTHER = ["xqzvk wpjgh bvmzt qkxwj zzpfh gkvbq", "быстрая лиса прыгает через ленивых собак", "123 — !!"]


def documents(spark):
    rows = [(i, KNOWN[i % 2], "ab"[i % 2]) for i in range(40)]
    rows += [(100 + i, text, None) for i, text in enumerate([KNOWN[0][4:40], *SHORT, *OTHER, None])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def kept(spark, docs):
    found = keep_known_languages(spark, docs.withColumn("score", F.lit("own")), "").collect()
    assert all(r.score == "own" for r in found)
    return {r.text for r in found}


def test_unknown_languages_and_noise_go(spark):
    assert kept(spark, documents(spark)) == {*KNOWN, KNOWN[0][4:40], *SHORT}


def test_lettered_documents_stay_without_labels(spark):
    docs = documents(spark).withColumn("lang", F.lit(None).cast("string"))
    assert kept(spark, docs) == {*KNOWN, KNOWN[0][4:40], *SHORT, *OTHER[:2]}


NOTICE = "This notice stands on many pages."
ARTICLE = " ".join(f"word{i}" for i in range(60))
QUESTION = "which of these made up questions has exactly one right answer in the end"


def texts_after(stage, spark, rows, folder=""):
    """doc_id and text of what a stage keeps of (doc_id, text) rows, whose other columns have names that operators use."""
    docs = spark.createDataFrame([(*r, 7, 8) for r in rows], "doc_id long, text string, hits int, n_lines int").repartition(3)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns and all((r.hits, r.n_lines) == (7, 8) for r in found.collect())
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_shared_lines_stay_in_one_document(spark):
    rows = [(i, f"own line {i}\n{NOTICE}") for i in range(4)] + [(8, None), (9, ""), (10, "own line 10")]
    assert texts_after(drop_shared_lines, spark, rows) == sorted([(0, "own line 0"), (1, "own line 1"), (2, "own line 2"), rows[3], (8, ""), *rows[5:]], key=str)


def test_one_of_near_duplicates_stays(spark):
    rows = [(5, ARTICLE), (3, ARTICLE + " more"), (4, ARTICLE.upper()), (6, "something else"), (7, None), (8, ""), (6, "something else")]
    assert texts_after(keep_one_of_near_duplicates, spark, rows) == sorted([rows[1], *rows[3:]], key=str)


def benchmark_folder(spark, scratch):
    spark.createDataFrame([("q1", QUESTION), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def test_documents_with_benchmark_passages_go(spark, scratch):
    rows = [(1, f"{ARTICLE} {QUESTION.upper()}!"), (2, ARTICLE), (3, QUESTION[:30]), (4, None), (5, ""), (2, ARTICLE)]
    assert texts_after(drop_benchmark_passages, spark, rows, benchmark_folder(spark, scratch)) == sorted(rows[1:], key=str)


def test_all_stages_in_a_row(spark, scratch):
    words = KNOWN[0].split()
    plain = [" ".join(words[(i * k) % len(words)] for k in range(1, 40)) + f" {words[i % 9]}{words[i % 7]}" for i in range(1, 9)]
    rows = [(i, f"{text}\n{NOTICE}", "aa") for i, text in enumerate(plain)]
    rows += [(20, plain[2], "aa"), (21, f"{plain[3]} {QUESTION}", "aa"), (22, "123", None), (23, None, "aa"), (24, "", None)]
    folder = benchmark_folder(spark, scratch)
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{folder}/documents.parquet")
    found = run(spark, folder)
    got = {r.doc_id: r for r in decode_pieces(found).collect()}
    assert found.columns[:3] == ["doc_id", "text", "lang"]
    assert not got.keys() & {20, 21, 22, 23, 24} and got.keys() <= set(range(8)) and 2 in got
    assert all(r.decoded == r.text and len(r.piece_ids) > 0 for r in got.values())
    assert sum(NOTICE in r.text for r in got.values()) <= 1
