"""The operators of this package applied to whole tables, one function ``(spark, tables_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import bpe, chat_format, collocations, decontaminate, hard_negatives, hmm_lm, jaccard_join, language_id, minhash, quality_rules, repeated_passages, toxicity, url_reputation
from panelkit.llm.texts import held_out
from panelkit.sources.tables import read_table

ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its token ids and of the text decoded from them."""
    docs = bpe.encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), _digest(ids).alias("ids_sha256"), _digest(F.col("decoded")).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's host, path, fitting rule and verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return url_reputation.filter_urls(pages, ALLOWED, BLOCKED).select("page_id", "host", "path", "rule", "verdict", "bad_share", "bad_at_least")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language; a quarter of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", held_out("doc_id", 4, 2).alias("held_out"))
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability of being toxic; a fifth of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out("doc_id", 5, 0).alias("held_out"))
    labels = read_table(spark, tables_dir, "labels").where(~held_out("doc_id", 5, 0))
    weights = toxicity.train(toxicity.labelled_texts(docs, labels))
    return toxicity.score(docs, weights).select("doc_id", "held_out", "score", "predicted")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its formatted examples.

    The turns come from the last example, the trainable text from the targets of all.
    """
    found = chat_format.training_examples(turns)
    found = found.withColumn("formatted", F.concat("context", "target", "ending"))
    whole = F.max(F.when(F.col("is_last"), F.col("formatted")))
    per = found.groupBy("conv_id").agg(
        whole.alias("whole"), F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "target"))), lambda e: chat_format.unescape(e["target"])), "").alias("loss"),
        F.count(F.when(F.col("ending") != "", 1)).alias("n_replies"))
    per = per.withColumn("turns", chat_format.read_turns(F.col("whole")))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return per.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), _digest(lines).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), _digest(F.col("loss")).alias("loss_sha256"), "formatted_chars", "n_replies")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, distances and verdict under the quality rules."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.judge(docs, quality_rules.language_references(docs))
    return judged.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "class_distance", "word_distance")


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's log-probability; a seventh of the documents is held out from training."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out("doc_id", 7, 2).alias("held_out"))
    encoded = hmm_lm.encode(docs)
    return hmm_lm.score(encoded, hmm_lm.count_words(encoded), hmm_lm.train(encoded))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited or not, with the item and the share copied."""
    return decontaminate.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of shingles and the smallest id among its near copies."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return jaccard_join.near_duplicate_groups(docs).select("doc_id", "n_shingles", "component_id")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's bytes, removed bytes and spans, and a digest of what is left without repeated passages."""
    docs = repeated_passages.remove_repeated(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sketched_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of word pairs, the smallest id among its near copies, and whether it is the one kept."""
    found = minhash.near_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"), size=2)
    return found.select("doc_id", "n_shingles", "component_id", F.col("is_first").alias("kept"))


def mined_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector; a seventh of the vectors moves on to the next label first."""
    rows = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(rows.withColumn("label", moved), "vec_id % 50 = 0")


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"))
