"""From raw documents to token ids: filter, deduplicate, decontaminate and tokenise a corpus.

Each stage takes (spark, docs, tables_dir) and works on everything the stage before it kept.
``run`` applies them in order; what a stage returns is written as Parquet and read again.
"""

from pyspark.sql import functions as F

from panelkit.llm import bpe, decontaminate, jaccard_join, quality_rules, repeated_passages
from panelkit.session import stored
from panelkit.sources.tables import read_table


def applied(operator, docs, *used):
    """Apply an operator to the columns ``used``, with all others packed away so that no name clashes; returns the columns of ``docs``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    found = operator(docs.select(*used, (F.struct(*others) if others else F.lit(0)).alias("others")))
    return found.select(*(F.col(c) if c in used else F.col("others")[c].alias(c) for c in docs.columns))


def good_quality(spark, docs, tables_dir):
    """Drop documents that the quality rules reject, those without a text among them."""
    judge = lambda d: quality_rules.judge(d, quality_rules.language_references(d)).where("kept")
    return applied(judge, docs, "doc_id", "text", "lang")


def one_of_near_copies(spark, docs, tables_dir):
    """Keep one document of each group of near copies (five words, similarity 0.8 or more).

    Repeated rows are copies of each other; documents without a word are all kept.
    """
    kept = applied(lambda d: jaccard_join.near_duplicate_groups(d, size=5, percent=80).where("is_first"), docs, "doc_id", "text")
    repeated = docs.groupBy(F.xxhash64("doc_id", "text")).count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark, docs, tables_dir):
    """Cut passages of 200 bytes or more that occur more than once; drop documents with nothing left.

    What a cut leaves of a letter goes as well.
    """
    spare = F.lit("\ufdd0")  # stands for replacement characters of the text itself, which are kept
    broken = F.lit("\ufffd")
    valid = F.make_valid_utf8(F.replace(F.col("kept").cast("string"), broken, spare))
    text = F.when(F.col("n_removed") > 0, F.replace(F.replace(valid, broken, F.lit("")), spare, broken)).otherwise(F.col("text"))
    cut = applied(lambda d: repeated_passages.remove_repeated(d).withColumn("text", text), docs, "doc_id", "text")
    if "n_chars" in cut.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast("long"))
    return cut.where(F.col("text").rlike(r"\S"))


def without_benchmark_items(spark, docs, tables_dir):
    """Drop documents that hold a benchmark item, edited or not; documents without an id or text stay."""
    leaks = decontaminate.find_leaks(docs.select("doc_id", "text"), read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("leaked")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked")), "left_anti")


def tokenised(spark, docs, tables_dir):
    """Token ids of each document, and whether they decode to its text; a null text has none."""
    found = bpe.encode_documents(docs).withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit("")))
    return found.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", "exact")


STAGES = [
    ("quality rules", good_quality),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("token ids", tokenised),
]


def run(spark, tables_dir):
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
