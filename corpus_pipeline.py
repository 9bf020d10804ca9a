"""From raw documents to training tokens, stage by stage.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of the documents table, with any further ones it has.

Documents may lack an id or share one: decisions hold for rows, told apart by id
and text. Of repeated rows one stays. Missing and empty texts, having too
few words, are rejected by the first stage, and very long ones are treated
like others. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshline.llm import byte_bpe, decontamination, near_duplicates, quality, secret_scan
from freshline.sources.tables import read_table
from freshline.sources.workspace import new_run_dir


#: Tells documents apart that have no id or share one; only repeated rows have the same.
ROW = "xxhash64(doc_id, coalesce(text, ''))"


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents under their row keys, so that verdicts on them name the row."""
    return docs.withColumn("doc_id", F.expr(ROW))


def _joined(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """The documents by listed row keys, one row for each key if semi-joined; a merge join at every size, so that trials on small tables tell."""
    name = "row"
    while name in map(str.lower, docs.columns):
        name += "_"
    joined = docs.withColumn(name, F.expr(ROW)).join(rows.toDF(name).hint("merge"), name, how)
    return (joined.dropDuplicates([name]) if how == "left_semi" else joined).drop(name)


def _without(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose row key is not listed as doc_id."""
    return _joined(docs, verdicts.select("doc_id").distinct(), "left_anti")


def good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without the documents that the quality rules reject."""
    return _without(docs, quality.judged(_by_row(docs)).where("not kept"))


def one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near copies and repeated rows: the one with the smallest id."""
    classes = near_duplicates.near_duplicates(_by_row(docs)).select(F.col("doc_id").alias("row"), "class_id").distinct()
    ids = docs.select(F.expr(ROW).alias("row"), F.col("doc_id").isNull().alias("unnamed"), "doc_id").distinct()
    first = F.min(F.struct("unnamed", "doc_id", "row"))["row"].alias("row")
    chosen = ids.join(classes.hint("merge"), "row").groupBy("class_id").agg(first).select("row")
    return _joined(docs, chosen, "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without the documents that hold a benchmark item."""
    return _without(docs, decontamination.contaminated(_by_row(docs), read_table(spark, base_dir, "benchmark")))


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, their secrets masked."""
    return secret_scan.masked(docs)


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """doc_id and token ids of every document, and the bytes that they decode to."""
    encoded = byte_bpe.encoded(docs, byte_bpe.ranks_file())
    return encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.octet_length("decoded").cast("long").alias("n_bytes"))


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("secret masking", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder, each written and read again by the next."""
    docs = read_table(spark, base_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{k}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
