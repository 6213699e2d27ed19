"""From raw documents to training batches: known languages, good text, no near-duplicates, packed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.llm import language, packing, quality, shingle_join
from moneytrail.sources.workspace import new_run_folder


def _small_batches(spark: SparkSession) -> None:
    """Python workers get few texts at a time, since some are very long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any letter; ``lang`` becomes the language identified from the text."""
    _small_batches(spark)
    model = language.train(docs, F.lit(True))
    if model is None:  # no text has a language to learn from
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = docs.select(F.struct("*").alias("doc"), language.predict(F.col("text"), model).alias("found"))
    known = found.where(F.col("found.lang") != language.UNKNOWN)
    return known.select(*[F.col("found.lang").alias(c) if c == "lang" else F.col(f"doc.`{c}`") for c in docs.columns])


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail a quality rule; cutoffs come from the labels of those still here."""
    # Written with their measures, documents are measured once for both purposes.
    measured = new_run_folder(spark, "measured")
    quality.measure(docs.select(F.struct("*").alias("doc"), "text"), id_col="doc").write.parquet(measured)
    rows = spark.read.parquet(measured)
    limits = quality.calibrate(rows.select("doc.doc_id", *quality.MEASURES), spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge(rows, limits).where("kept").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates keep the document with the smallest id."""
    _small_batches(spark)
    linked = shingle_join.link_documents(docs)
    kept = linked.where("component_id is null or doc_id = component_id").select(F.col("doc_id").alias("kept_id"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def pack_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place in batches of similar length."""
    return packing.pack(docs, "doc_id", F.octet_length("text"))


STAGES = [
    ("language identification", keep_known_languages),
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("packing", pack_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; each one's result is written before the next starts."""
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{results}/{number}")
        docs = spark.read.parquet(f"{results}/{number}")
    return docs
