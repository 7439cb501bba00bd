"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, folder of the other tables) and returns a
DataFrame; all but the last return the columns of `documents`. `run` stores what a
stage returns and hands the stored rows to the next one, so that a lost executor
costs work of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import benchmark_overlap, near_duplicates, packing, quality_classifier, repeated_passages
from pitwall.session import run_folder

#: A repeated passage is cut from this many bytes on; every passage of over 50 words is longer.
PASSAGE_BYTES = 100


def _apart(docs: DataFrame) -> DataFrame:
    """The columns that the stages work on, and all others as one, so that no name clashes with a new column's."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _whole(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` again."""
    return found.select(*[F.col(name) if name in ("doc_id", "text") else F.col("_others")[name].alias(name) for name in docs.columns])


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are neither toxic nor of low quality. Documents without text count as low quality only if the scorer says so."""
    scorers = quality_classifier.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _whole(quality_classifier.judge(_apart(docs), scorers).where(quality_classifier.KEPT), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of documents that share four fifths of their five-word shingles, the one with the smallest id.

    Of rows that repeat a doc_id, and with it the text, one stays; rows without an id all stay.
    """
    others = near_duplicates.similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id").join(others, "doc_id", "left_anti")
    # Only repeated rows are brought together by id.
    once = docs.join(others.unionByName(repeated), "doc_id", "left_anti")
    return once.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those of which nothing is left go."""
    found = repeated_passages.find_repeats(_apart(docs), PASSAGE_BYTES, whole_characters=True)
    changed = F.size("removed") > 0
    found = found.withColumn("text", F.when(changed, F.col("kept").cast("string")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        size = F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("_others.n_chars"))
        found = found.withColumn("_others", F.col("_others").withField("n_chars", size))
    return _whole(found.where(~changed | (F.trim("text") != "")), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of which less than a twentieth are benchmark passages."""
    found = benchmark_overlap.find_benchmark_text(_apart(docs), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _whole(found.where(f"not ({benchmark_overlap.CONTAMINATED})"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids, and where each piece stands in which training sequence."""
    return packing.pack(packing.token_pieces(docs), packing.packing_tasks(docs))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`; what each returns is stored under the session's checkpoint folder."""
    out = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
