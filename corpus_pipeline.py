"""Turn a raw table of documents into packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept, and its result
is written as Parquet on shared storage before the next one reads it. A lost
executor therefore costs a part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rdfscope.llm.decontamination import benchmark_matches
from rdfscope.llm.line_dedup import drop_boilerplate
from rdfscope.llm.near_duplicates import without_near_duplicates
from rdfscope.llm.packing import pack_documents, word_vocabulary
from rdfscope.llm.quality_rules import quality_verdicts
from rdfscope.session import Workspace


def _with_key(docs: DataFrame) -> DataFrame:
    """``key, row``: documents under a hash of their content, which tells rows apart whose ``doc_id`` is null or repeated."""
    return docs.select(F.xxhash64("doc_id", "lang", "text").alias("key"), F.struct("*").alias("row"))


def _named_by_key(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("key").alias("doc_id"), "row.lang", "row.text")


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    keyed = _with_key(docs)
    kept = quality_verdicts(_named_by_key(keyed)).filter("kept").select(F.col("doc_id").alias("key"))
    return keyed.join(kept, "key", "left_semi").select("row.*")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut each source's boilerplate lines out of its documents; ``n_chars`` follows the text."""
    cut = drop_boilerplate(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table in ``sf_dir``."""
    keyed = _with_key(docs)
    matches = benchmark_matches(_named_by_key(keyed), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    found = matches.filter("n_hit > 0").select(F.col("doc_id").alias("key"))
    return keyed.join(found, "key", "left_anti").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into training sequences, similar documents together."""
    return pack_documents(docs, word_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_text),
    ("line dedup", cut_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir))
    return docs
