"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written
as Parquet and read again as the ``docs`` of the next. All but the last return
the columns that they were given.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronolake.llm import near_texts, packing, quality, queries, repeats, toxicity
from chronolake.sources.tables import table_path
from chronolake.sources.workspace import new_job_dir

# Repeated passages of so many words are cut, even if they are short in bytes.
REPEATED_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not call toxic."""
    score = toxicity.scorer(queries.toxicity_weights(spark, tables_dir, docs))
    return docs.where(score("text") < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are about as likely as trusted text of their language."""
    column = packing.free_name(docs, "quality")
    judged = quality.with_quality(docs, queries.trusted_ids(spark, tables_dir), column=column)
    return judged.where(F.col(column)["kept"]).drop(column)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    key, own, nth = (packing.free_name(docs, name) for name in ("key", "own", "nth"))
    found = near_texts.linked(near_texts.sketched(docs, "doc_id", "text")).where("kept")
    kept = found.select(F.col("id").alias(own), F.col("digest").alias(key))
    keyed = docs.withColumn(key, repeats.text_key())
    same = keyed.join(kept.withColumnRenamed(key, nth), (F.col(key) == F.col(nth)) & F.col("doc_id").eqNullSafe(F.col(own)))
    # Rows that repeat both id and text are one document.
    first = F.row_number().over(Window.partitionBy(key, "doc_id").orderBy(F.lit(1)))
    return same.drop(nth).withColumn(nth, first).where(F.col(nth) == 1).select(*docs.columns)


@F.arrow_udf(T.StringType())
def _text(kept: pa.Array) -> pa.Array:
    """Bytes as text, without characters that a cut has broken."""
    return pa.array([b.decode("utf-8", "ignore") for b in kept.to_pylist()], pa.string())


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the long passages that appear more than once."""
    key, text = packing.free_name(docs, "key"), packing.free_name(docs, "kept")
    texts = repeats.without_repeats(docs, least_words=REPEATED_WORDS).select(F.col("key").alias(key), _text("kept").alias(text))
    rest = docs.withColumn(key, repeats.text_key()).drop("text").join(texts, key).withColumnRenamed(text, "text")
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents' pieces, and each piece's place in the training sequences."""
    return packing.pack(packing.cut_pieces(docs, queries.tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the packed pieces."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        folder = new_job_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
