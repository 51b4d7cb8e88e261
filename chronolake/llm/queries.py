"""Queries over the whole tables of a folder, for training-data preparation.

Each takes (spark, tables_dir) and applies one operator of this package with its
production settings. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronolake.llm import (
    byte_bpe,
    filter_audit,
    near_texts,
    near_vectors,
    nearest_vectors,
    ngram_model,
    open_windows,
    packing,
    part_encoder,
    quality,
    repeats,
    token_files,
    toxicity,
    whitening,
    word_encoder,
)
from chronolake.llm.worker_store import kept
from chronolake.sources.tables import table_path
from chronolake.sources.workspace import new_job_dir


# Rows and bytes that go to a Python worker at once. Texts are long, so fewer than Spark's default fit in memory.
ROWS_PER_BATCH = 1000
BYTES_PER_BATCH = 16 << 20


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder; from then on the session sends its rows to Python workers in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_PER_BATCH)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BYTES_PER_BATCH)
    return spark.read.parquet(table_path(tables_dir, name))


def tokenizer():
    path = part_encoder.tokenizer_path()
    return lambda: kept(("tokenizer", path), lambda: part_encoder.from_tokenizer_file(path))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed byte planes and check them as read back."""
    folder = new_job_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder, tokenizer())
    read = token_files.read_token_files(spark, folder)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences of at most 2048 tokens."""
    pieces = packing.cut_pieces(_table(spark, tables_dir, "documents"), tokenizer())
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of all documents by a ranked byte vocabulary, and the texts decoded from them, as digests."""
    coded = byte_bpe.encode_and_decode(_table(spark, tables_dir, "documents"), byte_bpe.rank_path())
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents by a word-pair model of six sevenths of them.

    Documents whose crc32 of the id as text leaves 2 when divided by 7 are held out of training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    documents = _table(spark, tables_dir, "documents")
    model = ngram_model.train(documents.where(~held_out))
    scored = documents.select("doc_id", ngram_model.scorer(model)("text").alias("found"))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "found.n_tokens",
        "found.n_known",
        F.lit(model["totals"].get("tokens", 0)).cast("long").alias("train_tokens"),
        "found.base_score",
        "found.score",
    )


def trusted_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that are labelled as good text."""
    return _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it passes its language's threshold."""
    judged = quality.with_quality(_table(spark, tables_dir, "documents"), trusted_ids(spark, tables_dir))
    return judged.select("doc_id", "lang", "quality.*")


def toxicity_weights(spark: SparkSession, tables_dir: str, documents: DataFrame) -> dict[int, float]:
    """Weights learned from labelled documents, without those whose crc32 of the id as text divides by 5."""
    labels = _table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    labels = labels.dropna().where(F.crc32(F.col("id").cast("string")) % 5 != 0).distinct()
    # A bounded number of rows, so the labels can be sent to every task.
    labels = labels.orderBy(F.xxhash64("id"), "id", "label").limit(toxicity.LABELLED_TEXTS)
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    return toxicity.fit(texts.join(F.broadcast(labels), "id"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that learned from labelled documents."""
    documents = _table(spark, tables_dir, "documents")
    score = toxicity.scorer(toxicity_weights(spark, tables_dir, documents))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    scored = documents.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of the same label linked at a cosine of 0.93 or more, and the one of each group that stays."""
    return near_vectors.near_vectors(_table(spark, tables_dir, "embeddings"))


def near_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that share four fifths of their five-word runs, and the one of each group that stays."""
    return near_texts.near_texts(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_vectors.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What repeated passages of 400 bytes take from each document, and a digest of what stays."""
    documents = _table(spark, tables_dir, "documents")
    texts = repeats.without_repeats(documents).select(
        "key",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return documents.select("doc_id", repeats.text_key().alias("key")).join(texts, "key").drop("key")


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences of at most 4096 tokens, packed in one pass."""
    path = word_encoder.tokenizer_path()
    pieces = open_windows.pack_online(
        _table(spark, tables_dir, "documents"),
        lambda: kept(("word tokenizer", path), lambda: word_encoder.from_tokenizer_file(path)),
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def filter_order_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each language's documents, in every order of the filters."""
    documents = filter_audit.judged(_table(spark, tables_dir, "documents"))
    labels = _table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("id"))
    labels = labels.agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return filter_audit.order_report(documents.join(labels, "id", "left"), "ABCDE", losses=["good", "toxic"])


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four components of all embeddings with the largest variance, scaled to unit variance."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"))
