"""Text quality by perplexity under a word-pair model of trusted text.

The model learns from four fifths of all texts that are labelled good. Each
batch of word pairs is sorted and joined with the shards of sorted counts one
after the other, which gives every document's perplexity without moving any text.
A document is kept unless it is less likely than almost all trusted texts of its
own language that the model did not learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronolake.llm import ngram_model
from chronolake.sources.workspace import new_job_dir

# One in so many trusted documents is left out of the model and sets the thresholds.
LEFT_OUT = 5
# The share of trusted text of a language that its threshold lets pass.
PASSING_QUANTILE = 0.995
# Languages with fewer trusted texts for their threshold use that of all languages.
LEAST_PER_LANGUAGE = 50


def with_quality(
    documents: DataFrame,
    trusted_ids: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    column: str = "quality",
) -> DataFrame:
    """Adds ``column``, a struct of ``perplexity``, ``threshold`` and ``kept``, to every row.

    ``trusted_ids`` has the ids of trusted documents in its first column; a hash
    of the id picks the fifth that sets the thresholds, and the model learns from all
    others. A null text is an empty one. Rows without a language use the threshold of all languages. Without any
    trusted text in the table, every row is kept.
    """
    spark = documents.sparkSession
    ids = trusted_ids.toDF(id_col).dropna().distinct()
    left_out = F.pmod(F.xxhash64(id_col, F.lit(1)), F.lit(LEFT_OUT)) == 0
    folder = new_job_dir(spark, "trusted-text")
    texts = documents.select(id_col, F.col(text_col).alias("text"))
    # Ids are far smaller than texts, so all of them go to every task and no text is moved.
    texts.join(F.broadcast(ids.where(~left_out)), id_col, "left_semi").select("text").write.parquet(folder)
    scores = ngram_model.scorer(ngram_model.train(spark.read.parquet(folder)))

    # An inner join stays behind the scoring, so that no text is moved to meet the ids.
    others = ids.where(left_out).toDF("id")
    scored = documents.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), scores(text_col).perplexity.alias("perplexity"))
    # One row for each language with enough trusted text, and one for all together.
    edges = scored.join(others, "id").rollup("lang").agg(
        F.grouping("lang").alias("all"),
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("perplexity", PASSING_QUANTILE, 100_000).alias("edge"),
    )
    edges = edges.where((F.col("all") == 1) | (F.col("n") >= LEAST_PER_LANGUAGE))
    edges = edges.collect()
    threshold = F.lit(next((r["edge"] for r in edges if r["all"] and r["n"]), float("inf")))
    for r in edges:
        if r["lang"] is not None:
            threshold = F.when(F.col(lang_col) == r["lang"], F.lit(r["edge"])).otherwise(threshold)
    judged = documents.withColumn(column, scores(text_col).perplexity)
    return judged.withColumn(
        column,
        F.struct(
            F.col(column).alias("perplexity"), threshold.alias("threshold"), (F.col(column) <= threshold).alias("kept")
        ),
    )
