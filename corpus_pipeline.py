"""From raw documents to a training order: each stage keeps, cleans or orders what the one before it left.

Run it with ``run(spark, folder)``, where the folder holds ``documents.parquet`` and ``benchmark.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.llm.contamination import find_contamination
from shelfline.llm.language import fit_languages, predict_language
from shelfline.llm.mixing import training_sequence
from shelfline.llm.ngram_join import near_duplicate_groups
from shelfline.llm.secrets import find_secrets
from shelfline.llm.spans import masked
from shelfline.plans.workspace import staged

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bytes of rows that a Python task takes at a time. It needs several times as much memory for them, and so does
#: the executor that sends them.
BATCH = 2 << 20


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python tasks in small batches, unless the session has a limit of its own.

    The setting stays in the session, as Spark reads it when the result of a stage is written.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, BATCH)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and texts unlike every known language; fill in the language of the rest."""
    bound_batches(spark)
    if docs.where("text IS NOT NULL AND lang IS NOT NULL").isEmpty():
        return docs.limit(0)
    found = docs.withColumn("_p", predict_language(F.col("text"), fit_languages(docs)))
    return found.where("NOT _p.rejected").withColumn("lang", F.coalesce("lang", "_p.lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest hash of id and text.

    The hash tells documents apart that share an id or have none. Of repeated rows, one stays.
    """
    bound_batches(spark)
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    groups = near_duplicate_groups(keyed, id_column="_row").withColumnRenamed("doc_id", "_row")
    spare = staged(groups.where("component_id != _row").select("_row").distinct(), "spare_copies")
    repeated = staged(groups.groupBy("_row").count().where("count > 1").select("_row"), "repeated_rows")
    kept = keyed.join(spare, "_row", "left_anti")
    single, several = kept.join(repeated, "_row", "left_anti"), kept.join(repeated, "_row", "left_semi")
    return single.unionByName(several.dropDuplicates(["doc_id", "text"])).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    bound_batches(spark)
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaks = find_contamination(texts, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaks = staged(leaks.select(F.col("doc_id").alias("text_key")).distinct(), "leaked_texts")
    return docs.join(leaks, F.xxhash64(docs["text"]) == leaks["text_key"], "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret in the texts by its kind; all documents stay."""
    bound_batches(spark)
    found = find_secrets(docs).where("size(plain) + size(linked) > 0")
    found = staged(found.select("text_key", F.concat("plain", "linked").alias("_spans")).dropDuplicates(["text_key"]),
                   "secret_spans")
    marked = docs.withColumn("_key", F.xxhash64("text")).join(found, F.col("_key") == found["text_key"], "left")
    text = F.when(F.col("_spans").isNull(), F.col("text")).otherwise(masked("text", "_spans"))
    cleaned = marked.withColumn("text", text)
    return cleaned.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(
        F.length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def order_for_training(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row for each time that training uses a document, in order of the moments at which they are due."""
    return training_sequence(docs, carry=("doc_id", "lang", "source"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark copies", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("training order", order_for_training),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it.

    The last result is in training order. It is sorted again after reading, as files don't keep the order of rows.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, folder), "corpus_pipeline")
    return docs.orderBy("position", F.xxhash64("doc_id", "text"))
