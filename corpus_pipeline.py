"""From raw documents to training tokens, in five stages.

Each stage reads what the one before kept: toxic documents go, then near
copies but for one of each group, then documents that hold benchmark items;
personal data is masked, and what is left becomes tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchworks.llm import bpe, pii, queries, toxicity
from batchworks.llm.decontaminate import benchmark_matches
from batchworks.llm.simhash import near_duplicate_groups
from batchworks.llm.textbytes import use_checkpoints, write_texts, written

#: Texts go to Python in batches of about ``BATCH_BYTES``. In batches of 10,000
#: rows, eight tasks need more than 1 GB for them.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it in any case."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under the toxicity threshold, as they are."""
    model = queries.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    own = unused_name(docs, "own_toxicity")  # a column of that name must not be taken for the score
    scored = toxicity.score_toxicity(docs.withColumnRenamed("toxicity", own), model)
    columns = [F.col(own).alias(c) if c.lower() == "toxicity" else F.col(f"`{c}`") for c in docs.columns]
    return scored.where(F.col("toxicity") < toxicity.THRESHOLD).select(*columns)


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number per row, since ids may be missing or
    repeated, and the name of its column. Stored, because the numbers of a table
    that is read twice may differ."""
    key = unused_name(docs, "row_key")
    return written(docs.withColumn(key, F.monotonically_increasing_id())), key


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each near-duplicate group the row with the least id; rows without an
    id come last."""
    keyed, key = with_row_keys(docs)
    groups = near_duplicate_groups(keyed.select(F.col(key).alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    rows = groups.select(F.col("doc_id").alias(key), "component_id").join(keyed.select(key, "doc_id"), key)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key]
    kept = rows.groupBy("component_id").agg(first.alias(key)).select(key)
    return keyed.join(kept, key, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed, key = with_row_keys(docs)
    leaks = benchmark_matches(keyed.select(F.col(key).alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias(key)).distinct(), key, "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with personal data in their texts masked."""
    return pii.mask_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids, text``: every document as packed token ids, with
    the text that they decode to."""
    file = queries.tokenizer_file()
    encoded = bpe.decode(bpe.encode(docs, file), file)
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``sf_dir``. Each result is written
    to the shared checkpoint folder and read again by the next stage."""
    use_checkpoints(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        for number, (_, stage) in enumerate(STAGES):
            path = f"{folder}/{number}"
            write_texts(stage(spark, docs, sf_dir), path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
