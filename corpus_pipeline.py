"""A corpus made ready for training: toxic texts out, copies and near copies out, personal data out, the rest packed.

Each stage takes the session, the documents that the stage before it kept, and the folder of
the tables. Between stages the documents are written and read again, so a lost executor never
costs more than the stage that runs. What a stage finds is brought back to the documents by a key
of each row, so ids may repeat or be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from literalake.llm import exact_copies, packing, personal_data, queries, similar_documents, toxicity
from literalake.llm.tables import stored


#: Column that tells the rows apart in all stages.
KEY = "__row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key for each row, written down when given so that it stays the same."""
    return docs if KEY in docs.columns else stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed")


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the keys in ``rejected``, which is written down first."""
    return docs.join(stored(rejected.select(KEY), "rejected"), KEY, "left_anti").select(docs.columns)


def _later_ones(docs: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """Keys of the rows that are not the first of their ``group``: by ``order``, then by id, rows without one last."""
    place = F.struct(*order, F.col("doc_id").isNull(), F.col("doc_id"), F.col(KEY).alias("key"))
    members = stored(groups.join(docs.select(KEY, place.alias("place")), KEY), "members")
    first = members.groupBy("group").agg(F.min("place").alias("place")).select(F.col("place.key").alias(KEY))
    return members.join(first, KEY, "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below 0.5."""
    docs = _keyed(docs)
    model = queries.toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _without(docs, toxicity.score(docs, model, id_col=KEY).where("score >= 0.5"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The longest document of each group that is equal but for white space, then the one with the smallest id."""
    docs = _keyed(docs)
    groups = exact_copies.copy_groups(docs, id_col=KEY).where("group_size > 1").select(KEY, F.col("keep_id").alias("group"))
    return _without(docs, _later_ones(docs, groups, -F.char_length(F.coalesce("text", F.lit("")))))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each component of similar documents."""
    docs = _keyed(docs)
    groups = similar_documents.similar_components(docs, id_col=KEY).select(KEY, F.col("component_id").alias("group"))
    return _without(docs, _later_ones(docs, groups))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return personal_data.redact(_keyed(docs), id_col=KEY)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens: the ids of every piece and its place."""
    return packing.pack(docs, queries.tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
