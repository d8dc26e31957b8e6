"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, folder)``, where ``folder`` holds the tables of the corpus, and
returns the documents that go on, with the columns they came with. The last returns token ids.
``run`` writes each stage's result to shared storage and reads it back, so a lost executor costs
no more than part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.bpe import encode_and_decode
from skyledger.llm.exact_dedup import exact_duplicates
from skyledger.llm.jobs import default_vocabulary, rotating_weights
from skyledger.llm.mixing import mix_sources
from skyledger.llm.near_duplicates import keep_one_of_each_class
from skyledger.llm.toxicity import fit_toxicity, remove_toxic
from skyledger.sources.storage import new_run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on all toxicity labels doesn't reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return remove_toxic(docs, fit_toxicity(docs, labels, F.col("doc_id").isNotNull()))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_duplicates(docs).where("kept").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    return keep_one_of_each_class(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the numbers that bring the sources to their weights; some leave, some repeat."""
    mixed = mix_sources(docs, rotating_weights(docs)).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_and_decode(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    root = new_run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/stage={number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
