"""The operators applied to the tables of a folder: each job takes ``(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.llm.bpe import encode_and_decode
from skyledger.llm.collocations import find_collocations
from skyledger.llm.exact_dedup import exact_duplicates
from skyledger.llm.language_model import score_texts
from skyledger.llm.licenses import find_licenses
from skyledger.llm.mixing import mix_sources
from skyledger.llm.near_duplicates import near_duplicates
from skyledger.llm.passage_dedup import remove_repeated_passages
from skyledger.llm.set_sketches import group_near_duplicates
from skyledger.llm.token_alignment import align_tokenizers, rate_links
from skyledger.llm.toxicity import fit_toxicity, score_toxicity
from skyledger.llm.urls import Rule, judge_urls


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def rotating_weights(docs: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1 to ``cycle``, repeating, for the sources of ``docs`` by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select("source", (place % cycle + 1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix as large as the corpus, sources weighing 1, 2, 3 in turn."""
    docs = _table(spark, folder, "documents")
    return mix_sources(docs, rotating_weights(docs)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy that stays, how many copies there are, and whether it is kept."""
    return exact_duplicates(_table(spark, folder, "documents")).drop("document")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the class of near copies it belongs to and how many documents resemble it."""
    return near_duplicates(_table(spark, folder, "documents"))


def default_vocabulary() -> str:
    """Path of ``word_bpe_49k.json`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of each document.

    ``vocabulary`` is the path of a BPE vocabulary file (see :func:`default_vocabulary`).
    """
    coded = encode_and_decode(_table(spark, folder, "documents"), vocabulary or default_vocabulary())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _fold(folds: int) -> Column:
    """Fold of a document by the checksum of its id; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by a model that never saw the labels of fold 1 of 3."""
    docs = _table(spark, folder, "documents")
    model = fit_toxicity(docs, _table(spark, folder, "labels"), _fold(3) != 1)
    held_out = F.coalesce(_fold(3) == 1, F.lit(True))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already say, and a digest of the rest."""
    cleaned = remove_repeated_passages(_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule that says so."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that each document names."""
    return find_licenses(_table(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a language model that never saw fold 2 of 7."""
    scored = score_texts(_table(spark, folder, "documents"), _fold(7) != 2)
    return scored.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(True)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers cover each document, and how usual their links are in the corpus.

    ``tokenizers`` is the folder of ``byte_bpe_50k.json`` and ``piece_bpe_32k.model``; by default the
    environment variable TOKENIZER_DIR names it.
    """
    home = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = align_tokenizers(_table(spark, folder, "documents"), os.path.join(home, "byte_bpe_50k.json"), os.path.join(home, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return rate_links(aligned.withColumn("groups_sha256", digest).drop("groups"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that near copies connect, and the one of each component to keep."""
    return group_near_duplicates(_table(spark, folder, "documents"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases that stand out most in each language of the documents."""
    return find_collocations(_table(spark, folder, "documents"))
