"""Ready-to-run jobs ``(spark, tables_dir) -> DataFrame`` that apply the text
operators, with production parameters, to a folder of Parquet tables:
``documents`` (``doc_id``, ``text``, ``lang``, ...), ``labels`` (``doc_id``,
``quality``, ``toxic``), ``benchmark`` (``item_id``, ``text``) and ``embeddings``
(``vec_id``, ``embedding``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.byte_bpe import decode, encode, read_ranks
from airstate.llm.compression_quality import fit_quality, quality_score
from airstate.llm.embedding_dedup import near_vectors
from airstate.llm.exact_dedup import exact_duplicates
from airstate.llm.language_id import fit_languages, language
from airstate.llm.lexical_search import rank_documents
from airstate.llm.license_scan import scan_licenses
from airstate.llm.near_dedup import near_duplicates
from airstate.llm.quality_rules import TRUSTED_ROWS, bucket_weights, quality_rules
from airstate.llm.sampling import held_out, labelled_ids
from airstate.llm.sequence_packing import pack_documents
from airstate.llm.substring_dedup import remove_repeats
from airstate.llm.text import text_or_empty
from airstate.llm.toxicity import THRESHOLD, fit_toxicity, toxicity_score
from airstate.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def judge_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rules and n-gram likelihood verdict of every document. The trusted
    side are documents labelled as good, ``TRUSTED_ROWS`` at most."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    good = labelled_ids(_read(spark, tables_dir, "labels"), "quality", 1, TRUSTED_ROWS)
    return quality_rules(docs, bucket_weights(docs, docs.join(F.broadcast(good), "doc_id", "left_semi")))


def find_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which row of it stays."""
    return exact_duplicates(_read(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document. Documents of one fold in five are
    held out of the training."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    prototypes = fit_languages(docs, docs.where(~held_out(5, 0)).select("doc_id", "lang"))
    found = docs.select("doc_id", held_out(5, 0).alias("held_out"), language(prototypes, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document. Documents of one fold in four are held out of
    the training."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, _read(spark, tables_dir, "labels").where(~held_out(4, 2)))
    scored = docs.select("doc_id", held_out(4, 2).alias("held_out"), toxicity_score(model, text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by compression. Documents of one fold in three
    are held out of the training."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, _read(spark, tables_dir, "labels").where(~held_out(3, 1)))
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), quality_score(model, text_or_empty()).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document, and which document of it stays."""
    return near_duplicates(_read(spark, tables_dir, "documents"))


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = read_ranks()
    docs = _read(spark, tables_dir, "documents").select("doc_id", encode(text_or_empty(), ranks).alias("ids"))
    return docs.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(_read(spark, tables_dir, "documents"), read_ranks())


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to passages of 50 bytes or more that documents
    with smaller ids have, and a digest of what it keeps."""
    cut = remove_repeats(_read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every document, with their coverage and spans."""
    return scan_licenses(_read(spark, tables_dir, "documents"))


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))


def find_near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of near-duplicates among all embedding vectors."""
    return near_vectors(_read(spark, tables_dir, "embeddings"))
