"""The text jobs over a folder of tables; each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.llm import decontamination, language_model, main_text, near_duplicates, packing, personal_data, quality, secrets, sharding, spans, top_products, vector_codes
from pricelens.sources.tables import read_table, spread


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The table of documents, spread over the cores if it comes as a few large parts."""
    return spread(read_table(spark, base_dir, "documents"))


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, counts of secrets by kind and where all of them lie."""
    found = secrets.secret_spans(read_documents(spark, base_dir).select("doc_id", "text"))
    return found.select("doc_id", *spans.digest(found["spans"], secrets.KINDS))


def hash_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard of each document, with shards of bounded size."""
    return sharding.assign_shards(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of tokenized documents with their places in sequences of one length."""
    return packing.pack(read_documents(spark, base_dir), packing.read_vocabulary())


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of each document, on shingles of two words."""
    return near_duplicates.near_duplicates(read_documents(spark, base_dir), size=2)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark table, with each item and how much of it they hold."""
    return decontamination.benchmark_leaks(read_documents(spark, base_dir), read_table(spark, base_dir, "benchmark"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    pages = spread(read_table(spark, base_dir, "pages")).select("page_id", "url", "html")
    return main_text.with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether it is kept."""
    return quality.quality_scores(read_documents(spark, base_dir))


def text_probabilities(spark: SparkSession, base_dir: str) -> DataFrame:
    """How probable each document is under a model of four fifths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return language_model.score_texts(read_documents(spark, base_dir), ~held_out)


def personal_data_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, counts of personal data by kind and where all of it lies."""
    found = personal_data.personal_data_spans(read_documents(spark, base_dir).select("doc_id", "text"))
    return found.select("doc_id", *spans.digest(found["spans"], personal_data.KINDS))


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vector as eight codebook entries, with the error that this makes."""
    return vector_codes.vector_codes(read_table(spark, base_dir, "embeddings"))


def most_similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """For one in a hundred vectors, the ten others with the highest inner product."""
    return top_products.top_products(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)
