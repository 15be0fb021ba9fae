"""One ``(spark, data_dir)`` function per job over the text and vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.llm import collocations, fuzzy_lines, mixing, ngram_join, packing, pseudonyms, quality_ledger
from coinlake.llm import rule_ensemble, token_files, toxicity, vector_index, whitening
from coinlake.llm.tokens import tokenizer_file
from coinlake.session import prepare, run_folder, table_path

PSEUDONYM_KEY = "coinlake.pseudonym.key"  # session setting with the secret key


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(table_path(data_dir, name))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms of its format."""
    key = spark.conf.get(PSEUDONYM_KEY, "not-secret: set coinlake.pseudonym.key")
    return pseudonyms.pseudonymize(read(spark, data_dir, "documents"), key)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 1024."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles have a Jaccard similarity of 0.75."""
    return ngram_join.similar_documents(read(spark, data_dir, "documents"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to token files, and what is read back of each."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(read(spark, data_dir, "documents"), path, tokenizer_file())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that repeat an earlier one, also roughly."""
    return fuzzy_lines.remove_repeated_lines(read(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality ledger of all documents with two policies' verdicts."""
    rows = quality_ledger.ledger(read(spark, data_dir, "documents"))
    return rows.select("*", (~quality_ledger.passes("base")).alias("base_failed"), quality_ledger.passes("v1").alias("kept"))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model fitted on four of five folds of the labels."""
    labels = read(spark, data_dir, "labels").where(~_held_out())
    return toxicity.fit(read(spark, data_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; one fold is held out of the fit."""
    scores = toxicity.toxicity_scores(read(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    held_out = F.coalesce(_held_out(), F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def linked_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of at least 0.93."""
    return vector_index.linked_vectors(read(spark, data_dir, "embeddings"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix of sources takes each document, in words."""
    return mixing.mix_sources(read(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source", "virtual_finish")


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, the 2000 phrases whose words attract each other most."""
    return collocations.collocations(read(spark, data_dir, "documents"))


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document; one fold is held out of the fit. The
    limit is below one half because a lost good document costs more than a bad
    one that stays."""
    docs, labels = (read(spark, data_dir, name) for name in ("documents", "labels"))
    scores = rule_ensemble.quality_scores(docs, rule_ensemble.fit(docs, labels.where(~_held_out())))
    return scores.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 strongest uncorrelated components of every usable vector."""
    return whitening.whitened_vectors(read(spark, data_dir, "embeddings"))
