"""Jobs over the tables of a data folder: each applies one corpus operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recenzo.llm.collocations import find_collocations
from recenzo.llm.language import identify_language
from recenzo.llm.mixing import mix_sources
from recenzo.llm.near_duplicates import link_near_duplicates
from recenzo.llm.passages import remove_repeats
from recenzo.llm.periodic_runs import collapse_runs
from recenzo.llm.pieces import encode_pieces
from recenzo.llm.token_counts import count_tokens
from recenzo.llm.token_files import read_token_file, write_token_file
from recenzo.llm.toxicity import learn_toxicity, score_toxicity
from recenzo.llm.vector_forest import nearest_vectors
from recenzo.llm.vector_scan import largest_products
from recenzo.sources.catalog import read_table
from recenzo.sources.storage import new_output_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(column: str, folds: int) -> Column:
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds, F.lit(-1))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document by links of 4-word shingle sets that are 85 % alike."""
    return link_near_duplicates(read_table(spark, data_dir, "documents"), size=4, percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as parts of 50-word passages of earlier ones, and a digest of the rest."""
    found = remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token file and return what the file holds of each: its place, length and checksum."""
    path = new_output_dir(spark, "token-file")
    write_token_file(read_table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    length = (F.length("ids") / 4).cast("long").alias("n_tokens")
    return read_token_file(spark, path).select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into vocabulary pieces and decode it again; digests of both."""
    coded = encode_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest embeddings found for every hundredth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors, vectors.filter("vec_id % 100 = 0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold("doc_id", 4) == 2
    found = identify_language(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def top_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 embeddings with the largest integer inner products for every hundredth one, exactly."""
    vectors = read_table(spark, data_dir, "embeddings")
    return largest_products(vectors, vectors.filter("vec_id % 100 = 0"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", 5) == 0
    classifier = learn_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    scored = score_toxicity(docs, classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix of the sources by the square roots of their sizes."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that stick together most in each language."""
    return find_collocations(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and vocabulary pieces of every document, and whether it is longer than a context of 4,096 tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: their number, the one with most periods, and digests of all and of the collapsed text."""
    found = collapse_runs(docs)
    # Runs are in order, so the first among equals has the smallest start, then the smallest period.
    most = F.expr("""aggregate(runs, CAST(NULL AS STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>), (best, run) ->
        IF(best IS NULL OR run.length * best.period > best.length * run.period, run, best))""")
    lines = F.expr("array_join(transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\n'), '')")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
