"""Jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.byte_bpe import round_trip
from skein.llm.hilbert_shards import add_shards
from skein.llm.license_scan import scan_licenses
from skein.llm.mixing import mix_documents, text_form
from skein.llm.ngram_join import ngram_components
from skein.llm.ranked_search import best_documents
from skein.llm.suffix_repeats import remove_repeats
from skein.llm.token_counts import count_tokens
from skein.llm.toxicity import add_severity, fit_severity
from skein.llm.url_filter import judge_urls
from skein.llm.vector_forest import nearest_vectors
from skein.llm.whitening import whitened_rows
from skein.operators.common import checked_broadcast, materialize
from skein.sources.tables import read_table


# Expected severity from which a document counts as toxic.
TOXIC_FROM = 0.25
# Longest text, in tokens, that fits a training window.
TOKEN_LIMIT = 1024
# How far the mix keeps each dimension's present shares of tokens: 1 keeps them, 0 evens out.
MIX_POWERS = {"source": 0.7, "lang": 0.8, "topic": 1.0}
# Share of all tokens that the mix draws.
MIX_KEEP = 0.8
# Parts of the web whose pages are taken or left out whatever their addresses say.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def free_finished_shuffles(spark: SparkSession) -> None:
    """Let executors delete the files of shuffles that nothing refers to any more.  Spark does so
    when the driver collects garbage, which a large driver may not do before the next step."""
    spark.sparkContext._jvm.System.gc()


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-identical documents of every document: 3-word shingles, Jaccard 0.9."""
    return ngram_components(read_table(spark, root, "documents"), words=3, percent=90)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document after removing passages of 13 words or more that an
    earlier document holds."""
    kept = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"),
                       "removed_spans")


def severity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of abusive language of every document, by a model fitted on labels."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_severity(documents, read_table(spark, root, "labels"))
    scored = add_severity(documents, model)
    return scored.select("doc_id", "severity", (F.col("severity") >= TOXIC_FROM).alias("toxic"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in 40 equal shards along a curve over source, language and length."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, root, "documents").select(
        "doc_id", "source", "lang", "n_chars", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("text").alias("text_hash"))
    placed = add_shards(documents, ["source", "lang", "n_chars"], 40, ["text_hash", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document and whether they exceed one training window."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    counted = count_tokens(documents, tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """A sample of the documents whose tokens meet evened-out shares of source, language and
    kind of text."""
    documents = read_table(spark, root, "documents").select(
        "doc_id", "source", "lang", text_form(F.col("text")).alias("topic"),
        F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4).alias("tokens"))
    return mix_documents(documents, MIX_POWERS, F.col("tokens"), MIX_KEEP)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    decoded = round_trip(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document is, or names in a line of its own."""
    return scan_licenses(read_table(spark, root, "documents"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether to take or leave out every page, judged by its address alone."""
    judged = judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules=URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "hits")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector along the four directions in which the vectors differ most, scaled to variance 1."""
    return whitened_rows(read_table(spark, root, "embeddings"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find leaked test questions."""
    return best_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
