"""From raw documents to training tokens.

``STAGES`` run in order; each takes (spark, docs, sf_dir) and returns the documents that the
next one works on.  ``run`` writes every stage's result to the shared folder and reads it
back, so a lost executor never sets the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm.byte_bpe import round_trip
from skein.llm.mixing import mix_documents, text_form
from skein.llm.ngram_join import ngram_components
from skein.llm.queries import MIX_KEEP, MIX_POWERS, TOXIC_FROM, tokenizer_path
from skein.llm.suffix_repeats import remove_repeats
from skein.llm.toxicity import add_severity, fit_severity
from skein.operators.common import checked_broadcast, materialize
from skein.session import new_job_dir
from skein.sources.tables import read_table

# Passages of this many words or more are kept only in the first document that holds them.
PASSAGE_WORDS = 50


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose expected severity stays below the toxic threshold."""
    model = fit_severity(docs, read_table(spark, sf_dir, "labels"))
    return add_severity(docs, model).where(F.col("severity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates.  Of rows that
    repeat an id one stays; rows without an id all stay."""
    classes = materialize(ngram_components(docs).select("doc_id", "component_id"))
    others = classes.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(checked_broadcast(others), "doc_id", "left_anti").select(*docs.columns)
    repeated = materialize(classes.where("doc_id IS NOT NULL").groupBy("doc_id").count()
                           .where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    repeated = checked_broadcast(repeated)
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that an earlier one holds.  Untouched texts stay as
    they are; documents of which nothing is left go."""
    cut = remove_repeats(docs, min_words=PASSAGE_WORDS)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    length = F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(F.col("n_chars"))
    return (cut.where("n_removed = 0 OR n_removed < n_words")
            .withColumns({"text": text, "n_chars": length.cast(docs.schema["n_chars"].dataType)})
            .select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample whose tokens meet evened-out shares of source, language and kind of text."""
    tokens = F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / 4)
    shaped = docs.withColumn("topic", text_form(F.col("text")))
    return mix_documents(shaped, MIX_POWERS, tokens, MIX_KEEP).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of texts, and whether they decode to exactly the text."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    tokens = round_trip(docs, ranks)
    text = F.coalesce("text", F.lit("")).cast("binary")
    return tokens.withColumns({"n_tokens": (F.octet_length("token_ids") / 4).cast("long"),
                               "lossless": F.col("decoded") == text}).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("byte-level tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the table ``documents`` under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
