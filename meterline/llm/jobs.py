"""Jobs that run each operator with production settings on full tables in a ``source`` directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    size,
)

from meterline.llm import quality
from meterline.llm.chats import format_chats
from meterline.llm.embedding_dedup import find_near_duplicates
from meterline.llm.html_extraction import extract_main_text
from meterline.llm.mixing import SourceMix, cyclic_weights, mix_sources
from meterline.llm.packing import SEQUENCE_TOKENS, pack_pieces
from meterline.llm.pieces import tokenize_into_pieces
from meterline.llm.simhash import find_near_duplicate_groups
from meterline.llm.token_counts import count_tokens
from meterline.llm.toxicity import score_toxicity, train_toxicity
from meterline.llm.toxicity_model import ToxicityModel
from meterline.llm.url_filters import classify_urls
from meterline.llm.url_rules import UrlRule
from meterline.sources.tables import read_table

TOKEN_LIMIT = 1024
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read ``doc_id`` and ``text`` from the documents table in ``source``."""
    return read_table(spark, source, "documents", ["doc_id", "text"])


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0


def build_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in ``source``, with a 20% holdout."""
    labels = read_table(spark, source, "labels", ["doc_id", "toxic"])
    return train_toxicity(read_documents(spark, source), labels.where(~_is_holdout()))


def build_production_mix(docs: DataFrame) -> SourceMix:
    """Build a mix with the word count of ``docs``, cyclic weights 5, 2, 1 and at most 3 epochs."""
    return mix_sources(docs, cyclic_weights(*SOURCE_WEIGHTS))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return the placement of each piece of ``docs``, with a checksum instead of its token ids."""
    pieces = tokenize_into_pieces(docs, SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def best_fit_packing(spark: SparkSession, source: str) -> DataFrame:
    """Bin-pack documents into 2,048-token sequences, splitting only those that do not fit."""
    return build_packing_manifest(read_documents(spark, source))


def embedding_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9 and flag one per cluster to keep."""
    result = find_near_duplicates(
        read_table(spark, source, "embeddings", ["vec_id", "embedding"])
    )
    return result.rows.withColumn("measured_recall", lit(result.recall).cast("double"))


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate the quality rules. ``base_failed`` flags too short or too repetitive documents."""
    assessed = quality.assess_quality(read_documents(spark, source))
    base_rules = lit([quality.TOO_SHORT.name, quality.REPEATED_PHRASES.name])
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    base_failed = arrays_overlap("broken_rules", base_rules).alias("base_failed")
    reasons = array_join("broken_rules", ",").alias("broken_rules")
    return assessed.select("doc_id", *count_cols, base_failed, "kept", reasons)


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over 1,024 tokens."""
    counts = count_tokens(read_documents(spark, source))
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, source, "pages", ["page_id", "url", "html"])
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def source_mixing(spark: SparkSession, source: str) -> DataFrame:
    """Report how many words the production mix samples from each document."""
    docs = read_table(spark, source, "documents", ["doc_id", "text", "source"])
    return build_production_mix(docs).usage()


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity and flag those in the holdout set."""
    scored = score_toxicity(
        read_documents(spark, source), build_toxicity_model(spark, source)
    )
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    pages = read_table(spark, source, "pages", ["page_id", "url"])
    return classify_urls(pages, URL_RULES).drop("words")


def simhash_near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Group documents whose SimHashes of 3-word shingles are within Hamming distance 3."""
    return find_near_duplicate_groups(read_documents(spark, source))


def chat_formatting(spark: SparkSession, source: str) -> DataFrame:
    """Render conversations as ChatML, skipping any that are a prefix of a longer one."""
    return format_chats(
        read_table(spark, source, "conversations", ["conv_id", "turn", "role", "text"])
    )


JOBS = (
    html_extraction,
    url_verdicts,
    chat_formatting,
    quality_rules,
    toxicity_scores,
    simhash_near_dedup,
    embedding_near_dedup,
    token_counts,
    source_mixing,
    best_fit_packing,
)
