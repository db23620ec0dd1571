"""The operators applied to whole tables of a folder, each as a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.boilerplate_lines import drop_boilerplate
from ledgerlens.llm.bpe import encode_documents, token_digests
from ledgerlens.llm.fill_in_middle import fill_in_middle, moved_digests
from ledgerlens.llm.language_model import fit_suffix_tree, score_texts
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.quality_cascade import judge_quality
from ledgerlens.llm.repeated_passages import repeated_passages
from ledgerlens.llm.secret_scan import scan_secrets, secret_digests
from ledgerlens.llm.toxicity import fit_toxicity, score_toxicity
from ledgerlens.llm.url_filter import UrlRule, filter_urls, url_host
from ledgerlens.llm.vector_search import top_k, whole_vectors
from ledgerlens.sources.tables import read_table

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
#: Markup between two pieces of text; scripts and styles count as markup as a whole.
MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
TOKENIZER_FILE = "word_bpe_49k.json"


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether the quality rules keep it."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judge_quality(read_table(spark, folder, "documents"), measures=measures)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The text of every web page, one line per piece, without the boilerplate of its host."""
    pages = read_table(spark, folder, "pages")
    lines = F.regexp_replace(F.regexp_replace("html", MARKUP, "\n"), r"\s*\n\s*", "\n")
    return drop_boilerplate(pages.select("page_id", url_host("url").alias("host"), lines.alias("text")), site="host")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl each page's URL, by rules and by trees that learned from them."""
    return filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded text of every document."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_digests(encode_documents(read_table(spark, folder, "documents").select("doc_id", "text"), tokenizer))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at fixed weights takes from each document."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.withColumn("taken", F.col("copies") * F.col("size"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector among all others."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), "embedding", 256)
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out for tests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.expr("crc32(cast(doc_id AS string)) % 5 = 0")
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    score = F.col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, keys and tokens in every document."""
    docs = read_table(spark, folder, "documents")
    return secret_digests(docs, scan_secrets(docs))


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document is cut to train filling in its middle, with digests of the text rearranged and restored."""
    return moved_digests(fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text")))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10-probability of every document, by its words alone and by their contexts, learned from four fifths of all."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.expr("crc32(cast(doc_id AS string)) % 5 = 1")
    tree = fit_suffix_tree(docs.where(~held_out))
    scores = score_texts(docs, tree)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tree.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
