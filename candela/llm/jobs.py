"""One function per text query: each reads the stored tables of a folder and returns its whole result."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.llm import (alignment, bpe, decontaminate, language, language_model, main_text, near_copies, personal_data, quality, search,
                         token_counts, url_filters)
from candela.llm.common import read, remainder, stored


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again; digests of the ids and of the decoded bytes."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.decode(bpe.encode(docs, ranks).drop("text"), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words lie in passages it shares with benchmark texts, and which texts those are."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    matched = decontaminate.match_benchmark(docs, read(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.col("passages")["item_id"], lambda x: x.isNotNull())))
    hit = decontaminate.words_covered(F.col("passages"))
    return (matched.withColumn("n_hit", hit).withColumn("items", items)
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; ``held_out`` marks the rest."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang").withColumn("held_out", remainder("doc_id", 5) == 0)
    model = language.fit(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts and places of personal data, and of the words that reveal it."""
    found = personal_data.find(read(spark, folder, "documents").select("doc_id", "text"))
    kinds = personal_data.KINDS[:4]
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("spans", lambda x: x["kind"] != "term")
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, kinds), F.sha2(joined(base).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels; ``held_out`` marks the rest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").where(remainder("doc_id", 3) != 1)
    scored = quality.score(docs, quality.fit(docs, labels))
    return scored.select("doc_id", (remainder("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How many unigram tokens every document has."""
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(read(spark, folder, "documents").select("doc_id", "text"), model).drop("text")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other, by shingles of four words: one row each, with the smallest id of its group."""
    found = near_copies.groups(read(spark, folder, "documents"), size=4)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    return main_text.extract(read(spark, folder, "pages")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match best, by BM25, for every document whose id is divisible by 50; it is itself one of them."""
    docs = read(spark, folder, "documents")
    return search.top_k(docs, docs.where(F.col("doc_id") % 50 == 0))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is, by word frequencies and by a recurrent language model, learned from nine tenths of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    scored = language_model.score(docs, docs.where(remainder("doc_id", 10) != 0))
    return scored.withColumn("held_out", remainder("doc_id", 10) == 0)


def tokenizer_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how the tokens of two tokenizers cover each other, and how usual their links are in the corpus."""
    models = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align(read(spark, folder, "documents").select("doc_id", "text"), *models)
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    kept = stored(aligned.select("doc_id", F.size("a_ids").cast("long").alias("n_a"), F.size("b_ids").cast("long").alias("n_b"),
                                 "n_groups", groups.alias("groups_sha256"), "links"))
    counts = stored(alignment.pair_counts(kept))
    return alignment.with_link_strength(kept, counts, "doc_id").select(
        F.col("doc_id").cast("long").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to crawl every stored page, by its URL: by rules for whole domains, else by what they say about similar paths of the host."""
    pages = read(spark, folder, "pages").select("page_id", "url")
    return url_filters.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")
