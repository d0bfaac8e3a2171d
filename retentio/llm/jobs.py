"""The operators applied to the tables of a data folder, one function per job.

Each function takes a session and the folder's path, runs its operator over the whole
table and returns one row per document, page, vector or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retentio.llm import decontamination, embedding_links, html_text, jaccard_join, language_id, packing, prefix_trees, ranked_search, suffix_sorting, token_alignment, token_counts, toxicity, url_rules
from retentio.llm.sampling import bounded_sample

#: Labelled documents that the toxicity classifier is fitted on, at most.
LABELLED_ROWS = 6000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages of 35 words or more that occur elsewhere too, and a digest of the rest."""
    cut = prefix_trees.cut_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"), window=35, plain=True)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def earlier_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of each document repeat strings of 100 bytes that occurred earlier, in how many stretches, and a digest of the rest."""
    cut = suffix_sorting.cut_earlier_strings(read_table(spark, data_dir, "documents"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def _held_out(id_col: str = "doc_id"):
    """A fixed quarter of the documents, never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from the languages given for three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(~_held_out()))
    found = language_id.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "trusted")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A toxicity classifier learned from the labelled documents outside the held-out quarter."""
    known = bounded_sample(labels.where(F.col("toxic").isNotNull() & ~_held_out()), "doc_id", LABELLED_ROWS)
    return toxicity.train(docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id", "toxic")), "doc_id"), max_rows=2 * LABELLED_ROWS)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and how much of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.mark(docs, read_table(spark, data_dir, "benchmark"), window=13)
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated"
    )


#: Sites that crawls leave out, and the parts of them that are let in again.
URL_RULES = [
    url_rules.Rule("block", "net", "/"),
    url_rules.Rule("allow", "example.net", "/en/"),
    url_rules.Rule("block", "example.com", "/de/"),
    url_rules.Rule("allow", "org", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_rules.judge(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of at most 2048 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    texts = html_text.extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and how many documents it is linked with."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents"))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings of one label that point in nearly the same direction, and the one of each group to keep."""
    return embedding_links.link(read_table(spark, data_dir, "embeddings"), similarity=0.93)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it is longer than a training sequence of 2048."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), limit=2048)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), count=50)


def linked_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual these links are among all documents."""
    linked = token_alignment.link_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return linked.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
