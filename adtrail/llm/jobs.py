"""Ready-to-run corpus jobs, each a function of a session and the folder holding ``documents``,
``labels``, ``embeddings``, ``pages`` and ``benchmark`` as Parquet. Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm import (
    bpe, divergence, fingerprints, id_files, lexical_search, lines, neighbours, ngram_join, packing, quality, token_counts, toxicity, warc)
from adtrail.llm.vocab import tokenizer_file
from adtrail.session import work_dir

WORD_END_ID = 1


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """One in five documents, by a checksum of the id, whose labels are never learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids again, and return checksums of
    both, to compare corpora and tokenizer versions without storing ids."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = bpe.encode(_table(spark, root, "documents"), ranks)
    digits = F.array_join(F.col("ids").cast("array<string>"), " ")
    encoded = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"), "ids")
    return bpe.decode(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one in five is held out from training to measure accuracy."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, _table(spark, root, "labels"), ~held_out())
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its text, by its page data and by both together."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    model = quality.fit(docs, _table(spark, root, "labels"), ~held_out())
    scored = quality.score(docs, model).drop("text", "lang", "source")
    return scored.select("doc_id", held_out().alias("held_out"), "content_score", "page_score", "quality_score",
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def fingerprint_stability(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and its text with the last quarter exchanged, and compare both
    and the next document's."""
    found = fingerprints.against_edits(_table(spark, root, "documents"))
    return found.select("doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next")


def token_counts_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under a SentencePiece model, and which exceed a context of 4096."""
    return token_counts.count_tokens(_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenized and packed into training sequences of up to 1024 tokens."""
    return packing.pack_documents(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def written_ids(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as token-id files in document order and check it by reading them back."""
    folder = work_dir(spark, "token-ids")
    id_files.write_ids(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), folder, WORD_END_ID)
    return id_files.read_ids(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def ngram_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word n-grams are alike by 90 per cent or more."""
    return ngram_join.similar_groups(_table(spark, root, "documents"), ngram_join.Rule(words=3, percent=90))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that nearly repeat an earlier one."""
    return lines.drop_repeated_lines(_table(spark, root, "documents"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, equal pages once, and check them by reading all back."""
    folder = f"{work_dir(spark, 'warc')}/pages"
    warc.write(_table(spark, root, "pages"), folder)
    return warc.read(warc.read_index(spark, folder), folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words, to find leaked items."""
    return lexical_search.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return divergence.audit(_table(spark, root, "documents"))
