"""The operators applied to whole tables, one function ``(spark, tables_dir)``
per job.  Vocabulary files of public tokenizers are looked up in the folder
that the environment variable ``TOKENIZER_DIR`` names."""

from __future__ import annotations

import hashlib
import json
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from dinestar.llm import (chat_format, collocations, contamination, language_id, main_text, near_copies, neighbours,
                          packing, quality_rules, sentence_pieces, sharding, url_filter, vector_codes)
from dinestar.sources.tables import materialize

SHARDS = [f"shard-{i:04d}" for i in range(256)]
URL_RULES = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"),
             url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("block", "net", "/es/"),
             url_filter.Rule("block", "net", "/fr/")]
#: Whole words in host names that put their pages on the list of unwanted URLs, by
#: the topics that public block lists commonly have.
UNWANTED_HOSTS = [word for topic in (
    "ad ads adserver adserving advert adverts popads popunder tracker trackers track",  # advertising
    "adult erotic erotica escort escorts fetish hentai nude nudes porn porno sex sexy xxx",  # adult
    "baccarat bet bets betting bingo blackjack casino casinos gamble gambling jackpot poker roulette slots",  # gambling
    "cialis levitra pill pills viagra xanax",  # medicine without prescription
    "keygen malware phishing scam scams spam spammer warez",  # fraud and malware
) for word in topic.split()]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def packed(docs: DataFrame) -> DataFrame:
    """Pack documents with the byte-level vocabulary ``byte_bpe_50k`` and the
    special tokens its tokenizer finds in texts."""
    added = json.loads(tokenizer_file("byte_bpe_50k.json"))["added_tokens"]
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"),
                        special={token["content"]: token["id"] for token in added})


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those
    with a known language; ``held_out`` marks the fourth quarter."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.fit(docs.where("NOT held_out"))
    return language_id.identify(docs, model).select("doc_id", "held_out", "language.lang_pred", "language.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the quality rules measured on every document, the bits of those it
    fails, and whether the current policy keeps it."""
    rows = quality_rules.ledger(_table(spark, tables_dir, "documents"), ["doc_id"])
    base = quality_rules.passes("base")
    return rows.withColumns({"base_failed": ~base, "kept": base & quality_rules.passes("v1")})


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048."""
    return packed(_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, and its size in bytes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return sharding.assign_shards(docs, SHARDS).select("doc_id", "slot", "shard", "n_bytes")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) and digest what can
    be read back from the result: turns, and the texts under the loss mask."""
    chats = chat_format.format_chats(turns.withColumn("content", chat_format.text_part(F.col("text"))))
    said, learned = chat_format.read_back(F.col("formatted"), F.col("loss"))
    line = lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))
    return (chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), said.alias("said"),
                         F.array_join(learned, "").alias("learned"))
            .select("conv_id", F.size("said").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("said", line), "").cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded
    from them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return sentence_pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"), digests=True).select("doc_id", "pieces.*")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near copies."""
    rows = near_copies.near_copies(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return rows.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL.  The list of unwanted URLs is made of pages
    with hardly any or mostly repeated text, so that other spellings of their URLs
    are caught too, and of those on hosts with unwanted words in their names."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    shown = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style|head)\b.*?</\1\s*>", " "), "<[^>]*>", " ")
    poor = quality_rules.ledger(pages.select("url", shown.alias("text")), ["url"]).where(~quality_rules.passes("base")).select("url")
    named = pages.where(url_filter.host_of(F.col("url")).rlike(rf"\b({'|'.join(UNWANTED_HOSTS)})\b")).select("url")
    return url_filter.judge(pages, URL_RULES, materialize(poor.unionAll(named), "unwanted-urls"))


def coded_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector in 16 bytes (as hex digits), what that loses, and a digest of
    the codebooks."""
    vectors = _table(spark, tables_dir, "embeddings")
    books = vector_codes.fit(vectors)
    digest = hashlib.sha256(",".join(map(str, [] if books is None else books.ravel())).encode()).hexdigest()
    coded = vector_codes.with_label_errors(vector_codes.encode(vectors, books))
    return coded.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                        F.lit(digest).alias("codebooks_sha256"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items."""
    found = contamination.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents")).withColumn("rank", F.col("rank").cast("long"))
