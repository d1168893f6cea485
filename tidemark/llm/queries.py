"""Named jobs over a folder of document, page and vector tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    byte_bpe,
    languages,
    near_vectors,
    packing,
    quality,
    repeats,
    search,
    similar_texts,
    token_files,
    urls,
    vector_codes,
)
from tidemark.llm.tables import written
from tidemark.settings import fresh_work_path


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_documents(_table(spark, sf_dir, "documents"), _vocabulary("word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids, read them back and sum them up per document."""
    path = fresh_work_path(spark, "token-table")
    token_files.write_token_table(
        _table(spark, sf_dir, "documents"), path, _vocabulary("word_bpe_49k.json"), end_id=1
    )
    table = token_files.read_token_table(spark, path)
    return table.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


#: (host, path, verdict): national and subject limits of the crawl
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which pages the crawl's url rules allow."""
    rows = ", ".join(str(rule) for rule in URL_RULES)
    rules = spark.sql(f"SELECT * FROM VALUES {rows} AS t(host, path, verdict)")
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every twentieth vector's twenty best matches among all others."""
    rows = _table(spark, sf_dir, "embeddings").where(search.whole(F.col("embedding")))
    vectors = rows.select("vec_id", search.quantised(F.col("embedding")).alias("vector"))
    return search.top_k(vectors, F.col("vec_id") % 20 == 0, k=20)


def held_out(doc_id: Column) -> Column:
    """The quarter of documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels outside the held-out quarter."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").where(~held_out(F.col("doc_id")))
    score = quality.quality_score(quality.fit_quality(documents, labels), F.col("text"))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate vectors of the same label, and which one of each component to keep."""
    return near_vectors.near_vectors(_table(spark, sf_dir, "embeddings"), similarity=0.93)


def near_duplicate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word sequences."""
    return similar_texts.similar_texts(_table(spark, sf_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document to byte-level tokens, decode them and sum up both."""
    ranks = byte_bpe.load_ranks(_vocabulary("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode(_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without the passages that an earlier one has."""
    left = repeats.remove_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector as eight small codes, what they lose, and what each label loses in all."""
    rows = _table(spark, sf_dir, "embeddings").where(search.whole(F.col("embedding")))
    vectors = rows.select("vec_id", "label", search.quantised(F.col("embedding"), 4096).alias("vector"))
    books = vector_codes.fit_codebooks(vectors, parts=8, entries=16, rounds=6)
    entries = ",".join(str(x) for book in books for x in book.ravel().tolist())
    coded = vectors.select("vec_id", "label", vector_codes.encode(books, F.col("vector")).alias("coded"))
    coded = written(coded.select("vec_id", "label", "coded.*"), "vector-codes")
    losses = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(losses, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0")), "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(entries), 256).alias("codebooks_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from the marked ones outside the held-out quarter."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    model = languages.fit_languages(documents.where(~held_out(F.col("doc_id"))))
    found = documents.select("doc_id", languages.predict_language(model, F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )
