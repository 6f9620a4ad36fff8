"""Jobs over the tables of a training corpus, each a function of (spark, folder).

A job runs one operator of this package over a whole table with production
settings and gives one row per input row, with digests in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.llm import chat, decontamination, direct_codes, lines, main_text, packing, quality, shingles, substrings, vectors, warc, whitening
from equitab.llm.tables import new_work_dir, read_table, stored


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), capacity=1024, end_id=2)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place and checksum, read back from token files of all documents."""
    path = new_work_dir(spark, "tokens")
    direct_codes.write_token_files(read_table(spark, folder, "documents"), path, end_id=0)
    return direct_codes.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's record, read back from web archives of all pages."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    return warc.read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document also stands in benchmark items, and in which; 5% of the words is contamination."""
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=13)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
                        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's lines and what is left without those that at least five documents share."""
    left = lines.dedup_lines(read_table(spark, folder, "documents"), least_chars=40, least_docs=5)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Each conversation's turns and trained text, read back from written chat examples."""
    examples = stored(chat.chat_examples(conversations), "chat-examples")
    turns = chat.parse_turns(F.col("text"))
    digest = F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256)
    parsed = examples.select(
        "conv_id", "example", F.length("text").alias("chars"), F.when(F.col("last"), turns).alias("turns"),
        F.when(F.col("loss_end") > F.col("loss_start"), chat.trained_text(F.col("text"), F.col("loss_start"), F.col("loss_end"))).otherwise("").alias("loss"))
    parsed = parsed.select("conv_id", "example", "chars", "loss", F.size("turns").alias("n"), digest.alias("digest"))
    trained = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))), lambda x: x.loss), "")
    rows = parsed.groupBy("conv_id").agg(
        F.max("n").cast("long").alias("n_turns"), F.max("digest").alias("turns_sha256"), trained.alias("loss"), F.sum("chars").alias("formatted_chars"))
    return rows.select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def _third(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, from a model that never sees the labels of a third of the documents."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(_third() != 1).select("doc_id", F.col("quality").alias("label")))
    return quality.score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (_third() == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's near copies (cosine of 0.93 or more) and whether it is the one of its group to keep."""
    found = vectors.near_vectors(read_table(spark, folder, "embeddings"), least_cosine=0.93)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's words and what is left without passages of 20 words that stand earlier in the corpus."""
    left = substrings.remove_repeated_passages(read_table(spark, folder, "documents"), n=20)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90% of their three-word shingles."""
    return shingles.similar_documents(read_table(spark, folder, "documents"), k=3, percent=90)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's coordinates along the 16 leading axes of all distinct ones, scaled to unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), most=16)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))
