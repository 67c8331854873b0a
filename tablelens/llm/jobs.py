"""Ready-made jobs over the document tables: each is a function ``(spark, data_folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import (
    bpe,
    collocations,
    contamination,
    exact_duplicates,
    fingerprints,
    licenses,
    manifest,
    near_duplicates,
    quality,
    repeats,
    secrets,
    token_store,
    toxicity,
)
from tablelens.session import table_path, work_path


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by format, all spans as text, and a digest of those with a fixed format."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    found = documents(spark, sf_dir).select("doc_id", secrets.find_secrets(F.col("text")).alias("found"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("found", lambda s: s.kind != "entropy")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    decoded = bpe.encode_texts(documents(spark, sf_dir).select("doc_id", "text"), bpe.read_vocabulary(), decoded=True)
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token ids in id order, read the store back, and return each one's place and checksum."""
    path = work_path(spark, "tokens")
    token_store.write_tokens(documents(spark, sf_dir), path, bpe.read_vocabulary())
    return token_store.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def edited_document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How well fingerprints tell texts apart: each document against a half-rewritten copy and against its neighbour.

    The copy keeps the first half of the text; the rest is replaced by the beginning of the next document.
    """
    docs = documents(spark, sf_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprints.fingerprint("text"))  # before rows are dealt, or Spark would deal them again
    rows, order = fingerprints.beside_next(docs, 8 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.withColumns({"next_text": F.lead("text").over(order), "next_fingerprint": F.lead("fingerprint").over(order)})
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - half), F.substring("next_text", F.lit(1), half))
    rows = rows.where(~F.col("is_guest")).select("doc_id", n_chars.cast("long").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    rows = rows.withColumn("edited_fingerprint", fingerprints.fingerprint("edited"))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        fingerprints.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document from its text and its site: the source, and within it the language."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality")
    evidence = quality.gather(documents(spark, sf_dir), labels, F.col("source"), F.col("lang"))
    scored = quality.combine(evidence.measured, evidence, F.col("host"), F.col("path"), F.col("x"))
    return scored.select("doc_id", "host", "path", "quality_score", (F.col("quality_score") >= 0.5).alias("good"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document. One label in five is held out from learning, by the checksum of its document's id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic").where(~held_out)
    scored = toxicity.score(documents(spark, sf_dir).select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest document id."""
    return near_duplicates.near_duplicate_groups(documents(spark, sf_dir))


def benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test items as question and answer."""
    question, answer = contamination.split_item(F.col("text"))
    return spark.read.parquet(table_path(sf_dir, "benchmark")).select("item_id", question.alias("question"), answer.alias("answer"))


def leaked_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a test item, with the item and how much of it they hold."""
    return contamination.find_leaks(documents(spark, sf_dir), benchmark_items(spark, sf_dir))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences named or quoted in every document, with the number and places of the plain licence names."""
    found = licenses.scan(documents(spark, sf_dir))
    places = F.transform("phrases", lambda p: p.first_word)
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p.label))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document has stood in the corpus before (strings of 100 bytes), and a digest of what is left."""
    return repeats.remove_repeats(documents(spark, sf_dir)).drop("kept")


def frequent_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language among phrases with at least 100 occurrences."""
    return collocations.collocations(documents(spark, sf_dir))


def document_proofs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digest and proof of every document, and whether the proof still holds once some texts have been lower-cased.

    Texts are altered where 3 divides the checksum of the id, so that the proofs of those with capitals must fail.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = manifest.row_digest(*map(F.col, fields[:-1]), F.translate("text", capitals, capitals.lower()))
    seen = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, altered)
    rows = manifest.manifest(documents(spark, sf_dir), "doc_id", "lang", fields, also={"seen": seen})
    rows = rows.withColumn("folded_root", manifest.fold(F.coalesce("seen", "leaf"), F.col("proof")))
    return rows.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                       (F.col("folded_root") == F.col("root")).alias("verified"))


def equal_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one with the largest id among those with the same text, which stays."""
    return exact_duplicates.exact_duplicates(documents(spark, sf_dir), keep="largest")
