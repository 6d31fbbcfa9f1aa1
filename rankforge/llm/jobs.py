"""Corpus jobs: each reads the tables of a folder and applies one operator to all their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import decontaminate, frames, language, manifest, packing, preference, repeats, rules, secret_scan, simhash, token_files, toxicity, warc
from rankforge.llm.tokens import tokenizer_path
from rankforge.session import scratch_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A stable fold of each row, from the checksum of its key as text."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def score_text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones outside the held-out third."""
    path = scratch_path(spark, "quality-features")  # written once: counting, fitting and scoring all read them
    preference.text_features(_table(spark, base_dir, "documents")).write.parquet(path)
    featured = spark.read.parquet(path).withColumn("held_out", _fold("doc_id", 3) == 1)
    labels = _table(spark, base_dir, "labels").groupBy("doc_id").agg(F.min("quality").alias("label"))
    model = preference.fit_preferences(featured.where("not held_out").join(labels, "doc_id"))
    return preference.score_quality(featured, model, ["doc_id", "held_out"])


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ by two bits or fewer."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=3, radius=2)


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, by patterns and by a network trained on what the patterns find."""
    documents = _table(spark, base_dir, "documents")
    model = secret_scan.fit_secret_model(secret_scan.labelled_findings(documents))
    return secret_scan.scan(documents, model)


def identify_language(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the tagged ones outside the held-out fifth."""
    documents = _table(spark, base_dir, "documents")
    model = language.fit_language_model(documents.where(_fold("doc_id", 5) != 0))
    return language.predict_language(documents, model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"
    )


def judge_by_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measurements of every document, and whether the present policy keeps it."""
    failed_base = rules.fails("base")
    return rules.ledger(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed_base.alias("base_failed"), (~failed_base & ~rules.fails("v1")).alias("kept"), "failed",
    )


def pack_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 4,096."""
    return packing.pack(_table(spark, base_dir, "documents"), tokenizer_path("word_bpe_49k.json"), 4096, end_id=1)


def find_leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with up to a fifth of its words edited."""
    return decontaminate.find_benchmark_items(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as WARC archives, and report each page's record as read back from them."""
    path = scratch_path(spark, "archives")
    warc.write_archives(_table(spark, base_dir, "pages"), path, compression="gzip")
    page = r"urn:page:(-?\d+)"
    revisit = F.col("record_type") == "revisit"
    return warc.read_archives(spark, path).select(
        F.regexp_extract("record_id", page, 1).cast("long").alias("page_id"),
        F.when(revisit, F.col("http_length")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type",
        F.when(revisit, F.regexp_extract("refers_to", page, 1).cast("long")).alias("refers_to"),
    )


def write_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every document's token ids in compressed form, and report each document as read back."""
    path = scratch_path(spark, "token-ids")
    token_files.write_token_files(_table(spark, base_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(spark, path)


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how many words stand in 50-word sequences of earlier documents, and a digest of the rest."""
    kept = repeats.remove_repeats(_table(spark, base_dir, "documents"), width=50)
    return kept.select("doc_id", "n_words", "n_removed", "kept_sha256")


def move_middles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill-in-the-middle forms of all documents, with digests of each new text and of the one rebuilt from it."""
    path = scratch_path(spark, "frames")
    frames.store_texts(_table(spark, base_dir, "documents"), path)
    return frames.frame_digests(frames.fill_in_middle(spark.read.parquet(path)))


def prove_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's place in a tree of digests, and whether a copy that may have lost its line feeds still fits.

    The copies of documents whose checksum of the id is even have no line feeds.
    """
    columns = ["doc_id", "source", "lang", "n_chars"]
    copied = F.when(_fold("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    rows = _table(spark, base_dir, "documents").select(
        "doc_id", "source", manifest.row_digest([*columns, "text"]).alias("digest"),
        manifest.row_digest([*columns, copied]).alias("copy"),
    )
    proved = manifest.prove_rows(rows, "digest", "source", ["doc_id"])
    beside = F.array_join(F.transform("steps", lambda step: F.concat(step.before, step.after)), "")
    root = manifest.folded("row.copy", "steps")
    return proved.select(
        "row.doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"), root.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def score_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document and the spans behind it, learned from the labelled ones outside the held-out fifth."""
    documents = _table(spark, base_dir, "documents")
    labels = _table(spark, base_dir, "labels").where(_fold("doc_id", 5) != 0)
    labels = labels.groupBy("doc_id").agg(F.min("toxic").alias("label"))
    tagger = toxicity.learn_tagger(documents, labels)
    path = scratch_path(spark, "toxic-words")  # written once: the fit of the score and the scores both read them
    toxicity.tag_documents(documents, tagger).write.parquet(path)
    tagged = spark.read.parquet(path)
    scored = toxicity.score_documents(tagged, toxicity.fit_document_score(tagged.join(labels, "doc_id")))
    return scored.select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted", "n_words", "expected", "spans"
    )
