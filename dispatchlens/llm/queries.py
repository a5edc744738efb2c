"""Jobs over the corpus tables, each a function of (spark, data_dir).

Every job runs an operator of this package over a whole table and returns
its decisions with short digests of texts and token ids, which are easy to
compare and store.  Use the operators themselves for the full outputs.
"""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dispatchlens.llm import (
    bpe,
    classifier,
    collocations,
    language_model,
    main_text,
    merkle,
    near_duplicates,
    neighbours,
    packing,
    quality_rules,
    repeated_passages,
    toxicity,
)
from dispatchlens.llm.stored import stored
from dispatchlens.sources.tables import read_table

#: The vocabulary that token jobs use, in the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


TOKEN_DIGEST = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids again and return digests of both."""
    decimal: list[str] = []

    def digest(encoder: bpe.Encoder, text: str, ids: np.ndarray):
        if not decimal:
            decimal.extend(map(str, range(len(encoder.offsets) - 1)))
        listed = ",".join(map(decimal.__getitem__, ids.tolist()))
        decoded = encoder.decode(ids).encode()
        yield len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(decoded).hexdigest()

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.map_token_ids(docs, vocabulary_path(), digest, TOKEN_DIGEST)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, vocabulary_path())


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80 % of their two-word runs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, shingle=2, percent=80)


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of 400-byte strings that repeat in the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = repeated_passages.remove_repeats(docs, length=400, keep_first=False)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cleaned.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def fold(count: int):
    """The remainder of the CRC-32 of a document's id as text; null counts as ''."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % count


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the limits of its language and source."""
    docs = read_table(spark, data_dir, "documents")
    counted = stored(quality_rules.with_counts(docs).drop("text", "n_chars"), "quality_rules")
    return quality_rules.judge(counted).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


#: Labelled documents that classifiers are trained on, at most about.
TRAINING_DOCUMENTS = 12_000


def _training_documents(spark: SparkSession, data_dir: str, docs: DataFrame, label: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(fold(5) != 0).select("doc_id", F.col(label).alias("label"))
    return classifier.labelled_sample(docs, labels, TRAINING_DOCUMENTS)


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weights = classifier.train(_training_documents(spark, data_dir, docs, "quality"))
    scored = classifier.score(docs, weights)
    return scored.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = language_model.score_texts(docs.withColumn("held_out", fold(7) == 2), docs.where(fold(7) != 2))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a grammar learned from the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sample = stored(_training_documents(spark, data_dir, docs, "toxic"), "toxicity")
    lexicon = toxicity.learn_lexicon(sample)
    scored = toxicity.score(docs, lexicon, *toxicity.calibrate(sample, lexicon))
    return scored.select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def _ascii_lower(text: str):
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents in a Merkle manifest and check a copy against it whose
    every third text has lost its capital letters."""
    docs = read_table(spark, data_dir, "documents")
    values = ["doc_id", "source", "lang", "n_chars", "text"]
    text = F.when(fold(3) == 0, _ascii_lower("text")).otherwise(F.col("text"))
    claimed = merkle.digest_of(*(text if c == "text" else F.col(c) for c in values))
    manifest = merkle.build_manifest(docs, values, section="lang", key="doc_id", carried=claimed)
    root = F.lit(manifest.root())
    proved = merkle.prove_rows(manifest).withColumn("folded_root", merkle.fold(F.col("carried"), F.col("steps")))
    return proved.select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        root.cast("string").alias("root"),
        merkle.proof_digest(F.col("steps")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == root).alias("verified"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    docs = read_table(spark, data_dir, "documents")
    return collocations.best_phrases(collocations.frequent_phrases(docs))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and the like."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages)
