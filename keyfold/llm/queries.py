"""The operators of this package applied to whole tables of a folder, with production settings.

Each function takes a session and the folder that holds the tables, and returns one row
for each document, piece or neighbour with integer ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from keyfold.llm.code_search import nearest_codes, sign_codes
from keyfold.llm.decontamination import find_contamination
from keyfold.llm.fill_in_middle import move_middle, restored_text
from keyfold.llm.jaccard import ngram_components
from keyfold.llm.line_dedup import remove_repeated_passages
from keyfold.llm.packing import pack_documents
from keyfold.llm.periodic_runs import find_periodic_runs
from keyfold.llm.personal_data import KINDS, find_personal_data
from keyfold.llm.quality import fit_quality, score_quality
from keyfold.llm.secrets import KINDS as SECRET_KINDS, find_secrets, fit_secrets, labelled_candidates
from keyfold.llm.sharding import balanced_shards
from keyfold.llm.substring_dedup import remove_repeated_spans
from keyfold.llm.tables import small_side, stored
from keyfold.llm.toxicity import fit_toxicity, score_toxicity
from keyfold.sources.tables import load


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors, by the signs of their numbers, of every vector whose id is divisible by 50."""
    codes = sign_codes(load(spark, sf_dir, "embeddings"))
    return nearest_codes(codes, codes.where("vec_id % 50 = 0"))


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without passages that others hold already."""
    return remove_repeated_passages(load(spark, sf_dir, "documents"))


def labelled(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """Texts with their labels, without the fold that is held out and without contradictory labels."""
    own = labels.where(F.col(label).isNotNull() & (_fold(folds) != held_out)).groupBy("doc_id")
    own = own.agg(F.min(label).alias(label), F.max(label).alias("most")).where(F.col(label) == F.col("most"))
    return docs.select("doc_id", "text").join(small_side(stored(own.select("doc_id", label))), "doc_id")


def _fold(folds: int) -> F.Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's chance of being toxic; a third of the documents is held out from training."""
    docs = load(spark, sf_dir, "documents")
    model = fit_toxicity(labelled(docs, load(spark, sf_dir, "labels"), "toxic", 3, 1))
    return _predicted(score_toxicity(docs, model), 3, 1, 0.7)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's chance of being good; a fifth of the documents is held out from training."""
    docs = load(spark, sf_dir, "documents")
    model = fit_quality(labelled(docs, load(spark, sf_dir, "labels"), "quality", 5, 0))
    return _predicted(score_quality(docs, model), 5, 0, 0.3)


def _predicted(scores: DataFrame, folds: int, held_out: int, threshold: float) -> DataFrame:
    held = F.coalesce(_fold(folds) == held_out, F.lit(False))
    return scores.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document stand in passages of benchmark items, and in how many items."""
    found = find_contamination(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(load(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's place in 24 contiguous shards of nearly equal size in bytes."""
    placed = balanced_shards(load(spark, sf_dir, "documents"))
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def _joined(spans: F.Column) -> F.Column:
    one = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(one, ",")


def _number(spans: str, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: how much the rules find of each kind, and where all of it stands."""
    found = find_personal_data(load(spark, sf_dir, "documents"))
    digest = F.sha2(_joined(F.col("rules")).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *[_number("rules", kind) for kind in KINDS], digest, _joined(F.col("spans")).alias("spans"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: how many the rules find of each kind, and where all of them stand."""
    docs = load(spark, sf_dir, "documents")
    found = find_secrets(docs, fit_secrets(labelled_candidates(docs)))
    rules = F.filter("findings", lambda s: s["kind"] != "learned")
    digest = F.sha2(_joined(rules).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *[_number("findings", kind) for kind in SECRET_KINDS], digest, _joined(F.col("findings")).alias("spans"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of documents that share at least 85 % of their four-word shingles."""
    return ngram_components(load(spark, sf_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def _sha256(text: str | F.Column) -> F.Column:
    return F.sha2(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"), 256)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without spans of 50 words that an earlier one holds."""
    left = remove_repeated_spans(load(spark, sf_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", _sha256("text").alias("kept_sha256"))


def run_summary(docs: DataFrame) -> DataFrame:
    """How often each document repeats itself, and its run with the most repetitions."""
    found = find_periodic_runs(docs)
    # Lengths and periods are compared as whole numbers; of equal runs the first stays.
    best = F.expr("aggregate(runs, get(runs, 0), (best, r) -> if(r.length * best.period > best.length * r.period, r, best))")
    found = found.withColumn("best", best)
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        _sha256(lines).alias("runs_sha256"),
        _sha256("collapsed").alias("collapsed_sha256"),
    )


def fill_in_middle_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Half of the documents with their middle part moved to the end, and proof that each can be put back."""
    moved = move_middle(load(spark, sf_dir, "documents"))
    digests = _sha256("text").alias("output_sha256"), _sha256(restored_text()).alias("restored_sha256")
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
