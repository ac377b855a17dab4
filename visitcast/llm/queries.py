"""Predefined queries over a data directory's ``documents`` and ``labels`` tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit

from visitcast.llm.documents import DOC_ID, in_fold
from visitcast.llm.language_model import fit_language_model, score_documents
from visitcast.llm.licence_scan import fit_licence_model, scan_licences
from visitcast.llm.licence_texts import generate_training_paragraphs
from visitcast.llm.mixing import MixConfig, round_robin_weights, plan_mix
from visitcast.llm.near_duplicates import MinHash, find_near_duplicates
from visitcast.llm.packing import pack_by_retrieval
from visitcast.llm.quality import assess_quality
from visitcast.llm.secret_examples import generate_synthetic_findings
from visitcast.llm.secret_scan import fit_secret_forest, scan_secrets
from visitcast.llm.token_records import read_token_records, write_token_records
from visitcast.llm.tokens import Vocabulary
from visitcast.llm.toxicity import fit_toxicity, score_toxicity
from visitcast.scratch import new_scratch_path
from visitcast.sources.tables import read_table

MIX_CONFIG = MixConfig(round_robin_weights([3, 1, 2]), budget=1.5, max_rate=2.0)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, rule votes, quality probability and whether it is kept."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assessed = assess_quality(_read_documents(spark, data_dir))
    return assessed.select(
        DOC_ID, *count_cols, "base_failed", "kept", "quality_probability", "votes"
    )


def gru_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a GRU and a unigram baseline, holding out one of seven folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(7, 2)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = lit(model.lexicon.n_tokens).cast("bigint").alias("train_tokens")
    scores = score_documents(docs, model)
    return scores.select(
        DOC_ID,
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's candidate secrets, the positions of those classified as secrets, and its redacted text."""
    return scan_secrets(
        _read_documents(spark, data_dir),
        fit_secret_forest(generate_synthetic_findings(spark)),
    )


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all document pieces packed into 4,096-token sequences, each filled with a seed's BM25 neighbours."""
    return pack_with_checksums(_read_documents(spark, data_dir)).drop("ids", "row_no")


def minhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using five-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), MinHash(threshold=0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix of 150% of the corpus, with round-robin weights 3, 1, 2."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    plan = plan_mix(_read_documents(spark, data_dir), MIX_CONFIG)
    return plan.select(
        DOC_ID, "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def framed_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as framed records of byte-level BPE ids, then read them back and summarise each record."""
    output_dir = new_scratch_path(spark, "records")
    write_token_records(
        _read_documents(spark, data_dir),
        Vocabulary.load("byte_bpe_50k.json", end_id=0),
        output_dir,
    )
    return read_token_records(spark, output_dir).selectExpr(
        DOC_ID,
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licence families and the matching paragraphs."""
    return scan_licences(
        _read_documents(spark, data_dir),
        fit_licence_model(generate_training_paragraphs(spark)),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, flagged at 0.7 or above, holding out one of three label folds."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(3, 1)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.7).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        DOC_ID, held_out.alias("held_out"), "score", predicted
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents using the word-level BPE vocabulary and add a CRC-32 checksum of each piece's token ids."""
    pieces = pack_by_retrieval(
        docs, Vocabulary.load("word_bpe_49k.json", end_id=2), window=4096
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        DOC_ID,
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_no",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
