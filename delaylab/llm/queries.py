"""Predefined corpus jobs. Each applies one operator to the full ``documents`` table in a data directory.

Jobs with large outputs report a SHA-256 digest of the output so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delaylab.llm.bpe import BytePairCodec, encode
from delaylab.llm.corpus import read_table, get_tokenizer_path, text_or_empty
from delaylab.llm.decontamination import find_contamination
from delaylab.llm.exact_dedup import find_exact_duplicates
from delaylab.llm.language_model import score_documents
from delaylab.llm.near_dedup import find_near_duplicates
from delaylab.llm.personal_data import find_personal_data
from delaylab.llm.quality import fit_quality_model, grade_documents, grades_from_labels
from delaylab.llm.sharding import assign_shards, record_size
from delaylab.llm.token_counts import WordPieceAutomaton, count_tokens, read_word_pieces
from delaylab.workspace import checkpoint

N_SHARDS = 24
BPE_VOCABULARY_FILE = "word_bpe_49k.json"
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards of roughly equal byte size.

    ``grown_shard`` is always null because adding a shard shifts the boundaries of all contiguous shards.
    """
    docs = read_table(spark, data_dir, "documents")
    records = checkpoint(
        docs.select(
            "doc_id",
            record_size().alias("size"),
            F.crc32(text_or_empty()).alias("text_crc32"),
        )
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(records, N_SHARDS, size=F.col("size"))
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 10-grams, and which items match."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        *("doc_id", "n_words", "n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates that share 75% of their five-word shingles, keeping the first of each cluster."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document. The counts and the digest include only spans marked ``certain``."""
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            _count_spans(kind, certain_spans)
            for kind in ("email", "ip", "card", "phone")
        ),
        _sha256(_format_spans(certain_spans)).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a junk/toxic/clean classifier on the labels and keep the documents that are likely to be clean."""
    docs = read_table(spark, data_dir, "documents")
    return grade_documents(
        docs,
        fit_quality_model(
            docs, grades_from_labels(read_table(spark, data_dir, "labels"))
        ),
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    automaton = WordPieceAutomaton(
        read_word_pieces(get_tokenizer_path(PIECE_VOCABULARY_FILE, tokenizer_dir))
    )
    return count_tokens(read_table(spark, data_dir, "documents"), automaton)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on 6/7 of them, holding out the rest by ID checksum."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out)


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates by text, keeping the latest document (largest ID) in each group."""
    digest = _sha256(text_or_empty()).alias("text_sha256")
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest", carry=[digest]
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the BPE codec and return its token count and digests."""
    codec = BytePairCodec(get_tokenizer_path(BPE_VOCABULARY_FILE, tokenizer_dir))
    return encode(
        read_table(spark, data_dir, "documents"), codec, decode_back=True
    ).select("doc_id", *token_digests())


JOBS = (
    shard_manifest,
    contamination_report,
    near_copy_groups,
    personal_data_report,
    quality_grades,
    word_piece_counts,
    language_model_scores,
    exact_copy_groups,
    byte_pair_digests,
)


def token_digests() -> list[Column]:
    """Return expressions for ``n_tokens`` and the SHA-256 digests of the ``ids`` and ``decoded`` columns."""
    return [
        F.size("ids").cast("bigint").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    ]


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def _count_spans(kind: str, spans: Column) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span["kind"] == kind))
        .cast("bigint")
        .alias(f"n_{kind}")
    )
