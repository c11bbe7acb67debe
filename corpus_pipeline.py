"""Corpus pipeline: quality filtering, exact and near deduplication, decontamination, then tokenization.

Each stage takes the session, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. The four filter stages preserve the input schema, including extra columns. IDs may be null
or duplicated, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from delaylab.llm.bpe import BytePairCodec, encode
from delaylab.llm.corpus import read_table, get_tokenizer_path
from delaylab.llm.decontamination import drop_contaminated
from delaylab.llm.exact_dedup import drop_exact_duplicates
from delaylab.llm.near_dedup import drop_near_duplicates
from delaylab.llm.quality import drop_low_quality, fit_quality_model, grades_from_labels
from delaylab.llm.queries import BPE_VOCABULARY_FILE, token_digests
from delaylab.llm.staging import StagingArea
from delaylab.workspace import create_run_folder, materialize_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on the labelled documents, then drop empty and likely low-quality or toxic documents."""
    return drop_low_quality(
        docs,
        fit_quality_model(
            docs, grades_from_labels(read_table(spark, sf_dir, "labels"))
        ),
    )


def keep_first_exact_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the smallest ID. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` with digests of the IDs and the decoded text. Null text yields no tokens."""
    codec = BytePairCodec(get_tokenizer_path(BPE_VOCABULARY_FILE))
    return encode(docs, codec, decode_back=True).select(
        "doc_id", *token_digests(), "ids"
    )


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_first_exact_copy),
    ("near_dedup", keep_first_near_copy),
    ("decontamination", keep_uncontaminated),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each to shared storage. Only the final output is retained."""
    *filter_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with StagingArea("corpus-stage") as staging:
        for _, stage in filter_stages:
            docs = staging.table(stage(spark, docs, sf_dir))
        return materialize_parquet(
            last_stage(spark, docs, sf_dir),
            f"{create_run_folder(spark, 'corpus')}/{last_name}",
        )
