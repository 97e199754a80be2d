"""Five-stage pipeline that turns raw documents into token ids.

Each stage's output is written as Parquet to shared storage and read back by the next stage, so
losing an executor means recomputing at most part of one stage.

The token ids come from the highest-scoring segmentation. The next-best segmentations are included
for training with subword regularization. All of them decode losslessly, but for a BPE model they
usually differ from the output of the model's own greedy encoder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.decontamination import to_completion_items, with_leaks
from spokeline.llm.grading import fit_grade_model, grades_from_flags, with_grades
from spokeline.llm.near_duplicates import drop_near_duplicates
from spokeline.llm.queries import TOP_GRADE, PIECE_MODEL, read_corpus_table
from spokeline.llm.segmentation import encode_pieces
from spokeline.llm.substrings import remove_repeated_passages
from spokeline.llm.vocabulary import resolve_tokenizer_path
from spokeline.runtime import new_workspace_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Shorter repeats are mostly common phrases, and removing them would break up valid sentences.
MIN_PASSAGE_WORDS = 50


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out likely low-quality or toxic documents with a model trained on the labeled ones.

    Null and blank texts are also dropped. If there are no labels, all other documents are kept.
    Like every stage, this one drops columns outside the document schema, processes texts of any
    length without truncation and accepts an empty DataFrame.
    """
    ratings = grades_from_flags(read_corpus_table(spark, sf_dir, "labels"))
    model = fit_grade_model(read_corpus_table(spark, sf_dir, "documents"), ratings)
    graded = with_grades(
        docs.filter(F.col("text").rlike(r"\S")), model, min_grade=TOP_GRADE
    )
    return graded.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest `doc_id` in each group.

    Null texts and texts with no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long passages that appear in an earlier document, and drop documents left empty.

    `n_chars` is recomputed for modified documents. Null and empty texts pass through unchanged.
    """
    deduplicated = remove_repeated_passages(
        docs.select(*DOCUMENT_COLUMNS), MIN_PASSAGE_WORDS
    )
    is_unchanged = F.col("n_removed") == 0
    remaining = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return remaining.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Null and empty texts are kept."""
    benchmark_items = to_completion_items(read_corpus_table(spark, sf_dir, "benchmark"))
    return (
        with_leaks(docs, benchmark_items)
        .filter(~F.col("contaminated"))
        .select(*DOCUMENT_COLUMNS)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its four best segmentations; null and empty texts yield no tokens.

    `piece_ids` and `score` hold the best segmentation, and `alternatives` stores the others as
    edits to it. `round_trip` indicates whether the ids decode back to the original text.
    """
    encoded = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), verify=True)
    n_pieces = F.size("piece_ids").cast("long").alias("n_pieces")
    encoding_cols = ("piece_ids", "score", "alternatives", "round_trip")
    return encoded.select(
        "doc_id", "lang", "source", "n_chars", n_pieces, *encoding_cols
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    workspace = new_workspace_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
