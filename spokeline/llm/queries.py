"""Queries that run each corpus operator with standard settings, given `(spark, data_dir)`."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeline.llm.archive import archive_pages, read_archived_pages
from spokeline.llm.decontamination import to_completion_items, with_leaks
from spokeline.llm.expressions import normalize_whitespace
from spokeline.llm.grading import fit_grade_model, grades_from_flags, with_grades
from spokeline.llm.near_duplicates import with_duplicate_groups
from spokeline.llm.personal_data import BASE_KINDS, fit_span_model, with_personal_data
from spokeline.llm.quality_rules import fit_quality_rules, with_quality_verdicts
from spokeline.llm.segmentation import encode_pieces
from spokeline.llm.substrings import remove_repeated_passages
from spokeline.llm.token_counts import with_token_counts
from spokeline.llm.token_files import read_token_files, write_token_files
from spokeline.llm.vocabulary import resolve_tokenizer_path
from spokeline.runtime import new_workspace_path
from spokeline.sources.stored import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"
CONTEXT_TOKENS = 4096
TOP_GRADE = 2

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables defined in `SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_reference_sql(name: str) -> str:
    """Read the reference SQL for the named query. Only queries expressible in SQL have one."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely high-quality and non-toxic."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_grade_model(
        docs, grades_from_flags(read_corpus_table(spark, data_dir, "labels"))
    )
    graded = with_grades(docs, model, min_grade=TOP_GRADE)
    return graded.select("doc_id", "expected_grade", "tail_probability", "kept")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    grouped = with_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_token_counts(docs, resolve_tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as encoded token ids, then read back each document's offset and checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    output_dir = new_workspace_path(spark, "tokens")
    write_token_files(docs, output_dir, resolve_tokenizer_path(BYTE_MODEL))
    stored = read_token_files(spark, output_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as web archives, then read back each page's record."""
    output_dir = new_workspace_path(spark, "archives")
    archive_pages(read_corpus_table(spark, data_dir, "pages"), output_dir)
    return read_archived_pages(spark, output_dir).drop("url", "html")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages seen in earlier documents, and hash the rest."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = normalize_whitespace(F.col("text"))
    return remove_repeated_passages(docs).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four segmentations and whether the best one round-trips."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL), verify=True)
    return encoded.drop("text").withColumn("n_pieces", F.size("piece_ids").cast("long"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    docs = read_corpus_table(spark, data_dir, "documents")
    forest = fit_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored = with_quality_verdicts(docs, forest)
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document is contaminated with benchmark items, and which ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    items = to_completion_items(read_corpus_table(spark, data_dir, "benchmark"))
    return with_leaks(docs, items).select(
        "doc_id", "contaminated", F.size("leaks").cast("long").alias("n_items"), "leaks"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base kinds."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return with_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
