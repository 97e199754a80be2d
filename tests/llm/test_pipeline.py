"""Tests for the five pipeline stages on seeded cases. All texts, even toxic ones, are synthetic."""

import subprocess
import sys
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from spokeline.llm.queries import SCHEMAS
from spokeline.llm.segmentation import alternative_ids
from spokeline.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    PIECES,
    make_documents,
    sort_rows,
    random_sentence,
    to_sorted_tuples,
    reference_split_words,
)

PASSAGE = random_sentence(50, 60)
ITEM = random_sentence(51, 40)
SEEDED_DOCUMENTS = {
    100: random_sentence(100, 200),
    101: f"{random_sentence(101, 90)} nitwit {random_sentence(1010, 90)}",
    102: " ".join(f"{word}$$$" for word in random_sentence(102, 90).split()),
    103: random_sentence(100, 200),
    104: random_sentence(100, 200) + " with a tail",
    105: f"{random_sentence(105, 200)} {PASSAGE}",
    106: f"{random_sentence(106, 100)} {PASSAGE} {random_sentence(1060, 100)}",
    107: PASSAGE,
    108: f"{random_sentence(108, 100)} {ITEM}",
}


def make_pipeline_documents(spark, rows):
    null_string = F.lit(None).cast("string")
    metadata_columns = {
        "lang": null_string,
        "source": null_string,
        "n_chars": F.length("text").cast("long"),
    }
    return make_documents(spark, rows).withColumns(metadata_columns)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a data directory with labelled clean, toxic and low-quality documents and one benchmark item."""
    transforms = [
        str,
        lambda text: f"{text} nitwit",
        lambda text: text.replace(" ", "$$$ "),
    ]
    labelled_rows = [
        (n, transforms[max(n % 5 - 2, 0)](random_sentence(n, 80)))
        for n in range(2000, 2300)
    ]
    labels = [(n, int(n % 5 != 4), int(n % 5 == 3)) for n, _ in labelled_rows]
    path = tmp_path_factory.mktemp("corpus")
    make_pipeline_documents(
        spark, [*labelled_rows, *SEEDED_DOCUMENTS.items()]
    ).write.parquet(f"{path}/documents.parquet")
    create_small_df(spark, labels, SCHEMAS["labels"]).write.parquet(
        f"{path}/labels.parquet"
    )
    create_small_df(spark, [(1, ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_expected_documents_and_handles_edge_case_rows(
    spark, folder
):
    texts_by_id, removed_ids = SEEDED_DOCUMENTS, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_rows = stage(
            spark,
            make_pipeline_documents(spark, [*texts_by_id.items(), *EDGE_CASE_ROWS]),
            folder,
        ).collect()
        assert tuple(output_rows[0].asDict()) == corpus_pipeline.DOCUMENT_COLUMNS
        assert all(
            row.n_chars == len(row.text) for row in output_rows if row.text is not None
        )
        remaining = {
            row.doc_id: row.text
            for row in output_rows
            if row.doc_id in SEEDED_DOCUMENTS
        }
        removed_ids.append(sorted(texts_by_id.keys() - remaining.keys()))
        texts_by_id = remaining
    assert removed_ids == [[101, 102], [103, 104], [107], [108]]
    encoded = corpus_pipeline.encode_documents(
        spark, make_pipeline_documents(spark, EDGE_CASE_ROWS), folder
    )
    assert encoded.filter("n_pieces = 0").count() == 2


def test_stages_retain_expected_edge_case_rows(spark, folder):
    def run_stage(stage):
        output_df = stage(spark, make_pipeline_documents(spark, EDGE_CASE_ROWS), folder)
        return to_sorted_tuples(output_df.toArrow(), "doc_id", "text")

    graded = run_stage(corpus_pipeline.keep_good_documents)
    assert all(reference_split_words(text) for _, text in graded)
    assert {
        row for row in EDGE_CASE_ROWS if len(reference_split_words(row[1])) >= 30
    } <= set(graded)
    assert run_stage(corpus_pipeline.keep_one_of_each_group) == sort_rows(
        set(EDGE_CASE_ROWS)
    )
    assert run_stage(corpus_pipeline.cut_repeated_passages) == sort_rows(EDGE_CASE_ROWS)
    assert run_stage(corpus_pipeline.drop_benchmark_leaks) == sort_rows(EDGE_CASE_ROWS)


def test_pipeline_imports_without_tokenizer_libraries():
    code = "import sys; sys.modules.update(tokenizers=None, sentencepiece=None)"
    module_dir = Path(corpus_pipeline.__file__).parent
    subprocess.run(
        [sys.executable, "-c", f"{code}; import corpus_pipeline"],
        cwd=module_dir,
        check=True,
    )


def test_end_to_end_run_returns_token_ids_of_cleaned_texts(spark, folder):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert {
        row.doc_id: reference_tokenizer.decode(row.piece_ids)
        for row in encoded
        if row.doc_id < 2000
    } == {
        100: SEEDED_DOCUMENTS[100],
        105: SEEDED_DOCUMENTS[105],
        106: f"{random_sentence(106, 100)} {random_sentence(1060, 100)}",
    }
    assert len(encoded) == 3 + 180


def test_encode_stage_returns_four_best_segmentations(spark, folder):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoded = corpus_pipeline.encode_documents(
        spark, make_pipeline_documents(spark, [(1, ITEM)]), folder
    )
    alt_ids = F.transform(
        "alternatives", lambda alt: alternative_ids(F.col("piece_ids"), alt)
    )
    row = encoded.withColumn("others", alt_ids).first()
    segmentations = {tuple(ids) for ids in (row.piece_ids, *row.others)}
    assert [reference_tokenizer.decode(list(ids)) for ids in segmentations] == [
        ITEM
    ] * 4
    scores = [row.score, *[alt.score for alt in row.alternatives]]
    assert row.round_trip and scores == sorted(scores, reverse=True)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, make_pipeline_documents(spark, []), folder).collect() == []
