"""Tests for ordinal regression on synthetic data and its accuracy on held-out documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spokeline.llm import queries
from spokeline.llm.grading import (
    GradeModel,
    fit_grade_model,
    grades_from_flags,
    with_grades,
)
from spokeline.llm.quality_rules import fit_quality_rules, with_quality_verdicts
from spokeline.llm.text import TextBatch
from spokeline.llm.training import SparseRows, fit_cumulative_link, sample_labelled_docs
from spokeline.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    get_test_data_dir,
    read_test_table,
    random_sentence,
    with_colliding_columns,
    reference_split_words,
)

RATINGS_SCHEMA = "doc_id long, grade int"


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = [1.5, -2, 0]
    thresholds = [-2, -1.5, 0.5, 3]
    x = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    features = SparseRows(len(x), *np.indices(x.shape).reshape(2, -1), x.ravel())
    fitted = fit_cumulative_link(features, levels, 3, penalty=0.01)
    np.testing.assert_allclose(np.concatenate(fitted), weights + thresholds, atol=0.1)


def reference_score(text, weights):
    """Compute a text's linear score in plain Python, reusing only the library's hash function."""

    def hashed_feature_indices(tokens, seed):
        batch = TextBatch(pa.array(sorted(tokens), pa.binary()))
        hashes = batch.hashes(batch.offsets[:-1], batch.offsets[1:], seed).tolist()
        return {2**17 + h % (2**22 - 2**17) for h in hashes}

    def char_class(byte):
        classes = {"a": rb"[a-z\x80-\xff]", "A": rb"[A-Z]", "0": rb"[0-9]"}
        return next(
            (ord(c) for c in classes if re.match(classes[c], bytes([byte]))), byte
        )

    matches = re.findall(
        "[0-9a-z\xc0-\u1fff\u2040-\u2fff\u3040-\U0010ffff]+", (text or "").lower()
    )
    terms = {term.encode() for term in matches}
    words = [word.encode() for word in reference_split_words(text)]
    term_indices = hashed_feature_indices(terms, 0) | hashed_feature_indices(
        {term[:5] for term in terms if len(term) > 5}, 1
    )
    ngrams = [tuple(words[i : i + 4]) for i in range(len(words) - 3)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(4)
    }
    shape_counts = Counter(
        512 * char_class(w[0]) + 2 * char_class(w[-1]) + (i in repeated)
        for i, w in enumerate(words)
    )
    shape_score = sum(
        4 * math.sqrt(n / len(words)) * weights[shape]
        for shape, n in shape_counts.items()
    )
    return shape_score + sum(weights[index] for index in term_indices)


def test_grades_match_reference_implementation(spark):
    weights = np.random.default_rng(3).normal(scale=0.03, size=2**22)
    model = GradeModel(weights, np.array([-0.5, 0.25]), np.array([1, 2, 5]))
    texts = read_test_table("documents", "sf0.001")["text"].to_pylist()
    # Python lower-cases a dotted capital I to two code points, and Arrow to one.
    texts += [text and text.replace("İ", "I") for _, text in EDGE_CASE_ROWS]
    graded = with_grades(
        make_documents(spark, enumerate(texts)), model, min_grade=5
    ).collect()
    assert len(graded) == len(texts)
    for row in graded:
        score = reference_score(row.text, weights)
        p_at_least_2, p_at_least_5 = (
            1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds
        )
        expected = (
            (1 - p_at_least_2) + 2 * (p_at_least_2 - p_at_least_5) + 5 * p_at_least_5
        )
        assert (row.expected_grade, row.tail_probability) == pytest.approx(
            (expected, p_at_least_5)
        )
        assert row.kept == (p_at_least_5 >= 0.5)


def test_sample_is_bounded_deterministic_and_excludes_nulls(spark):
    rows = [
        *[(n, f"text {n}") for n in range(100, 200)],
        *[(77, "again")] * 50,
        *EDGE_CASE_ROWS,
    ]
    ratings = [*[(doc_id, 1) for doc_id, _ in rows], (77, 0), (100, None), (999, 1)]
    docs = make_documents(spark, rows)
    labels = with_colliding_columns(create_small_df(spark, ratings, RATINGS_SCHEMA))
    samples = [
        sample_labelled_docs(docs.repartition(n), labels, "grade", 20).collect()
        for n in (1, 5)
    ]
    assert sorted(samples[0]) == sorted(samples[1]) and 15 <= len(samples[0]) <= 20
    grades = dict(
        sample_labelled_docs(docs, labels, "grade", 1000)
        .select("text", "label")
        .collect()
    )
    assert (
        grades["again"] == 0 and None not in grades and max(map(len, grades)) > 100_000
    )


def test_both_classifiers_train_on_long_documents(spark):
    # Synthetic data: low-quality texts have every word upper-cased, with "!!" between words.
    ratings = [(n, n % 2) for n in range(120)]
    texts = [(n, random_sentence(n, 4000)) for n, _ in ratings]
    docs = make_documents(
        spark, [(n, t if n % 2 else t.upper().replace(" ", "!! ")) for n, t in texts]
    )
    labels = create_small_df(spark, ratings[:100], RATINGS_SCHEMA)
    forest = fit_quality_rules(docs, labels.withColumnRenamed("grade", "quality"))
    graded = with_grades(docs, fit_grade_model(docs, labels), min_grade=1)
    for predictions in (graded, with_quality_verdicts(docs, forest)):
        assert dict(predictions.select("doc_id", "kept").collect()) == dict(ratings)


def test_model_separates_five_grades_and_scores_edge_case_rows(spark):
    keyword_by_grade = {1: "awful", 2: "poor", 3: "fair", 4: "good", 6: "superb"}
    ratings = [(1000 + n, list(keyword_by_grade)[n % 5]) for n in range(1500)]
    rows = [
        (doc_id, f"{random_sentence(doc_id, 20)} {keyword_by_grade[grade]}")
        for doc_id, grade in ratings
    ]
    docs = make_documents(spark, rows + EDGE_CASE_ROWS)
    model = fit_grade_model(
        docs, create_small_df(spark, ratings[:1000], RATINGS_SCHEMA)
    )
    assert (np.diff(model.thresholds) > 0).all()

    graded = with_grades(docs, model, min_grade=4).toArrow()
    assert_extra_columns_preserved(graded, "kept")
    result = graded.to_pandas()
    assert len(result) == len(rows) + len(EDGE_CASE_ROWS)
    assert (
        result.expected_grade.between(1, 6).all()
        and result.tail_probability.between(0, 1).all()
    )
    held_out = result[result.doc_id >= 2000].sort_values("doc_id")
    grades = np.array(ratings)[1000:, 1]
    np.testing.assert_allclose(held_out.expected_grade, grades, atol=0.3)
    assert (held_out.kept == (grades >= 4)).all()


@pytest.mark.parametrize(
    ("ratings", "outcome"),
    [([], (None, None, True)), ([(4, 1), (5, 1)], (1, 0, False))],
)
def test_fewer_than_two_distinct_grades_gives_constant_model(spark, ratings, outcome):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    model = fit_grade_model(docs, create_small_df(spark, ratings, RATINGS_SCHEMA))
    graded = with_grades(docs, model, 2).select(
        "expected_grade", "tail_probability", "kept"
    )
    assert set(map(tuple, graded.collect())) == {outcome}
    assert with_grades(make_documents(spark, []), model, 2).collect() == []


def test_filters_low_quality_and_toxic_held_out_documents(spark):
    docs, labels = (
        queries.read_corpus_table(spark, get_test_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    model = fit_grade_model(docs, grades_from_flags(labels.where("doc_id % 4 != 0")))
    held_out = docs.join(labels.where("doc_id % 4 = 0"), "doc_id")
    result = with_grades(held_out, model, queries.TOP_GRADE).select(
        "quality", "toxic", "kept"
    )
    keep_rate = result.toArrow().to_pandas().groupby(["quality", "toxic"]).kept.mean()
    assert (
        keep_rate[1, 0] >= 0.98
        and keep_rate[0].max() <= 0.05
        and keep_rate[1, 1] <= 0.05
    )


def test_texts_much_longer_than_training_data_are_graded_by_noise_ratio(spark):
    # Synthetic data: low-quality texts have their second half upper-cased, with "!!" after each word.
    def make_text(seed, n_words, is_good):
        words = random_sentence(seed, n_words).split()
        n_clean = n_words if is_good else n_words // 2
        return " ".join(
            [*words[:n_clean], *[f"{word.upper()}!!" for word in words[n_clean:]]]
        )

    # The good texts are longer, so every common word gets a small positive weight.
    ratings = [(n, n % 2) for n in range(1000)]
    docs = make_documents(
        spark,
        [(n, make_text(n, 300 if is_good else 30, is_good)) for n, is_good in ratings],
    )
    model = fit_grade_model(docs, create_small_df(spark, ratings, RATINGS_SCHEMA))
    unseen = [(1, make_text(2001, 20_000, True)), (2, make_text(2002, 20_000, False))]
    graded = with_grades(make_documents(spark, unseen), model, min_grade=1)
    assert dict(graded.select("doc_id", "kept").collect()) == {1: True, 2: False}


def test_quality_grades_query_grades_every_document(spark):
    result = queries.quality_grades(spark, get_test_data_dir()).toArrow().to_pandas()
    labelled = result.merge(read_test_table("labels").to_pandas())
    assert len(result) == 1000
    assert (
        labelled.kept == ((labelled.quality == 1) & (labelled.toxic == 0))
    ).mean() >= 0.95
