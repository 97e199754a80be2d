"""Tests for PII detection. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeline.llm import queries
from spokeline.llm.label_model import ABSTAIN, AGAINST, FOR, fit_label_model
from spokeline.llm.labelers import GIVEN_NAMES, SURNAMES
from spokeline.llm.personal_data import (
    BASE_KINDS,
    fit_span_model,
    redact_spans,
    with_personal_data,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    get_test_data_dir,
    read_test_table,
    random_words,
    random_sentence,
)
from tests.support import get_query_plan


def random_mention(rng):
    """Return a random (kind, prefix, span text, suffix); kind is None for a non-PII hard negative."""

    def random_chars(alphabet, count):
        return "".join(rng.choices(alphabet, k=count))

    def random_digits(count):
        return random_chars("23456789", count)

    first_name, last_name = (
        rng.choice(names.split()).title() for names in (GIVEN_NAMES, SURNAMES)
    )
    unknown_word, other_word = (word.title() for word in random_words(rng.random(), 2))
    account = random_digits(18)
    return rng.choice(
        [
            ("name", "signed by ", f"{first_name} {last_name}", ""),
            ("name", "we met ", f"{first_name} {last_name}", ""),
            ("name", "our patient ", f"{first_name} {unknown_word}", ", born in May,"),
            ("name", "Dr. ", f"{unknown_word} {last_name}", " said"),
            (None, "at the ", f"{first_name} Hospital", ""),
            (None, "the album ", f"{unknown_word} {other_word}", ""),
            (
                "local_phone",
                "call me on ",
                f"(41{random_digits(1)}) {random_digits(3)}-{random_digits(4)}",
                "",
            ),
            (
                "local_phone",
                "tél : ",
                "06 " + " ".join(random_digits(2) for _ in range(4)),
                "",
            ),
            (None, "your order number ", random_digits(10), ""),
            (None, "about ", random_digits(8), " bytes"),
            (
                "national_id",
                "her SSN is ",
                f"{random_chars('2345', 3)}-{random_digits(2)}-{random_digits(4)}",
                "",
            ),
            (
                "iban",
                "pay to ",
                f"DE{98 - int(account + '131400') % 97:02d}{account}",
                "",
            ),
            (None, "tracking code ", f"ZX{random_digits(14)}", ""),
            ("secret", 'api_key = "', random_chars("0123456789abcdef", 40), '"'),
            (None, "fixed in commit ", random_chars("0123456789abcdef", 40), ""),
            (
                "address",
                "she lives at ",
                f"{random_digits(2)} {unknown_word} Street",
                "",
            ),
            (None, "chapter ", f"{random_digits(1)} {unknown_word}", ""),
            (
                "spelled_email",
                "write to ",
                f"{other_word.lower()} [at] example [dot] org",
                "",
            ),
        ]
    )


def make_labelled_corpus(seed, size):
    rng, rows, spans = random.Random(seed), [], set()
    for doc_id in range(size):
        kind, prefix, value, suffix = random_mention(rng)
        leading_text = f"{random_sentence(rng.random(), 6)}, {prefix}"
        rows.append(
            (
                doc_id,
                f"{leading_text}{value}{suffix} {random_sentence(rng.random(), 6)}.",
            )
        )
        if kind:
            spans.add((doc_id, kind, len(leading_text), len(leading_text) + len(value)))
    return rows, spans


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(make_documents(spark, make_labelled_corpus(1, 2000)[0]))


def spans_to_tuples(spans):
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_label_model_recovers_reliabilities_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_labels = rng.random(20_000) < 0.3
    accuracy = np.array([0.97, 0.9, 0.65, 0.6, 0.55])
    noisy_labels = true_labels[:, None] == (
        rng.random((len(true_labels), 5)) < accuracy
    )
    votes = np.where(
        rng.random(noisy_labels.shape) < 0.3,
        ABSTAIN,
        np.where(noisy_labels, FOR, AGAINST),
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(label_model.reliabilities(), accuracy, atol=0.05)
    majority_correct = (
        (votes == FOR).sum(axis=1) > (votes == AGAINST).sum(axis=1)
    ) == true_labels
    assert (
        (label_model.posterior(votes) > 0.5) == true_labels
    ).mean() > majority_correct.mean() + 0.04


def test_detects_spans_in_unseen_documents_and_ignores_hard_negatives(spark, model):
    rows, expected = make_labelled_corpus(2, 600)
    predictions = (
        with_personal_data(make_documents(spark, rows), model)
        .select("doc_id", "spans")
        .collect()
    )
    actual = {
        (doc_id, *span)
        for doc_id, spans in predictions
        for span in spans_to_tuples(spans)
    }
    assert len(actual & expected) >= 0.97 * max(len(actual), len(expected)), (
        actual ^ expected
    )
    assert model.reliabilities()["secret"]["left_context"] > 0.9
    assert model.reliabilities()["secret"]["format"] < 0.7


def test_classifier_learns_context_words_not_covered_by_labelers(spark, model):
    rows = [(1, "and we met Zuri Okafor there"), (2, "and the album Zuri Okafor there")]
    predictions = with_personal_data(
        make_documents(spark, rows), model, min_probability=0
    ).orderBy("doc_id")
    person_probability, album_probability = (
        row.spans[0].probability for row in predictions.collect()
    )
    assert person_probability > 1.5 * album_probability


def test_base_spans_match_reference_patterns(spark, model):
    rng = random.Random(3)
    fragments = [
        *"@@..--+ ()_🚲\n",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "4111 1111 1111 1111",
        "1.2.3",
    ]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000000255.1.1." + "0" * 400,
        "+4111111111111111",
    ]
    texts += [
        "1 " * 40_000,
        "a@b" + ".c" * 40_000,
        "+1" + " " * 40_000,
        "é a@b.co " * 5_000,
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts)]
    docs = make_documents(spark, rows).withColumn("spans", F.lit(0)).repartition(8)
    result = with_personal_data(docs, model).toArrow()
    assert result.num_rows == len(rows)
    assert_extra_columns_preserved(result)
    for text, spans in zip(result["text"].to_pylist(), result["spans"].to_pylist()):
        base_spans = [span for span in spans_to_tuples(spans) if span[0] in BASE_KINDS]
        assert base_spans == brute_force.reference_pii_spans(text)


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark, model):
    expected = {
        "🚲 a@example.org\ufeff, call +1 (415) 555-2671.": "🚲 [EMAIL]\ufeff, call [PHONE].",
        "root@10.0.0.1 and Dr. Maria Schmidt": "[EMAIL] and Dr. [NAME]",
        "x" * 1_000_000
        + " @ "
        + "1" * 1_000_000: "x" * 1_000_000
        + " @ "
        + "1" * 1_000_000,
        "": "",
        None: None,
    }
    result = with_personal_data(make_documents(spark, list(enumerate(expected))), model)
    assert (
        dict(
            result.select("text", redact_spans(F.col("text"), F.col("spans"))).collect()
        )
        == expected
    )


def test_model_is_invariant_to_duplicates_and_partitioning(spark):
    rows = make_labelled_corpus(4, 200)[0]
    baseline_model = fit_span_model(make_documents(spark, rows), spans_per_kind=10)
    duplicated_docs = make_documents(
        spark, rows + rows[:1] * 500 + [(None, None)]
    ).repartition(5)
    assert (
        fit_span_model(duplicated_docs, spans_per_kind=10).weights
        == baseline_model.weights
    )


def test_model_fit_on_empty_input_falls_back_to_labeler_agreement(spark):
    untrained_model = fit_span_model(make_documents(spark, []))
    assert with_personal_data(make_documents(spark, []), untrained_model).count() == 0
    docs = make_documents(spark, [(1, "Dear John Smith, see Blue Velvet")])
    assert spans_to_tuples(with_personal_data(docs, untrained_model).first().spans) == [
        ("name", 5, 15)
    ]


def test_personal_data_query_matches_brute_force_without_python_udfs_or_shuffles(spark):
    result = queries.personal_data(spark, get_test_data_dir())
    assert not any(
        operator in get_query_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )
    texts = dict(
        zip(
            *read_test_table("documents")
            .select(["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        base_spans = brute_force.reference_pii_spans(texts[doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in base_spans)
        assert counts == [
            sum(span[0] == kind for span in base_spans) for kind in BASE_KINDS
        ]
        assert digest == hashlib.sha256(serialized.encode()).hexdigest()
        assert spans.startswith(serialized)
        assert spans.count("secret") >= texts[doc_id].count('token = "')
        assert not spans or any(char.isdigit() for char in texts[doc_id])
