"""Test block-max WAND against exhaustive scoring, and leak detection on synthetic documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from spokeline.llm import queries
from spokeline.llm.arrays import mix64, sizes_to_segment_ids
from spokeline.llm.decontamination import to_completion_items, with_leaks
from spokeline.llm.retrieval import Bm25Index
from spokeline.runtime import create_small_df
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents,
    get_test_data_dir,
    read_test_table,
    random_words,
    random_sentence,
    to_sorted_tuples,
    with_colliding_columns,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def reference_bm25(query, entry, entries):
    mean_length = np.mean([len(other) for other in entries])
    score = 0
    for term, term_freq in Counter(entry).items():
        if term in query:
            doc_freq = sum(term in other for other in entries)
            idf = math.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
            score += (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
    return score


@pytest.mark.parametrize(
    ("block_size", "min_score"), [(1, 0.31), (4, 0.11), (4, 0.61), (64, 0.31)]
)
def test_search_returns_exactly_the_entries_above_the_threshold(block_size, min_score):
    rng = np.random.default_rng(block_size)
    entries = [(rng.zipf(1.2, rng.integers(1, 20)) % 150).tolist() for _ in range(50)]
    search_queries = [
        (rng.zipf(1.1, rng.integers(90)) % 200).tolist() for _ in range(40)
    ] + entries[:5]
    index = Bm25Index(
        mix64(np.concatenate(entries)), np.array(list(map(len, entries))), block_size
    )
    term_ids = index.term_ids(mix64(np.concatenate(search_queries)))
    query_ids = sizes_to_segment_ids(list(map(len, search_queries)))
    hits = zip(
        *index.search(query_ids[term_ids >= 0], term_ids[term_ids >= 0], min_score)
    )

    self_scores = [reference_bm25(entry, entry, entries) for entry in entries]
    expected = [
        (q, e, pytest.approx(score, abs=1e-4))
        for q, query in enumerate(search_queries)
        for e, entry in enumerate(entries)
        if (score := reference_bm25(query, entry, entries) / self_scores[e])
        >= min_score
    ]
    assert sorted(hits) == expected and len(expected) > 5


@pytest.mark.parametrize("index_bytes", [1 << 20, 1200])
def test_detects_injected_items_regardless_of_position_and_formatting(
    spark, index_bytes
):
    question = random_sentence(11, 30)
    answer = random_sentence(12, 12)
    long_question = random_sentence(13, 300)
    items = [
        *[(1, question, answer)] * 2,
        (2, long_question, "42"),
        (None, random_sentence(14, 7), None),
        (4, "too short", None),
        (5, None, None),
        (6, "Who wrote Hamlet?", "Shakespeare"),
    ]
    words_with_typo = question.split()
    words_with_typo[15] = "typo"
    texts = {
        100: f"{random_sentence(20, 50)} {question}? Answer: {answer}.",
        101: ",\n".join(question.upper().split()),
        102: f"{' '.join(words_with_typo)} {random_sentence(21, 200)}",
        103: f"{random_sentence(22, 9000)} {long_question} 42 and {answer}",
        104: random_sentence(14, 7),
        105: " ".join(sorted(f"{question} {answer}".split())),
        106: f"{' '.join(random_words(11, 9))} too very short {random_sentence(23, 40)}",
        107: f"{random_sentence(26, 60)} Who wrote Hamlet? Shakespeare. Too short!",
        108: "Shakespeare knew who wrote Hamlet.",
        **{
            200 + n: f"{random_sentence(24, n)} {question} {random_sentence(25, 99)}"
            for n in range(30, 135, 7)
        },
    }
    docs = make_documents(spark, [*texts.items(), *EDGE_CASE_ROWS])
    items_df = with_colliding_columns(create_small_df(spark, items, ITEMS_SCHEMA))
    result = with_leaks(docs, items_df, index_bytes=index_bytes).toArrow()

    leaks_by_doc = {
        doc_id: [
            (x["item_id"], x["question_overlap"], x["answer_overlap"]) for x in leaks
        ]
        for doc_id, leaks, contaminated in to_sorted_tuples(
            result, "doc_id", "leaks", "contaminated"
        )
        if contaminated
    }
    assert leaks_by_doc == {
        100: [(1, 1, 1)],
        101: [(1, 1, 0)],
        102: [(1, 29 / 30, 0)],
        103: [(1, 0, 1), (2, 1, 1)],
        104: [(None, 1, None)],
        107: [(4, 1, None), (6, 1, 1)],
        **{doc_id: [(1, 1, 0)] for doc_id in texts if doc_id >= 200},
    }
    assert len(result) == len(texts) + len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(result, "leaks")


def test_partial_quotes_match_brute_force_ngram_overlap(spark):
    rng = random.Random(3)
    items = [
        (
            n,
            random_words(300 + n, rng.randint(30, 200)),
            random_words(400 + n, rng.randint(30, 90)),
        )
        for n in range(12)
    ]
    texts = []
    for n in range(300):
        _, question, answer = rng.choice(items)
        size = rng.choice([8, 19, 20, 21, 36])
        random_start = rng.randint(0, len(question + answer) - size)
        start = rng.choice(
            [random_start, len(question) - size // 2, len(question + answer) - size]
        )
        quote = (question + answer)[start : start + size]
        texts.append(
            random_words(500 + n, rng.randrange(150))
            + quote
            + random_words(900 + n, n % 3 * 20)
        )

    def to_ngrams(words):
        return {tuple(words[i : i + 20]) for i in range(len(words) - 19)}

    ngrams_by_item = {
        item_id: to_ngrams(question + answer) for item_id, question, answer in items
    }
    expected = {
        n: [
            item_id
            for item_id, item_ngrams in ngrams_by_item.items()
            if item_ngrams & text_ngrams
        ]
        for n, text_ngrams in enumerate(map(to_ngrams, texts))
    }
    items_df = create_small_df(
        spark, [(n, " ".join(q), " ".join(a)) for n, q, a in items], ITEMS_SCHEMA
    )
    result = with_leaks(
        make_documents(spark, enumerate(map(" ".join, texts))), items_df
    )
    assert dict(result.select("doc_id", "leaks.item_id").collect()) == expected
    assert 150 < sum(map(bool, expected.values())) < 250


def test_scores_are_independent_of_index_sharding(spark):
    common_words = random_words(1, 12)
    questions = [
        random_words(30 + n, 10 + 6 * n) + common_words[: 2 * n] for n in range(6)
    ]
    items_df = create_small_df(
        spark, [(n, " ".join(q), None) for n, q in enumerate(questions)], ITEMS_SCHEMA
    )
    questions_with_typos = [
        ["typo" if i % 9 == 8 else w for i, w in enumerate(q)] for q in questions
    ]
    docs = make_documents(spark, enumerate(map(" ".join, questions_with_typos)))
    unsharded, sharded = (
        dict(
            with_leaks(docs, items_df, index_bytes=size)
            .select("doc_id", "leaks")
            .collect()
        )
        for size in (1 << 20, 900)
    )
    assert sharded == unsharded
    assert sum(leak.score < 1 for leaks in unsharded.values() for leak in leaks) >= 4


@pytest.mark.parametrize("items", [[], [(1, None, "")]])
def test_no_documents_are_flagged_without_usable_items(spark, items):
    result = with_leaks(
        make_documents(spark, EDGE_CASE_ROWS),
        create_small_df(spark, items, ITEMS_SCHEMA),
    )
    assert [row.contaminated for row in result.collect()] == [False] * len(
        EDGE_CASE_ROWS
    )


def test_empty_input_returns_no_rows(spark):
    items_df = create_small_df(spark, [(1, random_sentence(1, 20), None)], ITEMS_SCHEMA)
    assert with_leaks(make_documents(spark, []), items_df).collect() == []


def test_completion_items_use_trailing_words_as_answer(spark):
    texts = ["a b\nc d e f", "", None]
    passages = create_small_df(spark, enumerate(texts), "item_id long, text string")
    assert sorted(map(tuple, to_completion_items(passages).collect())) == [
        (0, "a b c d", "e f"),
        (1, "", ""),
    ]


def test_benchmark_leaks_flags_only_documents_containing_an_item(spark):
    items = [text.lower() for text in read_test_table("benchmark")["text"].to_pylist()]
    expected = [
        (doc_id, sum(item in text.lower() for item in items))
        for doc_id, text in to_sorted_tuples(
            read_test_table("documents"), "doc_id", "text"
        )
    ]
    result = queries.benchmark_leaks(spark, get_test_data_dir()).toArrow()
    assert to_sorted_tuples(result, "doc_id", "n_items") == expected
