"""Tests for near-duplicate grouping of synthetic pages that share one template."""

from itertools import combinations

import pytest

from spokeline.llm import near_duplicates
from tests.llm.support import make_documents, random_words


def reference_page_groups(pages):
    shingles = [
        {tuple(page[i : i + 5]) for i in range(len(page) - 4)} for page in pages
    ]
    labels = list(range(len(pages)))
    for a, b in combinations(range(len(pages)), 2):
        overlap = len(shingles[a] & shingles[b])
        if 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return dict(enumerate(labels))


@pytest.mark.parametrize("short_fills", [[], [20, 21, 23, 25, 26, 27]])
def test_only_candidate_duplicates_are_compared_on_full_shingle_sets(
    spark, monkeypatch, short_fills
):
    template = random_words(1, 140)
    fill_sizes = [32] * 150 + short_fills
    pages = [
        template + [f"p{n}w{i}" for i in range(size)]
        for n, size in enumerate(fill_sizes)
    ]
    compared_counts = []
    original_confirm = near_duplicates._confirm_on_full_sets

    def confirm_spy(tiles_df, *args):
        compared_counts.append(tiles_df.select("node").distinct().count())
        return original_confirm(tiles_df, *args)

    # Stub out the first pass so that every edge has to pass the candidate filter.
    empty_edges_df = spark.range(0).selectExpr("id AS a", "id AS b")
    monkeypatch.setattr(near_duplicates, "_hub_links", lambda *_: empty_edges_df)
    monkeypatch.setattr(near_duplicates, "_confirm_on_full_sets", confirm_spy)
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 6000)
    docs_df = make_documents(spark, enumerate(map(" ".join, pages)))
    grouped_df = near_duplicates.with_duplicate_groups(docs_df).select(
        "doc_id", "component_id"
    )

    expected = reference_page_groups(pages)
    assert dict(grouped_df.collect()) == expected
    assert len(set(expected.values())) == (153 if short_fills else 150)
    assert compared_counts[-1] < 30
