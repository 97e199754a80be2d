"""Detect personal data (PII) with weak supervision, without labelled examples.

Regexes generate candidate spans. Emails, IP addresses, card numbers and international phone numbers
are the base kinds, which are validated deterministically. All other candidates are voted on by
rule, gazetteer and context labelers. Expectation-maximisation over the votes of the whole corpus
estimates each labeler's reliability per kind, and from that the probability that each candidate is
PII. These soft labels train a logistic regression that also uses a span's shape and surrounding
words, and that makes the final prediction.

Matching, voting and scoring are column expressions, so executors run no Python.
"""

import codecs
import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spokeline.llm.arrays import sizes_to_segment_ids
from spokeline.llm.expressions import (
    let,
    find_regex_matches,
    prefix_scan,
    sum_feature_weights,
)
from spokeline.llm.label_model import LabelModel, fit_label_model
from spokeline.llm.labelers import PII_KINDS, LABELERS, TRIGGERS, PiiKind
from spokeline.llm.training import SparseRows, fit_logistic
from spokeline.runtime import materialize

BASE_KINDS = tuple(kind.name for kind in PII_KINDS if kind.is_base)
TRAINING_SPANS_PER_KIND = 1_000

_WEAKLY_SUPERVISED_KINDS = tuple(kind for kind in PII_KINDS if not kind.is_base)
_CONTEXT_CHARS = 40
_NUM_FEATURES = 1 << 16
# Each kind has one weight per labeler and vote value, plus one for masked votes. The remaining
# features are hashed.
_MASKED_VOTES_INDEX = 3 * len(LABELERS)
_NUM_VOTE_FEATURES = _MASKED_VOTES_INDEX + 1
_HASHED_FEATURE_OFFSET = len(PII_KINDS) * _NUM_VOTE_FEATURES
# Hashed features are numerous and sparse, so they are regularised more strongly than the votes.
_VOTE_PENALTY, _HASHED_PENALTY = 0.02, 1.0


@dataclass(frozen=True)
class SpanModel:
    """A label model per kind, and the `weights` of the classifier trained on their soft labels."""

    label_models: Mapping[str, LabelModel]
    weights: Sequence[float]

    def reliabilities(self) -> dict[str, dict[str, float]]:
        """Return the estimated probability that a vote is correct, by kind and labeler."""
        return {
            kind: dict(zip(LABELERS, model.reliabilities().tolist(), strict=True))
            for kind, model in self.label_models.items()
        }


def fit_span_model(
    docs: DataFrame, spans_per_kind: int = TRAINING_SPANS_PER_KIND
) -> SpanModel:
    """Estimate labeler reliabilities from all candidates in the full texts and train a classifier.

    The estimation collects only the counts per vote pattern to the driver, at most 3^5 per kind.
    The classifier is fitted on about `spans_per_kind` candidates of each kind, and never more on
    average, sampled by hash and stratified by vote pattern. Candidates with the same value and
    context are deduplicated, so copies of a page cannot dominate the fit. Null and empty texts are
    ignored. A kind with no candidates, as with empty input, falls back to the prior labeler
    reliabilities.
    """

    def build_candidate(kind: PiiKind, match: Column) -> Column:
        mention_hash = F.xxhash64(match["before"], match["value"], match["after"])
        return F.struct(
            F.lit(kind.name).alias("kind"),
            kind.votes(match).alias("votes"),
            _hashed_features(kind, match).alias("hashed"),
            mention_hash.alias("mention"),
        )

    doc_candidates = _candidates(
        F.col("text"), _WEAKLY_SUPERVISED_KINDS, build_candidate
    )
    candidates = materialize(docs.select(F.inline(doc_candidates)).distinct())
    pattern_counts = candidates.groupBy("kind", "votes").count().collect()
    label_models = {}
    for kind in _WEAKLY_SUPERVISED_KINDS:
        kind_counts = sorted(
            (row.votes, row["count"]) for row in pattern_counts if row.kind == kind.name
        )
        votes = np.array([votes for votes, _ in kind_counts], np.int64).reshape(
            -1, len(LABELERS)
        )
        label_models[kind.name] = fit_label_model(
            votes, np.array([count for _, count in kind_counts])
        )

    sample = _sample_candidates(candidates, pattern_counts, spans_per_kind)
    return SpanModel(label_models, _train_classifier(sample, label_models).tolist())


def with_personal_data(
    docs: DataFrame, model: SpanModel, min_probability: float = 0.5
) -> DataFrame:
    """Add each text's PII `spans`, sorted by kind in `PII_KINDS` order and then by start.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `probability`. Valid
    matches of the `BASE_KINDS` are always included with probability 1, and may overlap each other.
    Other candidates are included if they score at least `min_probability` and are not nested in
    another span.

    Texts of any length are searched in full; null and empty texts have no spans. Rows are processed
    independently without a shuffle, so ids may be null or duplicated, and empty input gives empty
    output. An existing `spans` column is overwritten.
    """

    def build_candidate(kind: PiiKind, match: Column) -> Column:
        if kind.is_base:
            is_valid = kind.is_valid(match["value"]) if kind.is_valid else F.lit(True)
            features = F.when(is_valid, F.array().cast("array<int>"))
        else:
            features = F.concat(
                _vote_features(kind, match), _hashed_features(kind, match)
            )
        offsets = [match[name].alias(name) for name in ("start", "end")]
        return F.struct(
            F.lit(PII_KINDS.index(kind)).alias("rank"),
            *offsets,
            features.alias("features"),
        )

    def score(candidate: Column) -> Column:
        predicted = 1 / (
            1 + F.exp(-sum_feature_weights(candidate["features"], model.weights))
        )
        probability = F.when(F.size(candidate["features"]) == 0, 1.0).otherwise(
            predicted
        )
        return candidate.withField("probability", probability).dropFields("features")

    def with_kind_name(span: Column) -> Column:
        kind = F.lit([kind.name for kind in PII_KINDS])[span["rank"]].alias("kind")
        return F.struct(
            kind, *[span[name].alias(name) for name in ("start", "end", "probability")]
        )

    scored = F.transform(_candidates(F.col("text"), PII_KINDS, build_candidate), score)
    accepted = F.filter(
        scored, lambda span: span["probability"] >= min(min_probability, 1)
    )
    return docs.withColumn(
        "spans", F.transform(F.sort_array(_drop_nested_spans(accepted)), with_kind_name)
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Null text stays null.

    Overlapping spans are merged into one placeholder, which uses the kind of the first.
    """

    def redact(encoded: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte-order mark, so prepend one to keep the text intact.
            chunk = F.substring(encoded, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            prev_end = F.when(i == 0, 0).otherwise(max_ends[i - 1])
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, redact_segment), ""), suffix
        )

    # Use fixed-width UTF-32: in UTF-8, every slice would count code points from the start.
    redacted = let(
        F.encode(text, "UTF-32"),
        lambda encoded: _sweep_spans(spans, lambda *args: redact(encoded, *args)),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _candidates(
    text: Column,
    kinds: Sequence[PiiKind],
    build_candidate: Callable[[PiiKind, Column], Column],
) -> Column:
    """Return an array with `build_candidate` applied to every regex match of the given `kinds`."""

    def match_kind(kind: PiiKind, triggered: Column) -> Column:
        matches = find_regex_matches(text, kind.pattern, _CONTEXT_CHARS)
        candidates = F.transform(matches, lambda match: build_candidate(kind, match))
        return F.when(triggered[kind.trigger], candidates).otherwise(F.array())

    trigger_names = dict.fromkeys(kind.trigger for kind in kinds)
    triggers = F.struct(*[TRIGGERS[name](text).alias(name) for name in trigger_names])
    return let(
        triggers,
        lambda triggered: F.concat(*[match_kind(kind, triggered) for kind in kinds]),
    )


def _vote_features(kind: PiiKind, match: Column) -> Column:
    offset = PII_KINDS.index(kind) * _NUM_VOTE_FEATURES
    return F.transform(
        kind.votes(match), lambda vote, labeler_index: offset + 3 * labeler_index + vote
    )


def _hashed_features(kind: PiiKind, match: Column) -> Column:
    """Hash the features the labelers do not use: span shape, first word and surrounding words."""
    shape = F.regexp_replace(
        F.regexp_replace(match["value"], r"\p{L}+", "a"), "[0-9]", "9"
    )
    features = [
        shape,
        F.regexp_extract(match["value"], r"\p{L}+", 0),
        F.regexp_extract(match["before"], r"(?U)\b(\w++)\W*+\z", 1),
        F.regexp_extract(match["before"], r"(?U)\b(\w++)\W++\w++\W*+\z", 1),
        F.regexp_extract(match["after"], r"(?U)\w+", 0),
    ]
    hashes = [
        F.hash(F.lit(f"{kind.name} {i}"), F.lower(feature))
        for i, feature in enumerate(features)
    ]
    return F.array(
        *[
            _HASHED_FEATURE_OFFSET
            + F.pmod(h, F.lit(_NUM_FEATURES - _HASHED_FEATURE_OFFSET))
            for h in hashes
        ]
    )


def _sample_candidates(
    candidates: DataFrame, pattern_counts: Sequence[Row], spans_per_kind: int
) -> list[Row]:
    """Sample each kind's candidates evenly across its vote patterns, filtering on the executors."""
    patterns_per_kind = Counter(kind for kind, _, _ in pattern_counts)
    fractions = {
        " ".join([kind, *map(str, votes)]): spans_per_kind / patterns_per_kind[kind] / n
        for kind, votes, n in pattern_counts
    }
    pattern_key = F.concat_ws(" ", "kind", F.col("votes").cast("array<string>"))
    fraction = F.from_json(F.lit(json.dumps(fractions)), "map<string,double>")[
        pattern_key
    ]
    uniform_hash = F.shiftrightunsigned("mention", 1) / 2.0**63
    sampled = candidates.filter(uniform_hash < fraction).orderBy(
        F.xxhash64("mention"), "kind"
    )
    return sorted(
        sampled.limit(spans_per_kind * len(_WEAKLY_SUPERVISED_KINDS)).collect()
    )


def _train_classifier(
    sample: Sequence[tuple], label_models: Mapping[str, LabelModel]
) -> np.ndarray:
    """Fit the classifier to the label models' probabilities, starting from their vote weights.

    The votes alone would fully explain those probabilities. Each candidate is therefore added a
    second time with its votes masked, which forces the other features to learn the same signal.
    """
    prior_weights = np.zeros(_NUM_FEATURES)
    offsets = {
        kind.name: rank * _NUM_VOTE_FEATURES for rank, kind in enumerate(PII_KINDS)
    }
    for kind, model in label_models.items():
        log_likelihood_ratios = np.log(model.answers[:, 1] / model.answers[:, 0])
        prior_log_odds = np.log(model.share / (1 - model.share))
        prior_weights[offsets[kind] :][:_MASKED_VOTES_INDEX] = (
            log_likelihood_ratios + prior_log_odds / len(LABELERS)
        ).ravel()
    if not sample:
        return prior_weights
    examples, soft_labels = [], []
    for kind, votes, hashed, _ in sample:
        vote_features = offsets[kind] + 3 * np.arange(len(votes)) + votes
        examples += [
            [*vote_features, *hashed],
            [offsets[kind] + _MASKED_VOTES_INDEX, *hashed],
        ]
        soft_labels.append(label_models[kind].posterior(np.array([votes]))[0])
    row_ids = sizes_to_segment_ids(np.array([len(example) for example in examples]))
    features = SparseRows(
        len(examples), row_ids, np.concatenate(examples), np.ones(len(row_ids))
    )
    penalties = np.where(
        np.arange(_NUM_FEATURES) < _HASHED_FEATURE_OFFSET,
        _VOTE_PENALTY,
        _HASHED_PENALTY,
    )
    return fit_logistic(features, np.repeat(soft_labels, 2), prior_weights, penalties)


def _sweep_spans(spans: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Call `func` with the sorted spans and the running maximum of their end offsets.

    Spans are sorted by start, then by descending length and probability.
    """

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"], -span["end"], -span["probability"], span.alias("span")
        )

    return let(
        F.sort_array(F.transform(spans, with_sort_key))["span"],
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: func(sorted_spans, max_ends),
        ),
    )


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans that are nested in another span, always keeping those of the base kinds."""

    def should_keep(span: Column, i: Column, max_ends: Column) -> Column:
        return (
            (span["rank"] < len(BASE_KINDS))
            | (i == 0)
            | (span["end"] > F.get(max_ends, i - 1))
        )

    return _sweep_spans(
        spans,
        lambda sorted_spans, max_ends: F.filter(
            sorted_spans, lambda s, i: should_keep(s, i, max_ends)
        ),
    )
