"""Brute-force reference implementations of selected corpus operators."""

import re
from collections import Counter, defaultdict

import numpy as np


def reference_periodic_runs(words, min_words=6, min_exponent=4):
    """Return (start, length, period) for every run, by testing each period at each position."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, int(len(words) / min_exponent) + 1):
        matches = np.concatenate(
            [[False], symbols[period:] == symbols[:-period], [False]]
        )
        starts, stops = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        lengths = stops - starts + period
        for i in np.flatnonzero(lengths >= max(min_words, min_exponent * period)):
            period_by_span.setdefault((int(starts[i]), int(lengths[i])), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: r[::2],
    )


def collapsed(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def is_one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    mismatch_index = next(
        (i for i, (x, y) in enumerate(zip(shorter, longer)) if x != y), len(shorter)
    )
    return shorter[mismatch_index:] == longer[mismatch_index + 1 :]


def reference_spelling_variants(
    occurrences, min_letters=7, min_occurrences=2, min_ratio=10
):
    """Return (word, form, root, n, n_near, form_n) rows, comparing all words of similar length."""
    counts = Counter(word for word in occurrences if len(word or "") >= min_letters)
    counts = {word: n for word, n in counts.items() if n >= min_occurrences}
    by_length = defaultdict(list)
    neighbours = {}
    forms = {}
    for word in counts:
        by_length[len(word)].append(word)
    for word, n in counts.items():
        candidates = [
            other for delta in (-1, 0, 1) for other in by_length[len(word) + delta]
        ]
        neighbours[word] = [
            other for other in candidates if is_one_edit_apart(word, other)
        ]
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        forms[word] = best if best and counts[best] >= min_ratio * n else None

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]


def _digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    doubled = [
        digit * (1 + position % 2)
        for position, digit in enumerate(reversed(_digits(value)))
    ]
    return sum(term // 10 + term % 10 for term in doubled) % 10 == 0


_BASE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(float(part) <= 255 for part in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    """Return (kind, start, end) for each PII match that passes its validation rule."""
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _BASE_PII_RULES.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
