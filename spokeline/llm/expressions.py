"""Native Spark column expressions for operators that avoid Python UDFs."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WEIGHT_BYTES = 12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once.

    Spark would otherwise re-evaluate it for every reference inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under `combine`.

    Uses stride doubling, which is O(n log n). Appending to an accumulator would copy it at every
    step.
    """
    num_passes = F.ceil(F.log2(F.greatest(F.size(values), F.lit(2)))).cast("int")
    strides = F.transform(
        F.sequence(F.lit(0), num_passes - 1),
        lambda k: F.call_function("shiftleft", F.lit(1), k),
    )

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return F.aggregate(strides, values, scan_step)


def find_regex_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, in time linear in the text length.

    Each match is a struct of its `value`, its `start` and `end` offsets in code points, and up to
    `context_chars` code points `before` and `after` it, truncated at adjacent matches. The pattern
    must not match the empty string.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(value: Column, i: Column, ends: Column) -> Column:
            return F.struct(
                value.alias("value"),
                (ends[i] - F.length(value)).alias("start"),
                ends[i].alias("end"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            )

        end_deltas = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            let(end_deltas, lambda deltas: prefix_scan(deltas, lambda a, b: a + b)),
            lambda ends: F.transform(
                values, lambda value, i: build_match(value, i, ends)
            ),
        )

    def matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), matches_or_empty)


def sum_feature_weights(features: Column, weights: Sequence[float]) -> Column:
    """Sum the `weights` at the indices in `features`, each rounded to five significant digits."""
    # Encode the weights as a single literal of fixed-width numbers. An array expression would be
    # rebuilt for every feature wherever Spark evaluates it before constant folding.
    weight_table = F.lit(
        "".join(f"{weight:{_WEIGHT_BYTES}.5g}" for weight in weights).encode()
    )

    def add_weight(total: Column, feature: Column) -> Column:
        encoded_weight = F.substring(
            weight_table, feature * _WEIGHT_BYTES + 1, _WEIGHT_BYTES
        )
        return total + encoded_weight.cast("string").cast("double")

    return F.aggregate(features, F.lit(0.0), add_weight)


def normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace runs to single spaces and trim. Null becomes an empty string."""
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
