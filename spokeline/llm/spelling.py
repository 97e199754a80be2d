"""Spelling normalization: map rare words to far more frequent words at edit distance 1."""

import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.near_words import (
    MAX_CELL_LETTERS,
    SAMPLE_LETTERS,
    find_similar_word_pairs,
)
from spokeline.operators.joins import lookup_join
from spokeline.runtime import materialize

# Shorter words are within edit distance 1 of too many unrelated words.
MIN_LETTERS = 7
MIN_OCCURRENCES = 2
# A word only counts as a variant of a word that is at least this many times as frequent.
MIN_FREQUENCY_RATIO = 10

_LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
_TO_LOWERCASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPERCASE = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def extract_words(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """Return a (`doc_id`, `word`) row per maximal run of at least `min_letters` Latin-1 letters.

    Only A-Z are lowercased. Texts are never truncated, null and empty texts produce no rows, and
    duplicate rows are not deduplicated. Other columns are dropped.
    """
    tokens = F.regexp_extract_all(
        "text", F.lit(f"(?<!{_LETTER_PATTERN}){_LETTER_PATTERN}{{{min_letters},}}+"), 0
    )
    token = F.col("run")
    lowercased = F.translate(token, string.ascii_uppercase, string.ascii_lowercase)
    # `translate` is slow, so skip it for words that are already lowercase, as most are.
    word = F.when(F.lower(token) == token, token).otherwise(lowercased)
    return docs.select("doc_id", F.explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame,
    *,
    min_letters: int = MIN_LETTERS,
    min_occurrences: int = MIN_OCCURRENCES,
    min_ratio: float = MIN_FREQUENCY_RATIO,
    cell_letters: int = MAX_CELL_LETTERS,
    sample_letters: int = SAMPLE_LETTERS,
) -> DataFrame:
    """Return each distinct `word` that is long and frequent enough, with its canonical spelling.

    - `n` is its count in `occurrences`, and `n_near` its number of neighbors at edit distance 1.
    - `form` is the most frequent neighbor, with ties broken by code point order, provided that its
      count `form_n` is at least `min_ratio` times `n`. Otherwise both are null.
    - `root` is the end of the chain of `form` links, shared by all variants of a word.

    Null and empty words are dropped, duplicate rows are all counted, there is no maximum word
    length, other columns are ignored, and empty input gives empty output. Counts are partially
    aggregated before the shuffle, so frequent words do not cause skew. `cell_letters` and
    `sample_letters` are passed to `find_similar_word_pairs`.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variant, or forms could run in circles"
        )
    long_words = occurrences.filter(F.length("word") >= max(min_letters, 1))
    word_counts = long_words.groupBy("word").agg(F.count("*").alias("n"))
    words = materialize(word_counts.filter(F.col("n") >= min_occurrences))

    top_neighbor = F.min(F.struct((-F.col("near_n")).alias("rank"), "near", "near_n"))
    pairs = find_similar_word_pairs(words, cell_letters, sample_letters)
    neighbor_stats = pairs.groupBy("word").agg(
        F.count("*").alias("n_near"), top_neighbor.alias("best")
    )
    best_form = F.when(F.col("best.near_n") >= F.col("n") * min_ratio, F.col("best"))
    word_forms = materialize(
        words.join(neighbor_stats.hint("merge"), "word", "left").select(
            "word",
            best_form["near"].alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            best_form["near_n"].alias("form_n"),
        )
    )
    roots = _resolve_roots(
        word_forms.filter(F.isnotnull("form")).select(
            "word", F.col("form").alias("root")
        )
    )
    root = F.coalesce("root", "word").alias("root")
    return lookup_join(word_forms, roots, ["word"]).select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def respell(
    docs: DataFrame, groups: DataFrame, min_letters: int = MIN_LETTERS
) -> DataFrame:
    """Replace each variant in `text` with its root, using the output of `group_spelling_variants`.

    An initial capital (A-Z) or all-caps spelling is preserved. The rest of the text is unchanged,
    and `is_respelled` is added or overwritten. Texts are never truncated, and null and empty texts
    pass through. Ids are not used, so they may be null or duplicated. Empty input gives empty
    output. Each text is joined only with the replacements for its own variants.
    """
    digest = F.sha2("text", 256).alias("digest")
    words = extract_words(docs.select(digest.alias("doc_id"), "text"), min_letters)
    variants = groups.filter(F.col("word") != F.col("root")).select("word", "root")
    matches = lookup_join(words.toDF("digest", "word"), variants, ["word"], how="inner")
    fixes = matches.groupBy("digest").agg(
        F.collect_set(F.array("word", "root")).alias("fixes")
    )
    rows = docs.select(F.struct("*").alias("row"), digest)
    rows = lookup_join(rows, materialize(fixes), ["digest"])

    @F.arrow_udf("string")
    def apply_fixes(texts: pa.Array, fixes: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), fixes.to_pylist(), strict=True)
        return pa.array(
            [
                text_fixes and _replace_variants(text, dict(text_fixes))
                for text, text_fixes in pairs
            ],
            pa.string(),
        )

    has_fixes = F.isnotnull("fixes")
    text = F.coalesce(
        apply_fixes(F.when(has_fixes, F.col("row.text")), "fixes"), "row.text"
    )
    row = F.col("row").withField("text", text).withField("is_respelled", has_fixes)
    return rows.select(row.alias("row")).select("row.*")


def _replace_variants(text: str, roots: dict[str, str]) -> str:
    def replace_match(match: re.Match) -> str:
        root = roots.get(match[0].translate(_TO_LOWERCASE))
        if root is None:
            return match[0]
        n_upper = (
            len(root)
            if match[0].isupper()
            else int(match[0][0] in string.ascii_uppercase)
        )
        return root[:n_upper].translate(_TO_UPPERCASE) + root[n_upper:]

    return re.sub(f"{_LETTER_PATTERN}{{{min(map(len, roots))},}}", replace_match, text)


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Resolve each word's `root` to the end of its chain by pointer jumping."""
    while True:
        joined = lookup_join(links, links.toDF("root", "further"), ["root"])
        has_moved = F.isnotnull("further").alias("moved")
        updated = materialize(
            joined.select(
                "word", F.coalesce("further", "root").alias("root"), has_moved
            )
        )
        links = updated.drop("moved")
        if updated.filter("moved").isEmpty():
            return links
