"""Quality rules whose thresholds adapt to each language and source.

Fixed cut-offs for word length, symbols or repetition suit one language and
one kind of page.  Here every group of documents sets its own: mergeable
quantile sketches give the quartiles of each figure, and a document is dropped
when a figure lies far outside its group's quartiles.  Everything runs in
Spark's own expressions, and a group holding most of the corpus costs each
task only one sketch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A figure is an outlier this many quartile distances outside the quartiles.  Shares have a
#: nearer fence: most groups repeat next to nothing, and their limits must stay below the base rule's.
FENCE = {"word_length": 6.0, "symbols_per_word": 6.0, "repeat_share": 3.0, "duplicate_line_share": 3.0}
#: Least quartile distance of each figure, so that uniform groups keep near-uniform rows.
LEAST_SPREAD = {"word_length": 0.15, "symbols_per_word": 0.02, "repeat_share": 0.15, "duplicate_line_share": 0.15}

_SPACES = " \t\n\x0b\f\r"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _without_spaces(text: Column) -> Column:
    for space in _SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def _repeated_window_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in ``words``.

    Most texts repeat no window, which comparing the number of distinct hashes
    shows.  Only the others have their windows sorted to find the repeated ones.
    """

    def hashes(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0)))
        return F.transform(starts, lambda first, k: F.xxhash64(first, F.get(w, k + 1), F.get(w, k + 2)))

    def repeated_places(windows: Column) -> Column:
        repeated = F.filter(
            windows,
            lambda w, k: (w["hash"] == F.get(windows, k - 1)["hash"]) | (w["hash"] == F.get(windows, k + 1)["hash"]),
        )
        return F.sort_array(F.transform(repeated, lambda w: w["place"]))

    def covered(places: Column) -> Column:
        gains = F.transform(places, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - at, F.lit(3))))
        return F.aggregate(gains, F.lit(0), lambda total, n: total + n)

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, k: F.struct(x.alias("hash"), k.alias("place"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            _bind(_bind(placed, repeated_places), covered)
        )

    return _bind(words, lambda w: _bind(hashes(w), count)).cast("long")


def text_statistics(text: Column) -> Column:
    """A struct of the base figures of one text; a null text counts as empty.

    ``n_words`` and ``word_chars`` (words are runs of anything but ASCII white
    space), ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` (lines with
    a word), ``n_dup_lines`` (those that equal an earlier line) and
    ``n_repeat_words`` (words in three-word windows found at least twice in the
    text).
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    spaced = text
    for space in _SPACES[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    words = F.filter(F.split(spaced, " "), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    counted = _bind(
        words,
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_window_words(w).alias("n_repeat_words")),
    )
    compared = _bind(
        lines,
        lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
        ),
    )
    return F.struct(
        counted["n_words"].alias("n_words"),
        F.char_length(_without_spaces(text)).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        compared["n_lines"].alias("n_lines"),
        compared["n_dup_lines"].alias("n_dup_lines"),
        counted["n_repeat_words"].alias("n_repeat_words"),
    )


def _figures(stats: Column) -> dict[str, Column]:
    words = stats["n_words"]
    return {
        "word_length": stats["word_chars"] / words,
        "symbols_per_word": stats["n_symbols"] / words,
        "repeat_share": stats["n_repeat_words"] / words,
        "duplicate_line_share": stats["n_dup_lines"] / stats["n_lines"],
    }


def quality_rules(
    docs: DataFrame,
    text_col: str = "text",
    group_cols: tuple[str, ...] = ("lang", "source"),
    fence: dict[str, float] = FENCE,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with a struct ``quality``: the base figures, ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 50 words, or with more than
    half of its words in repeated three-word windows.  The others are kept
    unless a figure lies more than its ``fence`` of quartile distances above
    the group's upper quartile, or, for word length, below the lower one.

    Null and empty texts have no words and fail.  Null groups are groups of
    their own.  Repeated rows are judged alike, and every input row is
    returned once.  An input column named ``quality`` is replaced.  The figures
    are computed once and stored with the rows; ``keep_text=False`` leaves the
    text out of both the stored rows and the result.
    """
    dropped = {"quality"} if keep_text else {"quality", text_col}
    few = F.col("stats.n_words") < MIN_WORDS
    repetitive = 100 * F.col("stats.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("stats.n_words")
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in dropped)).alias("row"),
        F.to_json(F.array(*(F.col(f"`{c}`").cast("string") for c in group_cols))).alias("group"),
        text_statistics(F.col(text_col)).alias("stats"),
    ).withColumn("base_failed", few | repetitive)
    rows = stored(rows, "text-figures")

    figures = _figures(F.col("stats"))
    sketches = rows.where("not base_failed").groupBy("group").agg(
        *(F.kll_sketch_agg_double(value).alias(name) for name, value in figures.items())
    )
    limits = []
    for name in figures:
        low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
        spread = F.greatest(high - low, F.lit(LEAST_SPREAD[name]))
        limits += [(low - fence[name] * spread).alias(f"{name}_low"), (high + fence[name] * spread).alias(f"{name}_high")]
    limits = sketches.select(F.col("group").alias("limit_group"), *limits)

    usual = F.col("word_length_low") <= figures["word_length"]
    for name, value in figures.items():
        usual = usual & (value <= F.col(f"{name}_high"))
    kept = F.when(F.col("base_failed"), False).otherwise(usual)
    shown = (F.col(f"stats.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
    return rows.join(limits, F.col("group") == F.col("limit_group"), "left").select(
        "row.*", F.struct(*shown, "base_failed", kept.alias("kept")).alias("quality")
    )
