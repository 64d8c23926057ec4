"""Quality rules: one table of thresholds, compiled into one projection.

Every measure is a Spark SQL expression over the whole text, so the rules run
inside the scan's own stage: no user function, no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from he in is it of on or that the this to was were with "
    "auf das dem den der des die ein eine für im in ist mit nicht sich und von zu "
    "au aux ce dans des du elle en est et il la le les ne par pas pour que qui sur un une "
    "al como con de del el en es las lo los no para por que se su una y"
).split()


@dataclass(frozen=True)
class Threshold:
    """A measure's lowest and highest allowed value; None leaves a side open."""

    least: float | None = None
    most: float | None = None


# A text is kept if every measure lies within its bounds.
THRESHOLDS: dict[str, Threshold] = {
    "mean_word_length": Threshold(2.0, 20.0),
    "symbols_per_word": Threshold(most=0.1),
    "exclamations_per_word": Threshold(most=0.3),
    "capital_share": Threshold(most=0.5),
    "stop_word_share": Threshold(least=0.01),
    "duplicate_line_share": Threshold(most=0.5),
}


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it many times in `body`."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("window"), i.alias("at")),
    )

    def starts_of_repeated(ordered: Column) -> Column:
        def at_if_repeated(entry: Column, i: Column) -> Column:
            earlier = (i > 0) & (F.get(ordered, i - 1)["window"] == entry["window"])
            later = F.get(ordered, i + 1)["window"] == entry["window"]
            return F.when(earlier | F.coalesce(later, F.lit(False)), entry["at"])

        return F.array_sort(F.array_compact(F.transform(ordered, at_if_repeated)))

    def covered(starts: Column) -> Column:
        new_words = F.transform(
            starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3)))
        )
        return F.aggregate(new_words, F.lit(0), lambda total, new: total + new)

    counted = _bind(F.sort_array(windows), lambda ordered: _bind(starts_of_repeated(ordered), covered))
    return F.when(F.size(words) < 3, 0).otherwise(counted)


def text_measures(text: Column) -> dict[str, Column]:
    """Counts over a whole text; words are runs without ASCII white space."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stop = F.lit(r"(?i)(?<![^\x20\x09-\x0D])(?:" + "|".join(dict.fromkeys(STOP_WORDS)) + r")(?=[\x20\x09-\x0D.,]|$)")
    return {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_dup_lines": _bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))),
        "n_repeat_words": _bind(words, _repeated_window_words),
        "n_lines": F.size(lines),
        "n_exclamations": F.regexp_count(text, F.lit("!")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.regexp_count(text, stop),
    }


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Mapping[str, Threshold] = THRESHOLDS,
    min_words: int = 50,
    max_repeated_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Returns the id, the counts, `base_failed` (too few words, or too many of
    them in repeated three-word windows), the ratios named in `thresholds`
    and `kept`. One row per input row. A NULL, empty or blank text has no
    words: it fails, and its ratios are zero. Other columns are ignored.
    """
    counts = text_measures(F.col(text_col))
    measured = docs.select(
        F.col(id_col), *[count.cast("long").alias(name) for name, count in counts.items()]
    )
    def per_word(name: str) -> Column:
        return F.coalesce(F.try_divide(name, "n_words"), F.lit(0.0))

    ratios = {
        "mean_word_length": per_word("word_chars"),
        "symbols_per_word": per_word("n_symbols"),
        "exclamations_per_word": per_word("n_exclamations"),
        "capital_share": F.coalesce(F.try_divide("n_capitals", "word_chars"), F.lit(0.0)),
        "stop_word_share": per_word("n_stop_words"),
        "duplicate_line_share": F.coalesce(F.try_divide("n_dup_lines", "n_lines"), F.lit(0.0)),
    }
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")
    )
    passes = ~failed
    for name, bounds in thresholds.items():
        if bounds.least is not None:
            passes &= ratios[name] >= bounds.least
        if bounds.most is not None:
            passes &= ratios[name] <= bounds.most
    return measured.select(
        id_col,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        passes.alias("kept"),
        *[ratios[name].alias(name) for name in thresholds],
    )
