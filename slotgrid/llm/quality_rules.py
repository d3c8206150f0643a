"""Heuristic quality rules: a table of thresholds, compiled into one projection without UDFs.

Each rule bounds a count metric or the ratio of two. The default rules follow the document filters
of Rae et al., "Scaling language models", 2021.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotgrid.llm.expressions import let
from slotgrid.llm.words import WORD_PATTERN, text_or_empty, split_words
from slotgrid.operators.joins import any_of

COUNT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters out of # * $ % & | < >",
    "n_stop_words": "words that are stop words, in either case",
    "n_repeat_words": "words in a run of three that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_bullet_lines": "lines that begin with a bullet",
    "n_ellipsis_lines": "lines that end in an ellipsis",
}

# Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from have in is it of on that the this to was with "
    "als auf das dem den der des die ein eine für im ist mit nicht sich und von zu "
    "au avec dans de du en est et la le les par pas pour que qui sur un une "
    "al con del el es las lo los no para por se su una y".split()
)

_SYMBOL = r"[#*$%&|<>]"
_BULLET = r"^\s*+[-*•‣◦]\s"
_ELLIPSES = ("...", "…")
_NGRAM_SIZE = 3


@dataclass(frozen=True)
class Rule:
    """Requires ``least <= count / per <= most``; ``count`` and ``per`` are ``COUNT_METRICS`` keys.

    Without ``per``, the bounds apply to the count itself. A zero denominator always passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def __post_init__(self) -> None:
        if unknown := {self.count, self.per or self.count} - set(COUNT_METRICS):
            raise ValueError(
                f"rule {self.name!r} names unknown counts: {sorted(unknown)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether the ``counts`` struct violates this rule. The result is never null."""
        value = F.try_divide(
            counts[self.count], counts[self.per] if self.per else F.lit(1)
        )
        below_min = [] if self.least is None else [value < self.least]
        above_max = [] if self.most is None else [value > self.most]
        return F.coalesce(any_of(below_min + above_max), F.lit(False))


TOO_SHORT = Rule("too_short", "n_words", least=50)
REPETITIVE = Rule("repetitive", "n_repeat_words", per="n_words", most=0.5)

DEFAULT_RULES = (
    TOO_SHORT,
    REPETITIVE,
    Rule("word_length", "word_chars", per="n_words", least=3, most=10),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.06),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def rules_from_table(thresholds: DataFrame) -> list[Rule]:
    """Load rules from a config table with one row per rule and one column per ``Rule`` field."""
    rows = (
        thresholds.select("name", "count", "per", "least", "most")
        .orderBy("name")
        .collect()
    )
    return [Rule(*row) for row in rows]


def compile_rules(
    text: Column | str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Compile rules into a struct of all ``COUNT_METRICS``, ``failed_rules`` names and ``kept``."""

    def evaluate_rules(counts: Column) -> Column:
        failed_rules = F.array(
            *[F.when(rule.is_broken(counts), rule.name) for rule in rules]
        )
        return F.struct(
            *[counts[name].alias(name) for name in COUNT_METRICS],
            F.array_compact(failed_rules.cast("array<string>")).alias("failed_rules"),
            (~any_of(rule.is_broken(counts) for rule in rules)).alias("kept"),
        )

    text = text_or_empty(text)
    lines_expr = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counts = let(
        split_words(text),
        lambda words: let(
            lines_expr, lambda lines: _compute_counts(text, words, lines, stop_words)
        ),
    )
    return let(counts, evaluate_rules)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, all ``COUNT_METRICS``, ``failed_rules`` and ``kept`` per row.

    Metrics cover the full text, regardless of length, and need no shuffle. Null text is treated as
    empty, so all its counts are 0. Bounds are inclusive. Null ids and duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    result = compile_rules("text", rules, stop_words).alias("verdict")
    return docs.select("doc_id", result).select("doc_id", "verdict.*")


def _compute_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    def ends_with_ellipsis(line: Column) -> Column:
        return any_of(
            F.rtrim(line, F.lit(" \t\r")).endswith(suffix) for suffix in _ELLIPSES
        )

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
        "n_stop_words": F.size(
            F.filter(words, lambda w: F.lower(w).isin(sorted(stop_words)))
        ),
        "n_repeat_words": _count_repeated_ngram_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
        "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorts by hash to find candidate duplicates cheaply, then sorts those by text to verify them.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_NGRAM_SIZE)]

    def decode_entry(entry: Column) -> Column:
        start = entry.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("run"), start.alias("start")
        )

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE),
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(start),
    )
    candidates = _filter_duplicate_entries(
        hashed, lambda entry: F.shiftright(entry, 32)
    )
    duplicates = _filter_duplicate_entries(
        F.transform(candidates, decode_entry), lambda entry: entry["run"]
    )
    positions = F.transform(
        duplicates,
        lambda ngram: F.sequence(ngram["start"], ngram["start"] + _NGRAM_SIZE - 1),
    )
    return F.when(
        F.size(words) > _NGRAM_SIZE, F.size(F.array_distinct(F.flatten(positions)))
    ).otherwise(0)


def _filter_duplicate_entries(entries: Column, key) -> Column:
    """Return the entries whose ``key`` occurs more than once. Entries must sort by that key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(F.get(sorted_entries, i - 1)))
            | (key(entry) == key(F.get(sorted_entries, i + 1))),
        )

    return let(F.sort_array(entries), keep_adjacent_duplicates)
