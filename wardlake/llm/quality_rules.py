"""Rule-based quality filtering: remove failing lines, then apply document-level checks.

All rules are row-level Spark SQL expressions, so they need no shuffle or Python worker.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, regexp_count, transform, when

from wardlake.llm.corpus import (
    TEXT,
    unwrap_rows,
    with_columns_evaluated_once,
    wrap_rows,
)

_SYMBOLS = "[#*$%&|<>]"
# Symbols plus exclamation and question marks, which are often repeated for emphasis.
_NOISE = "[#*$%&|<>!?]"
# Sentence terminators in Latin script, then in Chinese, Japanese, Indic and Arabic scripts.
_SENTENCE_END = r"""[.!?…:]["'”’»)\]]*(?!\S)|[。！？।؟]"""
# Separators between menu or breadcrumb entries.
_MENU_SEPARATOR = " [|>»›•·] "

# Menu entries matched against a whole line, and phrases found in legal or technical notices.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "read more",
    "share",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

_BASE_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. A value equal to a threshold passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 40
    max_noise_percent: int = 10
    # Number of noise characters allowed in any line, regardless of its length.
    free_noise_marks: int = 3
    max_menu_entry_chars: int = 30
    # Longer lines that contain a boilerplate phrase are treated as prose about that topic.
    max_notice_chars: int = 200
    menu_entries: tuple[str, ...] = MENU_ENTRIES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return text statistics, a ``kept`` flag and ``clean_text`` for each input row.

    A line can fail the navigation rule (a menu entry, or three or more short delimited entries),
    the boilerplate rule (a short notice) or the punctuation rule (no sentence terminator, or too
    many noise characters). Blank lines are retained. A document is ``base_failed`` if it is too
    short or too repetitive. Otherwise it is kept, provided its failing lines account for at most
    the allowed percentage of its characters.

    Null text is treated as empty and rejected. Ids are passed through, so they may be null or
    duplicated. Runs in O(n log n) time for a text of n words.
    """
    return _apply_quality_rules(documents.selectExpr("doc_id", TEXT), rules).selectExpr(
        "doc_id",
        *(f"bigint({name}) AS {name}" for name in _BASE_COLUMNS),
        "base_failed",
        "kept",
        *(
            f"bigint(size(filter(failures, rule -> rule = '{name}'))) AS n_{name}_lines"
            for name in _LINE_RULES
        ),
        "bigint(length(text) - length(clean_text)) AS lost_chars",
        "clean_text",
    )


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with their failing lines removed."""
    return unwrap_rows(
        _apply_quality_rules(wrap_rows(documents), rules).filter("kept"),
        col("clean_text"),
    )


def _apply_quality_rules(df: DataFrame, rules: QualityRules) -> DataFrame:
    window_size = rules.repeat_window
    df = with_columns_evaluated_once(
        df, lines=r"split(text, '\n')", words=r"regexp_extract_all(text, r'\S+', 0)"
    )
    df = with_columns_evaluated_once(
        df, tags=f"sort_array({_window_tags_sql(window_size)})"
    )
    failures = transform("lines", lambda line: _first_failed_rule(line, rules))
    df = with_columns_evaluated_once(
        df.withColumn("verdicts", failures),
        failures="verdicts",
        n_words="size(words)",
        word_chars="length(array_join(words, ''))",
        n_repeat_words=_repeated_word_count_sql(window_size),
    )
    df = with_columns_evaluated_once(
        df,
        clean_text=r"concat_ws('\n', filter(lines, (line, i) -> failures[i] IS NULL))",
        worded=r"filter(lines, line -> line RLIKE r'\S')",
        base_failed=f"n_words < {rules.min_words}"
        f" OR 100L * n_repeat_words > {rules.max_repeat_percent}L * n_words",
    )
    within_loss_limit = (
        f"100L * length(clean_text) >= {100 - rules.max_lost_percent}L * length(text)"
    )
    return df.selectExpr(
        "*",
        f"regexp_count(text, '{_SYMBOLS}') AS n_symbols",
        "size(worded) - size(array_distinct(worded)) AS n_dup_lines",
        f"NOT base_failed AND {within_loss_limit} AS kept",
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes."""
    length = F.length(line).cast("long")
    entry_count = regexp_count(line, lit(_MENU_SEPARATOR)) + 1
    is_menu = entry_count >= greatest(lit(3), length / rules.max_menu_entry_chars)
    is_entry = line.rlike(
        rf"^[\s»>]*+{_build_phrase_pattern(rules.menu_entries)}[\s.!…»>]*+$"
    )
    is_notice = (length <= rules.max_notice_chars) & line.rlike(
        _build_phrase_pattern(rules.boilerplate_phrases)
    )
    noise_limit = greatest(
        lit(rules.free_noise_marks), length * rules.max_noise_percent / 100
    )
    is_noisy = regexp_count(line, lit(_NOISE)) > noise_limit
    return (
        when(~line.rlike(r"\S"), None)
        .when(is_entry | is_menu, "navigation")
        .when(is_notice, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
    )


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a case-insensitive regex for any of the phrases. An empty tuple matches nothing."""
    return f"(?iu:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _window_tags_sql(window_size: int) -> str:
    """Build SQL that tags each window of ``words`` with its hash (high 32 bits) and start (low)."""
    hashes = "transform(words, word -> xxhash64(word))"
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        shifted = f"slice(hashes, {step + 1}, size(hashes))"
        combined = f"zip_with(hashes, {shifted}, (a, b) -> shiftleft(a, {step}) ^ b)"
        hashes = _let_sql("hashes", hashes, combined)
        covered = covered + step
    full_windows = f"slice({hashes}, 1, greatest(size(words) - {window_size - 1}, 0))"
    return f"transform({full_windows}, (hash, start) -> shiftleft(xxhash64(hash), 32) | start)"


def _repeated_word_count_sql(window_size: int) -> str:
    """Build SQL that counts the ``words`` covered by windows occurring more than once.

    The sorted ``tags`` identify candidate windows that share a hash. Only those are materialized
    as strings and compared. Each repeated window contributes its words up to the start of the next.
    """
    candidates = """filter(tags, (tag, i) ->
        shiftright(tag ^ get(tags, i - 1), 32) = 0 OR shiftright(tag ^ get(tags, i + 1), 32) = 0)"""
    start = f"int(tag & {(1 << 32) - 1})"
    phrase = f"concat_ws(' ', slice(words, {start} + 1, {window_size}))"
    window = f"struct({phrase} AS phrase, {start} AS start)"
    sorted_windows = f"sort_array(transform({candidates}, tag -> {window}))"
    starts = """sort_array(filter(ranked, (one, i) ->
        one.phrase = get(ranked, i - 1).phrase OR one.phrase = get(ranked, i + 1).phrase).start)"""
    counts = f"transform(starts, (start, i) -> least({window_size}, get(starts, i + 1) - start))"
    total_count = f"aggregate({counts}, 0, (total, gain) -> total + gain)"
    return _let_sql("ranked", sorted_windows, _let_sql("starts", starts, total_count))


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
