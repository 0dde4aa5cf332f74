"""Line-level quality filtering: remove failing lines and reject documents that lose too much text.

All logic uses built-in expressions over per-row arrays, so there is no shuffle and no Python runs
on the executors.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadgauge.functions.columns import first_match
from roadgauge.llm.frames import let, with_struct_fields

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|$)|[。！？।؟]"""
SYMBOL_RUN_PATTERN = r"[!?#*$%&<>=~^]{2,}"
MENU_SEPARATOR_PATTERN = r"[|•·›»>]"
URL_PATTERN = r"https?://"
COPYRIGHT_SIGN = "©"
NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
# Unlike the regex escapes \W and \b, this recognizes letters in every Unicode script.
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{N}]"

# Navigation link labels, matched against the whole line.
MENU_ENTRIES = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "about us",
    "contact us",
    "next",
    "previous",
    "read more",
    "back to top",
    "skip to content",
)
# Phrases that identify legal and technical boilerplate on web pages.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)


@dataclass(frozen=True)
class QualityRules:
    """Phrases and thresholds for the line-level and document-level quality filters."""

    # The phrase lists default to English. All other rules are language-independent.
    menu_entries: tuple[str, ...] = MENU_ENTRIES
    notice_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    # A line with two or more separators or links is a menu if it has at most this many words for each.
    words_per_menu_entry: int = 4
    # A line with two or more symbol runs is noise if it has at most this many words per run.
    words_per_symbol_run: int = 5
    # Longer lines that contain a boilerplate phrase are treated as prose about that topic.
    max_notice_words: int = 30
    min_letter_share: float = 0.25
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50

    def menu_entry(self) -> str:
        """Return a regex matching a line whose only words form a single menu entry."""
        return f"(?i)^{WORD_SEPARATOR_PATTERN}*{_build_phrase_pattern(self.menu_entries)}{WORD_SEPARATOR_PATTERN}*$"

    def notice(self) -> str:
        """Return a regex matching a copyright sign, or a boilerplate phrase on word boundaries."""
        phrase_pattern = _build_phrase_pattern(self.notice_phrases)
        return f"(?i){COPYRIGHT_SIGN}|(?:^|{WORD_SEPARATOR_PATTERN}){phrase_pattern}(?:{WORD_SEPARATOR_PATTERN}|$)"


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Remove lines that fail a quality rule, then flag whether to keep each document.

    A line fails as ``navigation`` (a menu or a list of links), ``boilerplate`` (a short notice) or
    ``punctuation`` (no sentence terminator, too many symbols, or too few letters). Duplicate lines
    are also removed. Adds these columns:

    - ``clean_text``: the text without failed, duplicate or blank lines;
    - ``failed_lines``: each distinct failed line with its ``rule``;
    - ``lost_share``: the fraction of characters in non-blank lines that was removed;
    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (words in a
      trigram that occurs more than once), all computed on the original text;
    - ``base_failed``: true if there are too few words or too many repeated words;
    - ``kept``: true unless ``base_failed`` is set or ``lost_share`` exceeds the limit.

    A null or empty text has zero counts and zero ``lost_share``, and is not kept. Rows are evaluated
    independently, so ids and duplicate rows have no effect. Each task holds a whole text and all its
    words in memory.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    docs = with_struct_fields(docs, let(words, lambda words: _word_stats(text, words)))
    docs = with_struct_fields(
        docs, let(lines, lambda lines: _clean_lines(lines, rules))
    )

    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    is_kept = ~base_failed & (F.col("lost_share") <= rules.max_lost_share)
    return docs.withColumns({"base_failed": base_failed, "kept": is_kept})


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the name of the first rule the line fails, or null if it passes them all."""

    def apply_rules(word_count: Column) -> Column:
        def is_dense(pattern: str, words_per_match: int) -> Column:
            return F.regexp_count(line, F.lit(pattern)) >= F.greatest(
                word_count / words_per_match, F.lit(2)
            )

        is_menu = is_dense(
            f"{MENU_SEPARATOR_PATTERN}|{URL_PATTERN}", rules.words_per_menu_entry
        )
        is_noise = ~line.rlike(SENTENCE_END_PATTERN) | is_dense(
            SYMBOL_RUN_PATTERN, rules.words_per_symbol_run
        )
        letter_count = F.length(F.regexp_replace(line, NON_LETTER_PATTERN, ""))
        return first_match(
            [
                (is_menu | line.rlike(rules.menu_entry()), "navigation"),
                (
                    (word_count <= rules.max_notice_words) & line.rlike(rules.notice()),
                    "boilerplate",
                ),
                (
                    is_noise | (letter_count < rules.min_letter_share * F.length(line)),
                    "punctuation",
                ),
            ]
        )

    return let(F.regexp_count(line, F.lit(WORD_PATTERN)), apply_rules)


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    """Build a regex matching any of the phrases.

    Non-ASCII letters are listed in both cases because Java's ``(?i)`` flag only folds ASCII.
    """

    def escape_char(character: str) -> str:
        if character.isascii():
            return re.escape(character)
        return f"(?:{character.lower()}|{character.upper()})"

    return f"(?:{'|'.join(''.join(map(escape_char, phrase)) for phrase in phrases) or 'a^'})"


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column) -> Column:
        return F.struct(
            line.alias("line"), first_failed_rule(line, rules).alias("rule")
        )

    def summarize(results: Column) -> Column:
        passed_lines = F.filter(results, lambda result: result["rule"].isNull())["line"]
        retained_ratio = F.try_divide(_total_length(passed_lines), _total_length(lines))
        return F.struct(
            F.array_join(passed_lines, "\n").alias("clean_text"),
            F.filter(results, lambda result: result["rule"].isNotNull()).alias(
                "failed_lines"
            ),
            F.coalesce(1 - retained_ratio, F.lit(0.0)).alias("lost_share"),
            (F.size(lines) - F.size(results)).cast("long").alias("n_dup_lines"),
        )

    return let(F.transform(F.array_distinct(lines), evaluate_line), summarize)


def _word_stats(text: Column, words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        _total_length(words).alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOL_PATTERN)).cast("long").alias("n_symbols"),
        _count_repeated_trigram_words(words).cast("long").alias("n_repeat_words"),
    )


def _total_length(strings: Column) -> Column:
    return F.length(F.array_join(strings, "")).cast("long")


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting makes duplicate trigrams adjacent."""

    def build_trigram(position: Column) -> Column:
        trigram = F.concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return F.struct(trigram.alias("run"), position.alias("at"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_trigram = F.get(trigrams, index - 1)["run"]
            next_trigram = F.get(trigrams, index + 1)["run"]
            return (entry["run"] == prev_trigram) | (entry["run"] == next_trigram)

        positions = F.transform(
            F.filter(trigrams, is_duplicate)["at"],
            lambda start: F.array(start, start + 1, start + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    trigrams = F.sort_array(
        F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
    )
    return F.when(F.size(words) > 3, let(trigrams, count_covered_words)).otherwise(0)
