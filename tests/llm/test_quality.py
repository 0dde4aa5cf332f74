"""Test line filters on handwritten cases and word counts against a pure-Python reference."""

import random
import re
from collections import Counter

from roadgauge.llm.quality import (
    MENU_ENTRIES,
    BOILERPLATE_PHRASES,
    QualityRules,
    clean_documents,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    documents,
    generate_prose,
    with_conflicting_columns,
)

BODY = generate_prose("body", 120)
# Synthetic web page boilerplate, mapped to the rule that each line fails.
BOILERPLATE_LINES = {
    "Home | News | Sport | Contact us": "navigation",
    "  Back to top.": "navigation",
    "© 2024 Example. All rights reserved.": "boilerplate",
    "© 2024 Пример. Все права защищены.": "boilerplate",
    "Siehe https://a.example und https://b.example.": "navigation",
    "12.04.2024 10:35, 1,024 / 2,048.": "punctuation",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP$$$ REALLY!!": "punctuation",
}


def counted(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def plain_rule(line: str) -> str | None:
    num_words = len(line.split())
    normalized = " ".join(re.findall(r"[^\W_]+", line.lower()))
    num_link_markers = sum(map(line.count, [*"|•·›»>", "http://", "https://"]))
    boilerplate_patterns = [
        rf"(?<![^\W_]){phrase}(?![^\W_])" for phrase in BOILERPLATE_PHRASES
    ]
    if num_link_markers >= max(num_words / 4, 2) or (
        normalized in MENU_ENTRIES and normalized in line.lower()
    ):
        return "navigation"
    if num_words <= 30 and re.search(
        "|".join(["©", *boilerplate_patterns]), line.lower()
    ):
        return "boilerplate"
    has_sentence_end = "。" in line or any(
        word.rstrip("»")[-1:] in [*".!?"] for word in line.split()
    )
    has_excess_punctuation = len(re.findall(r"[!?$>]{2,}", line)) >= max(
        num_words / 5, 2
    )
    has_enough_letters = 4 * sum(map(str.isalpha, line)) >= len(line)
    return (
        None
        if has_sentence_end and has_enough_letters and not has_excess_punctuation
        else "punctuation"
    )


def test_line_rules_match_reference(spark):
    rng = random.Random(0)
    parts = [
        "Home",
        "next",
        "Read more",
        "Terms of use",
        "©",
        "https://a.b",
        "»",
        "!!",
        "$$",
    ]
    parts += [".", "。", "2024", "word", "слово", "é", "漢字"]
    lines = {
        "".join(
            part + rng.choice(["", " ", " "]) for part in rng.choices(parts, k=size)
        )
        for size in [1, 2, 3, 5, 9, 45] * 300
    }
    failed = dict(
        clean_documents(documents(spark, ["\n".join(lines)])).first().failed_lines
    )
    assert {line: failed.get(line) for line in lines} == {
        line: plain_rule(line) for line in lines
    }
    assert len(set(map(plain_rule, lines))) == 4


def test_keeps_non_latin_prose_and_supports_custom_phrases(spark):
    prose_lines = [
        "Нажмите кнопку Next, чтобы продолжить установку программы.",
        "请点击Home按钮。",
    ]
    docs = documents(spark, ["\n".join([*prose_lines, "ГЛАВНАЯ."])])
    assert clean_documents(docs).first().failed_lines == []
    russian_rules = QualityRules(menu_entries=("главная",), notice_phrases=())
    assert clean_documents(docs, russian_rules).first().failed_lines == [
        ("ГЛАВНАЯ.", "navigation")
    ]


def test_counts_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x A b c a b\nc",
        "one\n \none\n \none \n<b>#1</b> & 5%",
        generate_prose("long", 40_000),
    ]
    result = clean_documents(documents(spark, texts)).orderBy("doc_id")
    counts = result.select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert list(map(tuple, counts.collect())) == list(map(counted, texts))


def test_removes_failing_and_duplicate_lines_and_keeps_body(spark):
    text = "\n".join([*BOILERPLATE_LINES, BODY, "", BODY.split("\n")[0]])
    row = clean_documents(documents(spark, [text])).first()
    assert row.clean_text == BODY
    assert dict(row.failed_lines) == BOILERPLATE_LINES
    assert row.kept


def test_rejects_documents_that_fail_base_checks_or_lose_too_much_text(spark):
    menu = " | ".join(generate_prose("menu", 200).split())
    repetitive = " ".join([generate_prose("again", 10).replace("\n", " ")] * 9)
    texts = [
        BODY,
        f"{menu}\n{BODY}",
        generate_prose("short", 49),
        generate_prose("enough", 50),
        repetitive,
        None,
    ]
    rows = clean_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.base_failed for row in rows] == [False, False, True, False, True, True]
    assert [row.kept for row in rows] == [True, False, False, True, False, False]
    assert (rows[0].lost_share, rows[-1].lost_share, rows[-1].clean_text) == (0, 0, "")


def test_handles_null_ids_duplicates_and_extra_columns(spark):
    docs = documents(spark, [BODY] * 3, [None, 1, 1])
    result = clean_documents(with_conflicting_columns(docs, "kept", "n_words"))
    assert [row.kept for row in result.collect()] == [True] * 3
    assert_extra_columns_preserved(result)


def test_filter_plan_has_no_python_udf_or_shuffle_and_one_array_sort(spark):
    docs = spark.range(3).selectExpr("id as doc_id", "repeat('word ', id) as text")
    plan = (
        clean_documents(docs)
        .filter("kept")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("sort_array") == 1


def test_empty_input_returns_no_rows(spark):
    assert clean_documents(documents(spark, [])).collect() == []
