import re
from collections import Counter

import numpy as np
import pytest

from premium_ledger.llm import queries
from premium_ledger.llm.quality import (
    PROSE_CHARACTER_DISTRIBUTION,
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_language_reference,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_equals_sql,
    documents,
    sorted_rows,
    generate_prose,
    uses_python_udf,
    with_clashing_columns,
)

NATURAL_TEXTS = {
    "en": """Our town library opened in 1911, when a retired miller left his house and about 400 books to the
        parish. For many years it had only one room, which smelled of coal and wet coats. Today visitors can
        borrow maps, tools and even seeds, but most of them still come because they want a quiet place where
        nobody will ask them to buy anything.""",
    "de": """Die Bücherei unserer Stadt wurde 1911 eröffnet, als ein alter Müller der Gemeinde sein Haus und
        etwa 400 Bücher hinterließ. Viele Jahre lang hatte sie nur einen Raum, in dem es nach Kohle und nassen
        Mänteln roch. Heute kann man dort auch Karten, Werkzeug und Saatgut leihen, doch die meisten Besucher
        suchen noch immer einen ruhigen Ort.""",
}


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def reference_distance(counts, distribution) -> float:
    p = np.array(counts) / sum(counts)
    q = np.array(distribution)
    entropy = [
        -sum(prob * np.log2(prob) for prob in probs if prob)
        for probs in ((p + q) / 2, p, q)
    ]
    return (entropy[0] - (entropy[1] + entropy[2]) / 2) ** 0.5


def verdicts(spark, rows, rules=QualityRules()) -> list:
    return assess_quality(documents(spark, rows), rules).orderBy("doc_id").collect()


def test_counts_match_reference_on_edge_case_and_random_rows(spark):
    rng = np.random.default_rng(0)
    fragments = ["a", "b", "a b", "#", "😀", " ", " ", " ", "\n", "\r\n", " ", "\x0b"]
    rows = EDGE_CASE_ROWS + [
        (100 + n, "".join(rng.choice(fragments, n))) for n in range(300)
    ]
    results = assess_quality(with_clashing_columns(documents(spark, rows))).collect()
    assert sorted_rows(row[:7] for row in results) == sorted_rows(
        (row[0], *reference_counts(row[1])) for row in rows
    )
    assert all(row.kept is False for row in results if row.base_failed)


def test_base_rule_thresholds_at_boundary_values(spark):
    half_repeated = (
        generate_prose(15)
        + " "
        + " ".join(f"w{i}" for i in range(30))
        + " "
        + generate_prose(15)
    )
    texts = [
        generate_prose(49),
        generate_prose(50),
        half_repeated,
        half_repeated.replace(" w0 ", " "),
    ]
    assert [row.base_failed for row in verdicts(spark, list(enumerate(texts)))] == [
        True,
        False,
        False,
        True,
    ]


def test_jensen_shannon_distances_match_reference(spark):
    text = NATURAL_TEXTS["en"] + " #1!"
    [row] = verdicts(spark, [(1, text)])
    char_class_counts = [
        len(re.findall(pattern, text))
        for pattern in ("[a-z]", r"\s", "[A-Z]", r"\d", "[.,]", "[#!]")
    ]
    assert row.character_distance == pytest.approx(
        reference_distance(char_class_counts, PROSE_CHARACTER_DISTRIBUTION)
    )

    tokens = [word.rstrip(",.") for word in text.lower().split()]
    word_frequencies = QualityRules().references["en"].word_shares
    counts = [tokens.count(word) for word in word_frequencies]
    distribution = [*word_frequencies.values(), 1 - sum(word_frequencies.values())]
    expected = reference_distance([*counts, len(tokens) - sum(counts)], distribution)
    assert row.word_distance == pytest.approx(expected)


def test_keeps_natural_prose_with_wrong_language_label(spark):
    rows = [
        (doc_id, " ".join(text.split()), "web", "fr")
        for doc_id, text in enumerate(NATURAL_TEXTS.values())
    ]
    assert [(row.kept, row.nearest_language) for row in verdicts(spark, rows)] == [
        (True, "en"),
        (True, "de"),
    ]


def test_rejects_low_quality_text_that_passes_base_rules(spark):
    words = generate_prose(300).split()
    # Synthetic prose, intentionally corrupted for this test.
    corrupted_texts = [
        "### ".join(words),
        " ".join(words).upper(),
        "| ".join(words),
        " ".join(word for word in words if len(word) > 4),
        " ".join(map(str, range(1000, 1300))),
    ]
    results = verdicts(spark, list(enumerate(corrupted_texts)))
    assert [(row.base_failed, row.kept) for row in results] == [(False, False)] * 5


def test_skips_word_distribution_check_for_short_texts_and_unsupported_languages(spark):
    keywords = [word for word in generate_prose(300).split() if len(word) > 4]
    rows = [
        (1, " ".join(keywords), "web", "fi"),
        (2, " ".join(keywords), "web", None),
        (3, "A1 B2 C3"),
    ]
    assert [row.kept for row in verdicts(spark, rows, QualityRules(min_words=1))] == [
        True,
        False,
        True,
    ]


def test_fits_reference_for_new_language(spark):
    def transliterate(text: str) -> str:
        return text.translate(str.maketrans("aeiot", "αειοτ"))

    reference = fit_language_reference(
        documents(spark, [(1, transliterate(generate_prose(5000))), (2, None)]),
        common_words=10,
    )
    assert next(iter(reference.word_shares)) == transliterate("the")
    keywords = " ".join(
        word for word in generate_prose(300, 1).split() if len(word) > 4
    )
    rows = [
        (doc_id, transliterate(text), "web", "xx")
        for doc_id, text in enumerate([generate_prose(300, 1), keywords])
    ]
    results = verdicts(spark, rows, QualityRules(references={"xx": reference}))
    assert [row.kept for row in results] == [True, False]


def test_filter_preserves_all_input_columns(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    assert sorted_rows(drop_low_quality(docs)) == sorted_rows(
        docs.filter("size(split(text, ' ')) >= 50")
    )
    assert not drop_low_quality(documents(spark, [])).collect()


def test_query_matches_sql_and_quality_labels(spark, medium_dir):
    result_df = queries.quality_verdicts(spark, medium_dir)
    assert not uses_python_udf(result_df)
    assert_equals_sql(result_df, medium_dir, "repetition_counts")
    labelled_df = result_df.filter("not base_failed").join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert {(row.quality, row.kept) for row in labelled_df.collect()} == {
        (0, False),
        (1, True),
    }
