"""Text quality filters based on repetition counts and distance from typical prose.

Each text is described by two histograms: character classes and common words. Each is compared with
a language reference using the Jensen-Shannon distance, from 0 for identical distributions to 1 for
disjoint ones. All logic is row-level Spark expressions: no Python runs in tasks, there is no shuffle,
and a document's verdict does not depend on other documents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_ledger.functions.columns import alias_columns
from premium_ledger.llm.frames import WORD_PATTERN, let, sanitize_text
from premium_ledger.llm.languages import FUNCTION_WORDS
from premium_ledger.session import pin

SYMBOLS = r"#*$%&|<>"
LOWERCASE_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
WHITE_SPACE = r"\x20\x09-\x0D"
# Uppercase letters, digits and common sentence punctuation.
MINOR_CHARACTER_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:?¿'"()\p{Pd}\p{Pi}\p{Pf}""",
)
# Relative frequencies of lowercase letters, whitespace, the minor classes and all other characters in prose.
PROSE_CHARACTER_DISTRIBUTION = (0.765, 0.16, 0.025, 0.02, 0.029, 0.001)
NUM_COMMON_WORDS = 20
POSITION_BITS = 32


@dataclass(frozen=True)
class LanguageReference:
    """A language's relative frequencies of common words (among all words) and of character classes."""

    word_shares: Mapping[str, float]
    character_shares: Sequence[float] = PROSE_CHARACTER_DISTRIBUTION

    @classmethod
    def from_ranking(cls, words: Sequence[str]) -> "LanguageReference":
        """Estimate frequencies with the Zipf-Mandelbrot law from words listed most frequent first."""
        return cls({word: 0.11 / (rank + 1) for rank, word in enumerate(words, 1)})


def _built_in_references() -> dict[str, LanguageReference]:
    return {
        language: LanguageReference.from_ranking(words[:NUM_COMMON_WORDS])
        for language, words in FUNCTION_WORDS.items()
    }


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances apply to very long texts; see ``_distance_threshold`` for short ones."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.17
    max_word_distance: float = 0.27
    min_characters_to_judge: int = 200
    min_words_to_judge: int = 50
    references: Mapping[str, LanguageReference] = field(
        default_factory=_built_in_references
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", "")).cast("long")


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    ).cast("long")


def _trigram_keys(words: Column) -> Column:
    """Return one key per word trigram, sorted: a 32-bit hash in the high bits, the position in the low bits."""

    def build_key(first_word: Column, position: Column) -> Column:
        trigram_hash = F.xxhash64(first_word, words[position + 1], words[position + 2])
        return F.shiftleft(trigram_hash, POSITION_BITS).bitwiseOR(position)

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), build_key
        )
    )


def _count_repeated_words(words: Column, keys: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Only trigrams whose hash matches that of an adjacent key are compared as strings.
    """

    def pair_if_same_hash(key: Column, next_key: Column) -> Column:
        return F.when(
            F.shiftright(key.bitwiseXOR(next_key), POSITION_BITS) == 0,
            F.array(key, next_key),
        )

    def get_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**POSITION_BITS - 1).cast("int")
        return F.struct(
            *alias_columns(
                text=F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]),
                at=pos,
            )
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_repeated(trigram: Column, index: Column) -> Column:
            return trigram.text.isin(
                F.get(trigrams, index - 1).text, F.get(trigrams, index + 1).text
            )

        positions = F.transform(
            F.filter(trigrams, is_repeated).at,
            lambda pos: F.array(pos, pos + 1, pos + 2),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    candidates = F.flatten(
        F.array_compact(
            F.zip_with(keys, F.slice(keys, 2, F.size(keys)), pair_if_same_hash)
        )
    )
    return let(
        F.sort_array(F.transform(F.array_distinct(candidates), get_trigram)),
        count_covered_words,
    ).cast("long")


def _character_histogram(text: Column, word_chars: Column, marks: Column) -> Column:
    """Count characters per class, in the order of ``PROSE_CHARACTER_DISTRIBUTION``.

    ``marks`` is the text with lowercase letters and whitespace removed.
    """
    return let(
        F.array(
            *(_count_characters(marks, chars) for chars in MINOR_CHARACTER_CLASSES)
        ),
        lambda minor: F.concat(
            F.array(word_chars - F.length(marks), F.length(text) - word_chars),
            minor,
            F.array(F.length(marks) - _total(minor)),
        ),
    )


def _word_histogram(words: Column, vocabulary: Sequence[str]) -> Column:
    """Count the occurrences of each word in a sorted vocabulary.

    Capitalised and uppercase forms also count, as do forms followed by a comma or period. The vocabulary
    is appended to the matches before sorting, so each word's count is its run length minus one.
    """
    case_variants = (
        to_case(word)
        for word in vocabulary
        for to_case in (str.lower, str.capitalize, str.upper)
    )
    forms = [word + suffix for word in case_variants for suffix in ("", ",", ".")]
    matches = F.lower(
        F.concat_ws(
            " ", F.filter(words, lambda word: word.isin(forms)), F.lit(vocabulary)
        )
    )
    sorted_words = F.sort_array(
        F.split(F.replace(F.replace(matches, F.lit(",")), F.lit(".")), " ")
    )

    def find_run_starts(values: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(values))
        return F.filter(
            indices, lambda i: ~F.get(values, i).eqNullSafe(F.get(values, i - 1))
        )

    return let(
        let(sorted_words, find_run_starts),
        lambda starts: F.transform(
            F.slice(starts, 2, len(vocabulary)), lambda end, i: end - starts[i] - 1
        ),
    )


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def jensen_shannon_distance(counts: Column, distribution: Column) -> Column:
    """Return the base-2 distance between a histogram and a distribution, or null for an empty histogram."""

    def divergence(p: Column, q: Column) -> Column:
        kl_terms = (
            F.when(prob > 0, prob * F.log2(2 * prob / (p + q))).otherwise(0.0)
            for prob in (p, q)
        )
        return sum(kl_terms) / 2

    return let(
        counts,
        lambda histogram: let(
            _total(histogram),
            lambda total: F.when(
                total > 0,
                F.sqrt(
                    F.abs(
                        _total(
                            F.zip_with(
                                F.transform(histogram, lambda count: count / total),
                                distribution,
                                divergence,
                            )
                        )
                    )
                ),
            ),
        ),
    )


def _distance_threshold(
    base_distance: float, n_bins: Column | int, n_samples: Column
) -> Column:
    """Widen ``base_distance`` by the divergence expected from sampling noise at this sample size."""
    return F.sqrt(
        base_distance**2
        + (n_bins - 1) / (8 * math.log(2) * F.greatest(n_samples, F.lit(1)))
    )


def _nearest_language(
    counts: Column, references: Mapping[str, LanguageReference], vocabulary: list[str]
):
    reference_array = F.array(
        *(
            F.struct(
                F.lit(language).alias("language"),
                F.lit([vocabulary.index(word) for word in reference.word_shares]).alias(
                    "places"
                ),
                F.lit(
                    [
                        *reference.word_shares.values(),
                        1 - sum(reference.word_shares.values()),
                    ]
                ).alias("words"),
                F.lit(list(reference.character_shares)).alias("characters"),
            )
            for language, reference in references.items()
        )
    )

    def score_reference(reference: Column) -> Column:
        word_counts = F.transform(
            reference["places"], lambda i: counts["common_words"][i].cast("double")
        )
        histogram = let(
            word_counts,
            lambda values: F.array_append(values, counts["n_words"] - _total(values)),
        )
        distance = jensen_shannon_distance(histogram, reference["words"])
        return F.struct(
            F.coalesce(distance, F.lit(1.0)).alias("distance"),
            reference.alias("reference"),
        )

    return F.array_min(F.transform(reference_array, score_reference))


def _with_counts(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``counts``.

    Spark does not collapse projections whose columns are referenced more than once.
    """
    text, words, word_chars, marks = map(
        F.col, ("text", "words", "word_chars", "marks")
    )
    counts = F.struct(
        *alias_columns(
            n_words=F.size(words).cast("long"),
            word_chars=word_chars,
            n_symbols=_count_characters(marks, SYMBOLS),
            n_dup_lines=_count_duplicate_lines(text),
            n_repeat_words=_count_repeated_words(words, F.col("keys")),
            characters=_character_histogram(text, word_chars, marks),
            common_words=_word_histogram(words, vocabulary),
        )
    )
    return (
        docs.select(F.struct("*").alias("row"), sanitize_text().alias("text"))
        .withColumns(
            {
                "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
                "marks": F.regexp_replace(
                    text, f"[a-z{WHITE_SPACE}{LOWERCASE_LETTERS}]+", ""
                ),
            }
        )
        .withColumn("keys", _trigram_keys(words))
        .withColumn("word_chars", F.length(F.concat_ws("", words)).cast("long"))
        .select("row", counts.alias("counts"))
    )


def _quality_verdict(
    counts: Column, nearest: Column, declared_lang: Column, rules: QualityRules
) -> Column:
    n_words = counts["n_words"]
    reference = nearest["reference"]
    too_repetitive = 100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    words_failed = (
        (n_words >= rules.min_words_to_judge)
        & (declared_lang.isNull() | declared_lang.isin(*rules.references))
        & (
            nearest["distance"]
            > _distance_threshold(
                rules.max_word_distance, F.size(reference["words"]), n_words
            )
        )
    )

    def build_verdict(character_distance: Column) -> Column:
        # Characters within a word are correlated, so each word counts as one sample.
        threshold = _distance_threshold(
            rules.max_character_distance, len(PROSE_CHARACTER_DISTRIBUTION), n_words
        )
        has_enough_characters = counts["word_chars"] >= rules.min_characters_to_judge
        characters_failed = has_enough_characters & (character_distance > threshold)
        count_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return F.struct(
            *(counts[name].alias(name) for name in count_fields),
            base_failed.alias("base_failed"),
            (~(base_failed | characters_failed | words_failed)).alias("kept"),
            reference["language"].alias("nearest_language"),
            character_distance.alias("character_distance"),
            nearest["distance"].alias("word_distance"),
        )

    return let(
        jensen_shannon_distance(counts["characters"], reference["characters"]),
        build_verdict,
    )


def _with_quality(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each input row as a ``row`` struct with its ``quality``.

    The ``explode`` generator prevents downstream filters from recomputing the expression.
    """
    vocabulary = sorted(
        {
            word
            for reference in rules.references.values()
            for word in reference.word_shares
        }
    )
    declared_lang = (F.col("row.lang") if "lang" in docs.columns else F.lit(None)).cast(
        "string"
    )
    counts = F.col("counts")
    quality = _quality_verdict(counts, F.col("nearest"), declared_lang, rules)
    return (
        _with_counts(docs, vocabulary)
        .withColumn("nearest", _nearest_language(counts, rules.references, vocabulary))
        .select("row", F.explode(F.array(quality)).alias("quality"))
    )


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the counts, both distances and the ``kept`` flag for each input row.

    ``base_failed`` flags texts that are too short or consist mostly of repeated trigrams. Other texts are
    kept if their histograms are close to the reference that best matches their words. A histogram check
    is skipped when there are too few characters or words, and the word check is also skipped when the
    optional ``lang`` has no reference. Ties between references are broken by language name.

    A null or empty text has counts of 0 and a null character distance, and fails. The cost per text is
    ``O(n log n)`` in its word count. Ids may be null or duplicated, other columns are ignored, and empty
    input gives empty output.
    """
    return _with_quality(docs, rules).select("row.doc_id", "quality.*")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, with all columns unchanged."""
    return _with_quality(docs, rules).filter("quality.kept").select("row.*")


def fit_language_reference(
    trusted_docs: DataFrame, common_words: int = NUM_COMMON_WORDS
) -> LanguageReference:
    """Fit a reference for an additional language from the ``text`` of trusted documents in that language."""
    char_counts_df = _with_counts(trusted_docs, vocabulary=[]).select(
        F.posexplode("counts.characters")
    )
    class_counts = [
        count for _, count in sorted(char_counts_df.groupBy("pos").sum("col").collect())
    ]
    words = trusted_docs.select(
        F.explode(
            F.regexp_extract_all(F.lower(sanitize_text()), F.lit(WORD_PATTERN), 0)
        )
    )
    word_counts_df = pin(
        words.groupBy(
            F.regexp_extract("col", r"^(\p{L}+)[,.]?$", 1).alias("word")
        ).count()
    )
    [n_words] = word_counts_df.agg(F.sum("count")).first()
    top_words = (
        word_counts_df.filter("word != ''")
        .orderBy(F.desc("count"), "word")
        .take(common_words)
    )
    if not top_words:
        raise ValueError("a reference needs documents with words")
    return LanguageReference(
        {word: count / n_words for word, count in top_words},
        [count / sum(class_counts) for count in class_counts],
    )
