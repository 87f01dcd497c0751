"""Tests for policy number suggestions against a brute-force edit distance reference."""

import random
import string

import pytest

from premium_ledger.operators.suggestions import (
    MAX_BROADCAST_VARIANTS,
    MAX_SHORT_VARIANT_LENGTH,
    suggest_policy_numbers,
)

NORMALIZATION_TABLE = str.maketrans(
    string.ascii_lowercase + "-", string.ascii_uppercase + "/"
)


def _edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("max_broadcast_cuts", [MAX_BROADCAST_VARIANTS, 0])
def test_no_candidate_is_missed_or_counted_twice(spark, max_broadcast_cuts):
    rng = random.Random(11)

    def generate_numbers(count: int) -> list[str]:
        return [
            "".join(rng.choices("aA0000-/éÉو😀", k=rng.randint(1, 6)))
            for _ in range(count)
        ]

    known_numbers, input_numbers = [*generate_numbers(400), "7" * 300], [
        *generate_numbers(300),
        "",
        "7" * 301,
        "8" * 20_000,
    ]
    expected = {}
    for number in set(input_numbers) - set(known_numbers):
        candidates = (
            other for other in set(known_numbers) if abs(len(other) - len(number)) <= 1
        )
        distances = {
            other: _edit_distance(
                number.translate(NORMALIZATION_TABLE),
                other.translate(NORMALIZATION_TABLE),
            )
            for other in candidates
        }
        min_distance = min(distances.values(), default=2)
        nearest = [
            other for other, distance in distances.items() if distance == min_distance
        ]
        expected[number] = (
            (min_distance, len(nearest), min(nearest))
            if min_distance <= 1
            else (None, 0, None)
        )

    long_number = "".join(rng.choices("0123456789", k=20_000))
    known_numbers += [long_number, f"X{long_number[1:]}"]
    long_number_cases = {
        long_number[1:]: (1, 2, long_number),
        f"{long_number}X": (1, 1, long_number),
        f"{long_number[:-2]}XX": (None, 0, None),
    }
    input_numbers = [*input_numbers, *long_number_cases]
    expected = expected | long_number_cases

    suggestions_df = suggest_policy_numbers(
        spark.createDataFrame(zip(input_numbers), "policy_number string"),
        spark.createDataFrame(zip([*known_numbers, None]), "policy_number string"),
        max_broadcast_cuts,
    )
    assert {row[0]: tuple(row[1:]) for row in suggestions_df.collect()} == expected


def _collect_suggestions(
    spark, input_numbers: list, known_numbers: list, *broadcast_limit: int
) -> dict:
    dfs = (
        spark.createDataFrame(zip(numbers), "policy_number string")
        for numbers in (input_numbers, known_numbers)
    )
    rows = suggest_policy_numbers(*dfs, *broadcast_limit).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: tuple(row[1:]) for row in rows}


@pytest.mark.parametrize("max_broadcast_cuts", [MAX_BROADCAST_VARIANTS, 0])
def test_finds_edits_across_variant_length_threshold_with_nulls_and_duplicates(
    spark, max_broadcast_cuts
):
    known_numbers, expected = [""], {"Z": (1, 1, "")}
    for length, letters in zip(
        range(MAX_SHORT_VARIANT_LENGTH - 1, MAX_SHORT_VARIANT_LENGTH + 4),
        ["Aé", "Bو", "C😀", "Dü", "Eñ"],
    ):
        for letter in letters:
            number = "/" + letter * (length - 1)
            known_numbers.append(number)
            single_edits = (
                number[1:],
                number[:-1],
                number + letter,
                f"9{number}",
                f"{number[:-1]}9",
            )
            expected |= dict.fromkeys(single_edits, (1, 1, number))
            expected |= {
                f"-{number[1:]}": (0, 1, number),
                f"{letter}/{number[2:]}": (None, 0, None),
            }
    assert (
        _collect_suggestions(
            spark,
            [*expected, None, ""] * 2,
            [*known_numbers, None] * 2,
            max_broadcast_cuts,
        )
        == expected
    )


def test_no_suggestions_when_input_or_known_numbers_are_empty(spark):
    assert _collect_suggestions(spark, [], ["P1"]) == {}
    assert _collect_suggestions(spark, ["P1"], []) == {"P1": (None, 0, None)}
