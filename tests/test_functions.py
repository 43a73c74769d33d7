"""Tests for column expressions on hand-picked values. All names are fictional."""

import random
from datetime import date, datetime

import numpy as np
from pyspark.sql.functions import col, expr

from deckwash.functions import dates, missing, numbers, sql_text, text
from deckwash.functions.names import column, deduplicate_names
from deckwash.plans.passengers import passenger_features, extract_title, normalize_title
from tests.helpers import NAN, values


def test_titles_are_extracted_and_normalized(table):
    cases = {
        "A, Mlle. B": ("Mlle", "Miss"),
        "A, Ms. B": ("Ms", "Miss"),
        "A,Mme. B": ("Mme", "Mrs"),
        "A, Mr . B Jr.": ("Mr", "Mr"),
        "St. A,\t\N{NO-BREAK SPACE}Master\N{IDEOGRAPHIC SPACE}\n. B": (
            "Master",
            "Master",
        ),
        "A, mr. B": ("mr", "Rare"),
        "A, Jr, Mr. B": ("Jr, Mr", "Rare"),
        "A, \N{ZERO WIDTH SPACE}Mr. B": ("\N{ZERO WIDTH SPACE}Mr", "Rare"),
        "A, . B": ("", "Rare"),
        "Mr. A, B": (None, "Rare"),
        "," * 50_000: (None, "Rare"),
        "": (None, "Rare"),
        None: (None, "Rare"),
    }
    raw_title = extract_title(col("name"))
    actual = (
        table("name string", cases)
        .select(raw_title, normalize_title(raw_title))
        .collect()
    )
    assert actual == list(cases.values())


def test_recode_replaces_exact_matches_only(table):
    labels = table("x string", ["Ms", "Mss", "", None])
    assert values(labels, text.recode(col("x"), {"Ms": "Miss"})) == [
        "Miss",
        "Mss",
        "",
        None,
    ]
    assert values(labels, text.recode(col("x"), {})) == ["Ms", "Mss", "", None]


def test_synonym_of_rare_label_is_collapsed(table):
    collapsed = text.collapse_rare(col("x"), ["a"], "other", {"b": "a", "c": "d"})
    assert (
        values(table("x string", ["a", "b", "c", None]), collapsed)
        == ["a", "a"] + ["other"] * 2
    )


def test_empty_cabin_is_known_but_has_unknown_deck(table):
    bold_b = "\N{MATHEMATICAL BOLD CAPITAL B}"
    cabins = table("cabin string", ["C1 D2", " c1", bold_b + "7", "", None])
    features = passenger_features()
    assert values(cabins, features["deck"]) == ["C", " ", bold_b, "Unknown", "Unknown"]
    assert values(cabins, features["cabin_known"]) == [1, 1, 1, 1, 0]


def test_family_size_is_null_on_null_input_or_overflow(table):
    df = table(
        "sibsp bigint, parch bigint",
        [(0, 0), (2, 1), (-1, 1), (None, 0), (2**63 - 1, 0)],
    )
    features = passenger_features()
    assert values(df, features["family_size"]) == [1, 4, 1, None, None]
    assert values(df, features["is_alone"]) == [1, 0, 1, 0, 0]


def test_per_member_share_is_null_for_empty_group(table):
    df = table(
        "total double, size bigint", [(9.0, 2), (9.0, 0), (None, 2), (9.0, None)]
    )
    assert (
        values(df, numbers.per_member_share(col("total"), col("size")))
        == [4.5] + [None] * 3
    )


def test_non_finite_numbers_become_null(table):
    df = table("x double", [-1.5, NAN, float("inf"), float("-inf"), None])
    assert values(df, missing.finite_or_null(col("x"))) == [-1.5] + [None] * 4


def test_percent_rounds_half_to_even(table):
    df = table(
        "part bigint, whole bigint", [(1, 32), (3, 32), (1, 4000), (2, 3), (0, 0)]
    )
    percent = numbers.percent(col("part"), col("whole"))
    assert values(df, percent) == [3.12, 9.38, 0.02, 66.67, None]


def test_doubles_format_as_shortest_plain_decimal(table):
    rng = random.Random(1)
    doubles = [31.0, 0.0, -0.0, 1e7, 2e23, 1e-5, 0.1 + 0.2, -123.456, 5e-324, 1.7e308]
    doubles += [
        float(f"{rng.randint(1, 10**12)}e{rng.randint(-30, 9)}") for _ in range(500)
    ]
    formatted = values(
        table("x double", doubles), numbers.format_plain_decimal(col("x"))
    )
    assert formatted == [np.format_float_positional(x, trim="0") for x in doubles]


def test_infinity_and_null_format_without_error(table):
    df = table("x double", [float("-inf"), None])
    assert values(df, numbers.format_plain_decimal(col("x"))) == ["-Infinity", None]


def test_utc_day_truncates_timestamp_to_utc_date(table):
    timestamps = map(
        datetime.fromisoformat, ["2025-01-31T23:59:59.999999Z", "1969-12-31T12:00Z"]
    )
    days = values(table("t timestamp", timestamps), dates.utc_day(col("t")))
    assert days == [date(2025, 1, 31), date(1969, 12, 31)]


def test_column_escapes_special_characters(table):
    df = table("x bigint", [1]).toDF("a.`b` c")
    assert values(df, column("a.`b` c")) == [1]


def test_deduplicate_names_is_case_insensitive():
    assert deduplicate_names(["a", "A", "a__2", "b"]) == ["a", "A__2", "a__2__2", "b"]


def test_thousands_of_terms_can_be_summed(table):
    assert values(table("x bigint", [2]), expr(sql_text.total(["x"] * 3000))) == [6000]
