import pytest
from pyspark.sql import functions as F

from cadenza.functions import text as X
from helpers import rows_of


def one(spark, expr, value):
    return rows_of(spark.createDataFrame([(value,)], "s string").select(expr(F.col("s"))))[0][0]


@pytest.mark.parametrize("value,lowered", [
    ("ΟΔΟΣ", "οδοσ"),          # no final-sigma rule
    ("İstanbul", "istanbul"),  # one character in, one character out
    ("Мой ДЕНЬ", "мой день"),
    ("ẞ", "ß"),
])
def test_lower_chars_is_character_by_character(spark, value, lowered):
    assert one(spark, X.lower_chars, value) == lowered
    assert X.lower_chars_text(value) == lowered


@pytest.mark.parametrize("term,expected", [
    ("a\\%b", "a\\%b"),   # escaped wildcard stays escaped
    ("a\\xb", "axb"),     # escape before an ordinary character is dropped
    ("a\\\\b", "a\\\\b"),  # escaped backslash
    ("ab\\", "ab\\\\"),    # trailing backslash is literal
    ("50%_", "50%_"),     # wildcards stay wildcards
])
def test_like_literal(term, expected):
    assert X.like_literal(term) == expected


def test_wildcards_and_case_in_search(spark):
    df = spark.createDataFrame([("Мойка",), ("ENEMY",), ("Ты мой",), (" Мой",), ("my_x",), ("myax",), (None,)],
                               "t string")
    prefix = rows_of(df.where(X.ilike_prefix("t", "мой")))
    assert prefix == [("Мойка",)]
    assert sorted(rows_of(df.where(X.ilike_contains("t", "my")))) == [("ENEMY",), ("my_x",), ("myax",)]
    assert sorted(rows_of(df.where(X.ilike_contains("t", "my\\_")))) == [("my_x",)]


def test_white_space_keys(spark):
    # Made-up names with tabs, no-break and ideographic spaces.
    value = "　 Ann\t  Lee "
    assert one(spark, X.collapse_white_space, value) == "Ann Lee"
    assert one(spark, X.strip_white_space, value) == "Ann\t  Lee"
    assert one(spark, X.length_without_trailing_spaces, "ab  ") == 2
    assert one(spark, X.length_without_trailing_spaces, "ab\t") == 3
