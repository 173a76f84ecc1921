"""Test column expressions against hand-computed values."""

from datetime import date
from math import inf, log, nan

import pytest
from hypothesis import given, settings
from pyspark.ml.feature import Tokenizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from foresift.functions import bits, numbers, strings, times, tokens, vectors
from tests.support import assert_rows_equal

# word:stem pairs that exercise every rule of the Porter (1980) stemming algorithm.
EXPECTED_STEMS = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre
    plastered:plaster bled:bled motoring:motor sing:sing conflated:conflat troubled:troubl
    sized:size hopping:hop tanned:tan falling:fall hissing:hiss fizzed:fizz failing:fail
    filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
    valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic
    differentli:differ vileli:vile analogousli:analog vietnamization:vietnam predication:predic
    operator:oper feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous
    formaliti:formal sensitiviti:sensit sensibiliti:sensibl triplicate:triplic formative:form
    formalize:formal electriciti:electr electrical:electr hopeful:hope goodness:good
    revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop
    adjustable:adjust defensible:defens irritant:irrit replacement:replac adjustment:adjust
    dependent:depend adoption:adopt homologou:homolog communism:commun activate:activ
    angulariti:angular homologous:homolog effective:effect bowdlerize:bowdler probate:probat
    rate:rate cease:ceas controll:control roll:roll generalizations:gener oscillators:oscil
    opinion:opinion syzygy:syzygi toying:toi Eating:Eate cafés:café s: :
"""
WORD_PARTS = (
    "a e i y b l s t w é at iz ed ing ion al li ful ness ent ic ous iti".split()
)


@pytest.fixture
def check(spark):
    """Provide a function that checks a column expression against (input, expected) pairs."""

    def assert_expression(expression, data_type, cases):
        input_rows = [(index, value) for index, (value, _) in enumerate(cases)]
        df = spark.createDataFrame(input_rows, f"place int, given {data_type}")
        expected_rows = [(index, expected) for index, (_, expected) in enumerate(cases)]
        assert_rows_equal(df.select("place", expression(F.col("given"))), expected_rows)

    return assert_expression


def test_char_word_and_field_counts(check):
    check(strings.char_count, "string", [("🎈é", 2), ("", 0), (None, None)])
    check(
        strings.word_count, "string", [("ação", 1), ("don't", 2), ("", 0), (None, None)]
    )
    check(
        lambda text: strings.field_count(text, "."), "string", [("a..b.", 4), ("", 1)]
    )


def test_clean_text_replaces_double_spaces_in_one_pass(check):
    check(strings.clean_text, "string", [("a    b", "a  b"), ('"é"_b, c', "é b c")])


def test_extract_word_returns_null_without_letters(check):
    check(
        strings.extract_word, "string", [("3d", "d"), ("123", None), ("it's5x", "it's")]
    )


def test_normalize_text_drops_characters_without_ascii_equivalent(check):
    cases = [
        ("Straße, AÇÃO<br />ﬁm", "strae acaobr fim"),
        ("™", "TM"),
        ("", ""),
        (None, None),
    ]
    check(strings.normalize_text, "string", cases)


def test_parse_boolean_is_case_insensitive(check):
    check(
        strings.parse_boolean, "string", [("TRUE", True), ("false", False), ("1", None)]
    )


def test_words_keep_internal_apostrophes_and_periods(check):
    long_token = "a." * 50_000 + "a"
    cases = [
        ("Don't re-do 3.14.", ["don't", "re", "do", "3.14"]),
        (None, []),
        (long_token, [long_token]),
    ]
    check(tokens.words, "string", cases)


def test_whitespace_tokens_match_mllib_tokenizer(spark):
    text_df = spark.createDataFrame(
        [(" A  b\tC, d \n",), ("  ",), ("x",)], "text string"
    )
    tokenized_df = Tokenizer(inputCol="text", outputCol="theirs").transform(text_df)
    for actual, expected in tokenized_df.select(
        tokens.whitespace_tokens(F.col("text")), "theirs"
    ).collect():
        assert actual == expected


def test_ctime_pads_day_with_space(check):
    cases = [
        (0, "Thu Jan  1 00:00:00 1970"),
        (-1, "Wed Dec 31 23:59:59 1969"),
        (2**62, None),
    ]
    check(times.epoch_to_ctime, "bigint", cases)


def test_parse_date_returns_null_for_malformed_or_invalid_dates(check):
    invalid_dates = [
        "2015-02-29",
        "2016-2-9",
        "2016-02-09 ",
        "2016-02-09\n",
        "0000-01-01",
        "",
    ]
    cases = [
        ("2016-02-29", date(2016, 2, 29)),
        *((text, None) for text in invalid_dates),
    ]
    check(times.parse_date, "string", cases)


def test_calendar_fields(check):
    days = [*(date(2016, 1, day) for day in (1, 2, 7, 8)), date(2016, 12, 31)]
    check(times.week_of_year, "date", list(zip(days, [1, 1, 1, 2, 53])))
    check(times.is_weekend, "date", list(zip(days, [0, 1, 0, 0, 1])))
    check(times.year_month, "date", [(days[-1], 201612)])
    check(
        lambda end: times.elapsed_time(F.lit(0), end),
        "bigint",
        [(129_600, 1.5), (-43_200, -0.5)],
    )


def test_undefined_arithmetic_returns_null(check):
    check(
        numbers.log_scale,
        "double",
        [(2.0, log(2)), (0.0, None), (nan, None), (inf, None)],
    )
    check(
        lambda days: numbers.rate_per_time(F.lit(6), days),
        "double",
        [(-2.0, -3.0), (0.0, None)],
    )
    check(
        lambda p: numbers.threshold_label(p, 0.5),
        "double",
        [(0.5, 0), (0.51, 1), (nan, None)],
    )
    check(numbers.sigmoid, "double", [(0.0, 0.5), (-1e6, 0.0), (1e6, 1.0)])


def test_hamming_distance_is_normalized(check):
    distance = bits.hamming_distance("given", "array(0L, 0L)", n_words=2, n_bits=100)
    check(lambda _: distance, "array<bigint>", [([0, 0], 0.0), ([7, 1], 0.04)])


def test_to_ml_vector_preserves_sparsity_and_precision(spark):
    values = [0.1 + 0.2, 5e-324, -1.7976931348623157e308]
    df = spark.createDataFrame(
        [(None, values), ([2], [0.0])], "i array<int>, v array<double>"
    )
    (dense,), (sparse,) = df.select(
        vectors.to_ml_vector(F.col("i"), F.col("v"), 3)
    ).collect()
    assert dense.values.tolist() == values
    assert repr(sparse) == repr(Vectors.sparse(3, [2], [0.0]))
