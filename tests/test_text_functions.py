from pyspark.sql import functions as F

from rivulet.functions.text import (
    hash_shard, java_string_hash, parse_java_int, split_fields, split_tokens, upper_case, utf16_length,
)


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_tokens_follow_java_split(spark):
    cases = {
        "p  q  ": ["p", "", "q"],
        " p": ["", "p"],
        "": [""],
        "  ": [],
        "a\tb \r": ["a\tb", "\r"],
        "x y": ["x y"],
        "wind and  rain  ": ["wind", "and", "", "rain"],
    }
    for value, expected in cases.items():
        assert one(spark, split_tokens, value) == expected, repr(value)


def test_utf16_length_counts_surrogates(spark):
    assert one(spark, utf16_length, "\U0001F600x") == 3
    assert one(spark, utf16_length, "é") == 2
    assert one(spark, utf16_length, "") == 0


def test_java_hash_vectors(spark):
    vectors = {"": 0, "abc": 96354, "\U0001F600": 1772899, "polygenelubricants": -2147483648}
    for value, h in vectors.items():
        assert one(spark, java_string_hash, value) == h


def test_java_hash_of_null_is_null(spark):
    assert one(spark, java_string_hash, None) is None


def test_shard_takes_abs_in_64_bits(spark):
    df = spark.createDataFrame([(-2147483648,), (96354,), (1772899,), (0,)], "h int")
    two = [r[0] for r in df.select(hash_shard(F.col("h"), 2)).collect()]
    three = [r[0] for r in df.select(hash_shard(F.col("h"), 3)).collect()]
    assert two == [0, 0, 1, 0]
    assert three == [2, 0, 1, 0]


def test_parse_java_int(spark):
    cases = {"318": 318, "+7": 7, "-0": 0, "٤٥": 45, "007": 7,
             " 7": None, "7\r": None, "7.5": None, "2147483648": None, "-2147483648": -2147483648,
             "": None, "+": None, "--5": None, "７": 7}
    for value, expected in cases.items():
        assert one(spark, parse_java_int, value) == expected, repr(value)


def test_split_fields_drops_trailing_empties(spark):
    f = lambda c: split_fields(c, "-")
    assert one(spark, f, "a-1-2") == ["a", "1", "2"]
    assert one(spark, f, "-5") == ["", "5"]
    assert one(spark, f, "a-7-") == ["a", "7"]
    assert one(spark, f, "a--") == ["a"]
    assert one(spark, f, "") == []


def test_upper_uses_full_case_mapping(spark):
    df = spark.createDataFrame([("straße ﬁ ŉ ı i ς",)], "v string")
    assert df.select(upper_case("v")).first()[0] == "STRASSE FI ʼN I I Σ"


def test_upper_ignores_the_locale(spark):
    locale = spark.sparkContext._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        df = spark.createDataFrame([("iß",)], "v string")
        assert df.select(upper_case("v")).first()[0] == "ISS"
    finally:
        locale.setDefault(before)
