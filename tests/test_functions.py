import datetime as dt

from pyspark.sql import functions as F

from profilekit.functions import age_years, email_domain, full_address, full_name, is_uuid, normalise_text_key, pseudonymize

AS_OF = dt.date(2024, 6, 10)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_full_name_skips_nulls(spark):
    df = spark.createDataFrame([("Ada", "Moss"), (None, "Reed"), (None, None), ("", "X")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ada Moss", "Reed", "", " X"]


def test_full_address_keeps_empty_strings(spark):
    rows = [("Nice", None, "France"), (None, None, None), ("Bath", "", "United Kingdom")]
    df = spark.createDataFrame(rows, "c string, s string, n string")
    assert [r[0] for r in df.select(full_address("c", "s", "n")).collect()] == ["Nice, France", "", "Bath, , United Kingdom"]


def test_pseudonymize_is_sha256_hex_and_null_safe(spark):
    import hashlib

    got = one_column(spark, ["ada@a.example", "ada@A.example", None, ""], pseudonymize)
    assert got[0] == hashlib.sha256(b"ada@a.example").hexdigest()
    assert got[0] != got[1]
    assert got[2] is None
    assert got[3] == hashlib.sha256(b"").hexdigest()


def test_age_years_formula_and_bad_dates(spark):
    dobs = [
        "1990-06-15T23:30:00.000Z",  # 34 on 2024-06-10
        "2006-06-14T12:00:00.000Z",  # 18: leap days ignored, four days early
        "junk",
        "2000-02-29T12:00:00.000Z",
        "1990-06-15",  # date only
        "2024-12-01T12:00:00.000Z",  # under a year ahead gives 0
        "1990-13-01",
        "2023-02-29",
        "31/12/1990",
        "",
        None,
        " 1990-06-15",
        "1990-06-15 12:00",
    ]
    got = one_column(spark, dobs, lambda c: age_years(c, AS_OF))
    assert got == [34, 18, None, 24, 34, 0, None, None, None, None, None, None, None]


def test_email_domain(spark):
    emails = ["ada@a.example", None, "a@b@c", "no-at-sign", "x@", " u@Mail.Example ", ""]
    assert one_column(spark, emails, email_domain) == ["a.example", "", "b", "", "", "Mail.Example ", ""]


def test_is_uuid(spark):
    values = [
        "53bd3a57-4e30-46c7-badd-9c305bd1e995",
        "53BD3A57-4E30-46C7-BADD-9C305BD1E995",
        "{53bd3a57-4e30-46c7-badd-9c305bd1e995}",
        "53bd3a574e3046c7badd9c305bd1e995",
        "53bd3a57-4e30-46c7-badd-9c305bd1e99",
        "53bd3a57-4e30-46c7-badd-9c305bd1e995\n",
        " 53bd3a57-4e30-46c7-badd-9c305bd1e995",
        "not-a-uuid",
        "",
        None,
    ]
    assert one_column(spark, values, is_uuid) == [True, True, False, False, False, False, False, False, False, None]


def test_normalise_text_key(spark):
    assert one_column(spark, ["  AbC \t", "x", None, " Y "], normalise_text_key) == ["abc", "x", None, "y"]
