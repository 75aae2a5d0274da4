from pyspark.sql import functions as F

from tally.functions import normalize_customer_id, nullify_tokens, parse_iso_date, parse_number, round_cents


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_customer_id(spark):
    raw = ["C01", "C010", "C000", "c01", "C1A", "\tC07", "  ", None, "C 0042 ", "X17", "C"]
    want = ["C1", "C10", "C0", "c01", "C1A", "C7", "", None, "C 0042", "X17", "C"]
    assert _one(spark, raw, normalize_customer_id) == want
    # Normalizing twice changes nothing.
    assert _one(spark, want, normalize_customer_id) == want


def test_null_tokens(spark):
    raw = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", " NA", "na", "x"]
    assert _one(spark, raw, nullify_tokens) == [None] * 8 + [" NA", "na", "x"]


def test_parse_number(spark):
    raw = ["1e3", "abc", "NaN", "1d", "0", " 12.50 ", "-3", "Infinity", "1,5", "2.", ".5", "1E-2", "12f"]
    got = _one(spark, raw, parse_number)
    assert got[0] == 1000.0 and got[1] is None and got[2] is None and got[3] is None
    assert got[4] == 0.0 and got[5] == 12.5 and got[6] == -3.0 and got[7] == float("inf")
    assert got[8] is None and got[9] == 2.0 and got[10] == 0.5 and got[11] == 0.01 and got[12] is None


def test_parse_iso_date(spark):
    import datetime as dt
    raw = ["2023-02-30", "2023-01-05 10:00:00", "2023-1-5", "2023-01-05T08:00", "05/01/2023", "2023", "text", None]
    got = _one(spark, raw, parse_iso_date)
    assert got == [None, dt.date(2023, 1, 5), dt.date(2023, 1, 5), dt.date(2023, 1, 5), None, None, None, None]


def test_round_cents_scales_the_double_first(spark):
    assert _one(spark, [1.005, 1.004, 337.425, 2.675, 0.0], round_cents, "double") == [1.0, 1.0, 337.43, 2.68, 0.0]
