"""Column functions against Python on small rows built here, including odd ones."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from hostlens.functions.cpe import invalid_reason, is_valid_cpe, masked_fields, wildcard_count, wildcard_mask
from hostlens.functions.labels import normalize_country, percentage, pretty_label, short_label, title_case
from hostlens.functions.numbers import parse_dirty_number, parse_number
from hostlens.functions.services import weak_cipher
from hostlens.sources.hosts import valid_ipv4


def one_col(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_title_case_matches_python(spark):
    words = ["d-link router", "microsoft windows", "freebsd", "ubuntu linux 22.04", "o'neil", "x86_64 bsd",
             "élan vital", "  two  spaces", "", "a1b2c3", "mikrotik routeros"]
    got = [r[0] for r in one_col(spark, words).select(title_case(F.col("v"))).collect()]
    assert got == [w.title() for w in words]


def test_pretty_and_short_labels(spark):
    rows = one_col(spark, ["microsoft windows", "freebsd freebsd", "apple macos", "linux"]).select(
        pretty_label(F.col("v")).alias("p")).select("p", short_label(F.col("p")).alias("s")).collect()
    assert [tuple(r) for r in rows] == [("Microsoft Windows", "Windows"), ("FreeBSD FreeBSD", "FreeBSD"),
                                        ("Apple MacOS", "MacOS"), ("Linux", "Linux")]


def test_percentage_rounds_half_up_exactly(spark):
    pairs = [(1, 8), (1, 3), (2, 3), (5, 400), (201, 20000), (0, 7), (7, 7), (1, 0)]
    df = spark.createDataFrame(pairs, "k long, n long").select(percentage(F.col("k"), F.col("n")).alias("p"))
    got = [r[0] for r in df.collect()]
    want = [None if n == 0 else float((Decimal(100 * k) / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP))
            for k, n in pairs]
    assert got == want


def test_dirty_numbers(spark):
    values = ['"12,345"', "1,000 (est.)", "n/a", "12d", " 42 ", "..", "", None, "-3.5", "7."]
    got = [r[0] for r in one_col(spark, values).select(parse_dirty_number(F.col("v"))).collect()]
    assert got == [12345.0, 1000.0, None, None, 42.0, None, None, None, -3.5, 7.0]
    plain = [r[0] for r in one_col(spark, ["..", "", "61.5", None, " 3 "]).select(parse_number(F.col("v"))).collect()]
    assert plain == [None, None, 61.5, None, 3.0]


def test_ipv4_validation(spark):
    cases = {"1.2.3.4": True, "255.255.255.255": True, "256.1.1.1": False, "1.2.3": False, "1.2.3.4.5": False,
             " 1.2.3.4": False, "1.2.3.4\n": False, "+1.2.3.4": False, "01.02.003.4": True, "1.2.3.a": False,
             None: False, "": False}
    df = one_col(spark, list(cases)).select("v", valid_ipv4(F.col("v")).alias("ok"))
    assert {r["v"]: r["ok"] for r in df.collect()} == cases


def test_country_normalisation(spark):
    got = [r[0] for r in one_col(spark, ["  United States\t", "Macedonia", "Peru", None]).select(
        normalize_country(F.col("v"))).collect()]
    assert got == ["United States of America", "North Macedonia", "Peru", None]


def test_cpe_validity_and_mask(spark):
    cpes = ["cpe:2.3:o:acme:os:1.0:*:*:*:*:*:*:*",  # 7 wildcards: valid
            "cpe:2.3:o:acme:os:*:*:*:*:*:*:*:*",      # 8 wildcards
            "cpe:2.3:o:acme:os:1\\:2:*:*:*:*:*:*:*",  # escaped colon splits: 14 fields
            "cpe:2.3:o:acme:os:1.0:*:*:*:*:*:*",      # 12 fields
            None]
    df = one_col(spark, cpes).select(is_valid_cpe(F.col("v")).alias("valid"), wildcard_count(F.col("v")).alias("w"),
                                     invalid_reason(F.col("v")).alias("why"), wildcard_mask(F.col("v")).alias("m"),
                                     masked_fields(F.col("v"), F.lit(3)).alias("mf"))
    rows = df.collect()
    assert [r["valid"] for r in rows] == [True, False, False, False, False]
    assert [r["w"] for r in rows] == [7, 8, 6, None, None]
    assert [r["why"] for r in rows][:4] == ["ok", "too_many_wildcards", "field_count", "field_count"]
    assert rows[0]["m"] == sum(1 << i for i in range(3, 10))
    assert rows[0]["mf"][:3] == ["*", "*", "1.0"]


def test_weak_cipher(spark):
    ciphers = ["aes128-cbc", "AES256-GCM@openssh.com", "chacha20-poly1305@openssh.com", "3des-cbc", "arcfour", None]
    got = [r[0] for r in one_col(spark, ciphers).select(weak_cipher(F.col("v"))).collect()]
    assert got == [True, False, False, True, True, None]
