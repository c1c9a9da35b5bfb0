"""Scalar rules: release year by position, UTC years, strict number readers."""

import pytest

from ratekit.functions import decimal_number, epoch_year, release_year, whole_number, whole_seconds


@pytest.mark.parametrize("title, year", [
    ("Alpha (1995)", 1995), ("No Title", None), ("Up", None), ("Alpha (1995) ", None),
    ("Route 12345", 1234), ("1984", 198), ("Name 1999", 199), ("Name (1999-2001)", 2001),
    (None, None), ("Tōkyō Monogatari (1953)", 1953), ("映画の名前 (2004)", 2004),
])
def test_release_year(spark, title, year):
    df = spark.createDataFrame([(title,)], "t string")
    assert df.select(release_year("t")).first()[0] == year


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_epoch_year_is_zone_independent(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(946684799,), (946684800,), (-1,), (2147483648,)], "x bigint")
        assert [r[0] for r in df.select(epoch_year("x")).collect()] == [1999, 2000, 1969, 2038]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_number_readers(spark):
    texts = ["4", "4.0", "4.5", ".5", "4,5", "NA", "nan", "four", "", "+7", "-1", "007", "1e3",
             "99999999999999999999", "946684800.0", "946684800.5"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", whole_number("s").alias("w"), decimal_number("s").alias("d"),
                     whole_seconds("s").alias("t")).collect()
    got = {r["s"]: (r["w"], r["d"], r["t"]) for r in rows}
    assert got["4"] == (4, 4.0, 4)
    assert got["4.5"] == (None, 4.5, None)
    assert got[".5"][1] == 0.5
    for bad in ["4,5", "NA", "nan", "four", "", "1e3"]:
        assert got[bad][1] is None
    assert got["+7"][0] == 7 and got["-1"][0] == -1 and got["007"][0] == 7
    assert got["99999999999999999999"][0] is None
    assert got["946684800.0"][2] == 946684800 and got["946684800.5"][2] is None
