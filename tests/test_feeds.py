"""Feed parsing, validation and the '::' export round trip."""

from ratekit.operators.validate import validate_films, validate_ratings, with_row_id
from ratekit.sources.feeds import parse_film_lines, parse_rating_lines
from ratekit.sources.split_text import read_text, write_text
from ratekit.workspace import Workspace


def _lines(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_film_lines(spark):
    lines = ["7::Solo", "7::A::B (2001)::Drama", "x7::A::B", "7\tA\tB", "﻿8::Eight (1999)::Drama\r",
             "", " 9 ::Nine::Comedy|Drama ", "10::Ã©tude (1990)::"]
    rows = [tuple(r) for r in parse_film_lines(_lines(spark, lines)).collect()]
    assert rows == [(7, "Solo", ""), (7, "A", "B (2001)::Drama"), (None, "A", "B"), (None, "", ""),
                    (8, "Eight (1999)", "Drama"), (None, "", ""), (9, "Nine", "Comedy|Drama "),
                    (10, "Ã©tude (1990)", "")]


def test_rating_lines(spark):
    lines = ["1::10::4.5::946684800", "  2 :: 20 :: 4 :: 946684800.0 \r", "3\t30\t4.0\t946684800",
             "4::40::4,5::946684800", "5::50::NA::946684800", "6::60::4::1::extra", "", "   ",
             "+07::0080::5::946684800000", "8::80::four::x"]
    rows = {r["line"]: r for r in parse_rating_lines(_lines(spark, lines)).collect()}
    assert len(rows) == 8  # blank lines give no row
    assert tuple(rows["1::10::4.5::946684800"][1:5]) == (1, 10, 4.5, 946684800)
    assert tuple(rows["  2 :: 20 :: 4 :: 946684800.0 \r"][1:5]) == (2, 20, 4.0, 946684800)
    assert tuple(rows["3\t30\t4.0\t946684800"][1:5]) == (3, 30, 4.0, 946684800)
    assert rows["4::40::4,5::946684800"]["rating"] is None
    assert tuple(rows["6::60::4::1::extra"][1:5]) == (None, None, None, None)
    assert tuple(rows["+07::0080::5::946684800000"][1:5]) == (7, 80, 5.0, 946684800000)
    checked = {r["line"]: r["reason"] for r in validate_ratings(parse_rating_lines(_lines(spark, lines))).collect()}
    assert checked["1::10::4.5::946684800"] is None
    assert checked["4::40::4,5::946684800"] == "rating"
    assert checked["6::60::4::1::extra"] == "fields"
    assert checked["+07::0080::5::946684800000"] == "rated_at"
    assert checked["8::80::four::x"] == "rating"


def test_validate_films_reasons(spark):
    lines = ["1::A (1990)::Drama", "1::A (1990)::Drama", "1::A (1990)::Drama", "2::B::Comedy", "2::B::Horror",
             "x::C::Drama", "3::D (2000)::"]
    parsed = with_row_id(parse_film_lines(_lines(spark, lines)))
    out = [tuple(r) for r in validate_films(parsed.cache(), Workspace.create(spark, "films-test")).collect()]
    by_reason = {}
    for item_id, _, _, reason in out:
        by_reason.setdefault((item_id, reason), 0)
        by_reason[(item_id, reason)] += 1
    assert by_reason == {(1, None): 1, (1, "repeat"): 2, (2, "conflict"): 2, (None, "item_id"): 1, (3, None): 1}


def test_split_text_round_trip(spark, scratch):
    # made-up genres texts with the characters the format must escape
    rows = [(1, 10, 4.5, "Drama", 1995, 2001), (2, 20, 3.0, "a\\b::c\rd\ne\\n", None, 2002),
            (3, 30, 1.0, "", 1990, None), (4, 40, 0.5, None, None, None), (5, 50, 2.0, "\\\\r", 2000, 2000)]
    df = spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double, genres string, "
                                     "year_release int, year_eval int")
    write_text(df, scratch + "/t")
    back = read_text(spark, scratch + "/t").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=lambda r: r[0])


def test_raw_files_read_like_the_line_tables(spark, small, scratch):
    from ratekit.sources.feeds import read_film_file, read_rating_file
    from ratekit.sources.tables import read_lines
    for name, reader, parse in (("rating_lines", read_rating_file, parse_rating_lines),
                                ("film_lines", read_film_file, parse_film_lines)):
        lines = read_lines(spark, small, name)
        path = f"{scratch}/{name}"
        lines.write.text(path)
        want = parse(lines)
        if "n_fields" in want.columns:
            want = want.drop("n_fields")

        def norm(rows):
            # a file's CR LF ending is a line break, so the stored line has no trailing CR
            out = [tuple(v.rstrip("\r") if isinstance(v, str) else v for v in r) for r in rows]
            return sorted(out, key=lambda t: tuple((v is None, "" if v is None else str(v)) for v in t))
        assert norm(reader(spark, path).collect()) == norm(want.collect())
