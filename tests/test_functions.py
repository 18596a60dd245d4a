"""Tests for column expressions on fixed cases and random text. Malformed inputs are synthetic."""

import csv
import io
import itertools
import json
import math
import random
from datetime import date

from pyspark.sql.functions import col, concat, lit

from seriesmill.functions.calendar import (
    quarter_number,
    quarter_period,
    quarter_year,
    utc_date,
)
from seriesmill.functions.cells import is_missing, to_number, to_year, trimmed
from seriesmill.functions.delimited import first_line, split_cells, split_lines
from seriesmill.functions.documents import (
    compact_json,
    is_valid_json,
    member,
    parse_document,
)
from seriesmill.functions.markup import anchor_hrefs, decode_entities
from seriesmill.functions.urls import resolve_url
from seriesmill.operators.records import flatten_records
from tests import by_hand
from tests.support import make_timestamp, create_df, collect_rows


def apply_column_function(spark, function, texts) -> dict:
    df = create_df(spark, zip(texts), "cell string")
    return dict(collect_rows(df.select("cell", function(col("cell")))))


def generate_random_texts(tokens, max_tokens: int, size: int = 3000) -> list[str]:
    rng = random.Random(7)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(size)
    ]


def test_trimmed_matches_python_strip(spark):
    whitespace = filter(str.isspace, map(chr, range(0x10000)))
    texts = generate_random_texts(
        [*whitespace, " ", " ", " ", "a", "~", "é", "\u200b", "\x01"], 5
    )
    assert apply_column_function(spark, trimmed, texts) == {
        text: text.strip() for text in texts
    }


def test_is_missing_matches_only_exact_null_tokens(spark):
    cases = {
        None: True,
        "": True,
        "NA": True,
        "#N/A": True,
        " NA": False,
        " ": False,
        "na": False,
    }
    assert apply_column_function(spark, is_missing, cases) == cases


def test_numeric_parsing_accepts_only_decimals_below_limit(spark):
    texts = generate_random_texts(
        [*"0019..+-eE  dfxXp,_", "\xa0", "\n", "\x01", "\u0663"], 6, size=20_000
    )
    texts += [
        "0x1p3",
        "0X1P3",
        "Infinity",
        "NaN",
        "1e15",
        "-1e15",
        "999999999999999",
        "1e999",
    ]
    assert apply_column_function(spark, to_number, texts) == {
        text: by_hand.number(text) for text in texts
    }
    years = {text: by_hand.number(text, 1e4) for text in texts}
    years = {text: year and int(year) for text, year in years.items()}
    assert apply_column_function(spark, to_year, texts) == years


def test_to_number_normalizes_negative_zero(spark):
    assert (
        math.copysign(1, apply_column_function(spark, to_number, ["-0.0"])["-0.0"]) == 1
    )


def test_quarter_number_round_trips_to_year_and_period(spark):
    quarters = [
        (year, f"Q0{quarter}") for year in (-1, 0, 2013) for quarter in range(1, 5)
    ]
    quarter_col = quarter_number(col("year"), col("period"))
    df = create_df(
        spark, [*quarters, (2013, "Q05"), (2013, "q01")], "year bigint, period string"
    )
    actual = collect_rows(
        df.select(quarter_year(quarter_col), quarter_period(quarter_col))
    )
    assert actual == [*quarters, (None, None), (None, None)]


def test_utc_date_handles_timestamps_before_and_after_epoch(spark):
    df = create_df(
        spark,
        [
            (make_timestamp(0),),
            (make_timestamp(-0.000001),),
            (make_timestamp(-1, 1, 1, 1970),),
        ],
        "time timestamp",
    )
    expected_dates = [date(2025, 2, 1), date(2025, 1, 31), date(1969, 12, 31)]
    assert collect_rows(df.select(utc_date(col("time")))) == list(zip(expected_dates))


def test_resolve_url_matches_rfc_3986_examples(spark):
    cases = {
        "g:h": "g:h",
        "//g": "http://g",
        "?y": "http://a/b/c/d;p?y",
        "#s": "http://a/b/c/d;p?q#s",
        "": "http://a/b/c/d;p?q",
        "..": "http://a/b/",
        "../../../g": "http://a/g",
        "./g/.": "http://a/b/c/g/",
        "g..": "http://a/b/c/g..",
        "g?y/../x": "http://a/b/c/g?y/../x",
    }
    assert (
        apply_column_function(
            spark, lambda link: resolve_url(lit("http://a/b/c/d;p?q"), link), cases
        )
        == cases
    )


def test_resolve_url_matches_reference_implementation_on_random_links(spark):
    bases = [
        "HTTP://h",
        "http://h?q/r",
        "http://h/a//b/../c?q#f/g",
        "x:a/b",
        "x:",
        "/a",
        None,
    ]
    links = generate_random_texts(
        ["/", "/", ".", "..", "a", "%2E", "?", "#", "s:", " ", "\n"], 7, 1000
    )
    pairs_df = create_df(
        spark, itertools.product(bases, links), "base string, link string"
    )
    resolved_df = pairs_df.select("*", resolve_url(col("base"), col("link")))
    for base, link, url in collect_rows(resolved_df):
        assert url == by_hand.resolve(base, link), (base, link)


def test_anchor_hrefs_matches_html_parser(spark):
    fragments = [
        '<a href="a b">',
        "<A\nHREF = 'it\"s'>",
        "<a href=bare/x>",
        "<a href>",
        '<a href="">',
        '<a title="href=no >" data-href="no" href="1" href="2"/>',
        "<a name=x>",
        "<a>",
        "</a>",
        '<!-- <a href="no"> -->',
        "<SCRIPT x='>'>'<a href=no>'</script >",
        "<area href=no>",
        "<style><a href=no></style>",
        '<img alt="<a href=no>">',
        "1 < 2",
        "<!DOCTYPE html>",
    ]
    pages = generate_random_texts(fragments, 8, size=1000)
    assert apply_column_function(spark, anchor_hrefs, pages) == {
        page: by_hand.extract_hrefs(page) for page in pages
    }


def test_anchor_hrefs_handles_long_pages_and_tags(spark):
    page = (
        f"<a {'x=y ' * 50_000}href=first><!--{'-' * 500_000}->{'<a href=a>' * 50_000}"
    )
    assert apply_column_function(spark, anchor_hrefs, [page])[page] == [
        "first",
        *["a"] * 50_000,
    ]


def test_entities_are_decoded_once_and_query_parameters_are_preserved(spark):
    cases = {
        "a?x=1&amp;y=2": "a?x=1&y=2",
        "&amp;lt;": "&lt;",
        "&uuml;&#47;&#x2F;&#128;": "ü//€",
        "?a=1&copy=2&notes&nope;&": "?a=1&copy=2&notes&nope;&",
        "&copy": "©",
        "&#" + "9" * 5000: "\ufffd",
        "&#" + "0" * 5000 + "65;": "A",
        "": "",
    }
    assert apply_column_function(spark, decode_entities, cases) == cases


def test_split_cells_round_trips_csv_writer_output(spark):
    cells = iter(generate_random_texts(["a", " ", "\t", '"', "é"], 4))
    cases = {}
    for row in zip(cells, cells, cells, strict=True):
        buffer = io.StringIO()
        csv.writer(buffer, delimiter="\t", lineterminator="").writerow(row)
        cases[buffer.getvalue()] = list(row)
    assert apply_column_function(spark, split_cells, cases) == cases


def test_only_lf_and_crlf_end_lines(spark):
    text = "\r\n\na\rb\u2028c\r\n \n\nd"
    assert apply_column_function(spark, split_lines, [text]) == {
        text: ["a\rb\u2028c", " ", "d"]
    }
    assert apply_column_function(spark, first_line, [text, "\r\n"]) == {
        text: "a\rb\u2028c",
        "\r\n": "",
    }


def test_valid_json_is_exactly_one_value(spark):
    valid = ["null", " 1 ", '"\\ud800"', "9" * 5000, '{"a": 1, "a": 2}', '{"data": {}}']
    invalid = [
        None,
        "",
        "{} x",
        "[1],[2]",
        "NaN",
        "[-Infinity]",
        "01",
        '"\t"',
        "\ufeff{}",
    ]
    invalid.append("[" * 100_000)
    results = apply_column_function(
        spark, lambda body: parse_document(body)["valid"], valid + invalid
    )
    assert results == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_json_validation_is_independent_of_nesting_depth(spark):
    fragments = generate_random_texts(
        [*"[]{},: 1", '"a"', '"a":', "null", "[1]", '{"b":2}'], 5, size=400
    )
    shallow_results = apply_column_function(
        spark, is_valid_json, [f"[[[[[[{text}]]]]]]" for text in fragments]
    )
    deep_results = apply_column_function(
        spark,
        lambda text: is_valid_json(concat(lit("[" * 15_000), text, lit("]" * 15_000))),
        shallow_results,
    )
    assert deep_results == shallow_results and 10 < sum(shallow_results.values()) < len(
        shallow_results
    )


def test_records_are_flattened_at_any_depth(spark):
    for depth in (5_000, 50_000):
        nested = '{"a": ' * depth + "1.50" + "}" * depth
        body = f'{{"data": [{{"x": {{}}, "y": [], "y": "last"}}, 7, {nested}]}}'
        flattened_df = flatten_records(
            create_df(spark, [(1, 1, make_timestamp(), 200, body)], "api_responses")
        )
        deepest_row = (1, 2, ".".join("a" * depth), "number", None, 1.5)
        assert collect_rows(flattened_df) == [
            (1, 0, "y", "string", "last", None),
            deepest_row,
        ]


def test_duplicate_json_keys_resolve_to_last_value(spark):
    cases = {
        '{"data": [{"Year": 1, "year": 2, "Year": 3}]}': "3",
        '{"data": [{"Year": 1}], "data": [{"Year": 1, " YEAR ": null}]}': None,
        '{"data": [{"Year": "\\ud800\\u00e9"}]}': "?é",
    }
    years = apply_column_function(
        spark, lambda body: member(parse_document(body)["records"][0], "year"), cases
    )
    assert {body: year["text"] for body, year in years.items()} == cases


def test_compact_json_preserves_value(spark):
    value = {"a b": ['x " \\', " ", 0.1, 10**30], "c": {"d": None}}
    text = json.dumps(value, indent=2)
    assert apply_column_function(spark, compact_json, [text])[text] == json.dumps(
        value, separators=(",", ":")
    )
