"""Edge-case rows for every table in the dataset.

All data is synthetic, including the intentionally malformed pages, files and documents.
"""

from itertools import count

from tests.support import make_timestamp

BASE_URL = "https://edge.example/"
HEADER = b"series_id\tyear\tperiod\tvalue\tfootnote_codes\n"

_OLD = make_timestamp(year=2021)
_MID = make_timestamp(year=2023)
_NEW = make_timestamp(year=2024, month=1)


def _add_row_ids(rows: list[tuple]) -> list[tuple]:
    return [
        (row_id, *row) for row_id, row in zip(count(9_000_000_000), rows, strict=False)
    ]


_OBSERVATIONS = [
    # Later missing or invalid values must not overwrite the first valid value.
    (_OLD, " EDGE\u3000", "2013.0", "Q01 ", "\xa01.5e0\x1f", "P"),
    *[
        (_MID, "EDGE", "2013", "Q01", value, None)
        for value in (None, "NA", " NA", "1d", "1e15", " ")
    ],
    (_MID, "EDGE", "10000", "Q01", "1", None),
    (_MID, "EDGE", "201\x01", "Q01", "1", None),
    (_MID, None, None, None, None, None),
    # An out-of-order revision that reverts to the original value, and a revision within a release.
    (_NEW, "EDGE", "2014", "Q02", "7", "R"),
    (_OLD, "EDGE", "2014", "Q02", "7.0", None),
    (_MID, "EDGE", "2014", "Q02", "900000000000000.1", None),
    (_MID, "EDGE", "2014", "Q03", "0.1", None),
    (_MID, "EDGE", "2014", "Q03", "0.2", 'see "notes"\tabove'),
    # Totals that tie only after rounding off floating-point error, with nonstandard period codes.
    (_OLD, "TIE", "2016", "Q01", "0.1", None),
    (_OLD, "TIE", "2016", "M13", "0.7", None),
    (_OLD, "TIE", "2016", "M13", "0.2", None),
    (_OLD, "TIE", "2015", "q01", ".3", None),
    (_OLD, "TIE", "2015", "  ", "-0.0", None),
    # Blank, lowercase and non-BMP Unicode IDs, with negative, zero and positive years.
    (_OLD, "   ", "2013", "Q01", "-0.0004", None),
    (_OLD, "\U0001d400", "2013", "Q01", "+2.", None),
    (_OLD, "A", "2013", "Q01", "-1.0005", None),
    (_OLD, "edge", "-1", "Q02", "1", None),
    (_OLD, "edge", "0.9", "Q04", "0", None),
    (_OLD, "edge", "1", "Q01", "3", None),
    # A year with all values missing outranks a negative total only in the lenient profile.
    (_OLD, "LOW", "2013", "Q01", "-2", None),
    (_OLD, "LOW", "2014", "Q01", "NaN", None),
    (_OLD, "EMPTY", "2014", None, "-", None),
    (_OLD, "PRS30006032", None, "Q01", "1", None),
    *[(_OLD, "FLAT", str(year), "Q01", "0.1", None) for year in range(2010, 2017)],
]

_AREA_POPULATION = [
    (901, "\u3000North ", "2010", "100.9"),
    (901, "North", "2013", "0"),
    (901, "North", "2014", "1e3"),
    (901, "North", "2014", "withheld"),
    (901, "North", "2016", "5"),
    (901, "North", "2016", "-7.5"),
    (902, None, None, None),
    *[(903, "", str(year), "42") for year in (2013, 2015, 2018)],
]

_VALID_DOCUMENT = (
    '{"data": [{"Year": 2013, "Population": 10}, {"year": "2014", " POPULATION ": 2.5e1},'
    ' {"Year": 2014, "Population": 30}, {"Year": null, "Population": 1}]}'
)
_RESPONSES = [
    (901, make_timestamp(2), 200, _VALID_DOCUMENT),
    (
        901,
        make_timestamp(1),
        200,
        '{"data": [1, {"Year": 1, "year": 2013, "Population": "11"}, [], {}]}',
    ),
    (902, make_timestamp(1), 200, _VALID_DOCUMENT),
    (904, make_timestamp(1), 302, _VALID_DOCUMENT),
    (
        904,
        make_timestamp(2),
        200,
        '{"data": [{"Nation": 5, "A b": {"C": [1], "d": {}, "e": true}}]}',
    ),
    (904, make_timestamp(2), 200, '{"data": [{}]}'),
    (904, make_timestamp(3), 200, " 7 "),
    *[
        (904, make_timestamp(4), 200, body)
        for body in ("", "[NaN]", "[1,]", "{} {}", "{'data': []}", '{"a":')
    ],
    (905, make_timestamp(1), 500, _VALID_DOCUMENT),
    (906, make_timestamp(1), 200, '{"data": [{"Year": true, "Population": {"n": 1}}]}'),
]

_SERIES_FILE = (
    b'\xef\xbb\xbf\r\n Value\tYEAR\tperiod\tfootnote_codes\t"series_id"\textra\r\n'
    b'1.5\t2013\tQ01\t"a\tb ""c"""\tPRS30006032\tx\ty\r\n\n'
    b"2.5\t2014\tQ01\t\tPRS30006032\n"
    b"3.5\t2014\tQ01\t\tPRS30006032\n"
    b"9\tNA\tQ01\t\tPRS30006032\n"
    b"NA\t2015\n"
    b" \n"
    b'"4"\t2015\tQ02\t""\t OTHER '
)

_LISTING_HTML = """<!DOCTYPE html><A HREF=../>up</A><a name=top><a href="">self</a><a href=.>dot</a>
<!-- <a href="ghost"> --><script>"<a href='ghost'>"</script><style><a href=ghost></style>
<img alt="<a href='ghost'>"><abbr href="ghost">
<a href="old/same"><a href="old/same#x"><a href="lost/same"><a href='./same'>
<a title="a > b" href="ghost" href = 'pr.data.0.Current'><a href="empty"><a href="tmp">
<a href="notes?a=1&amp;b=2"><a href="//cdn.example/x/../caf&eacute;.gz"><a href=population.json>
<a href="sub/"><a href="sub/?sort/">"""

EDGE_CASE_ROWS = {
    "observations": _add_row_ids(_OBSERVATIONS),
    "series_catalog": [
        ("EDGE", "Edge", "C1", "M00", "IX", "U", 901, 2013, 2014),
        ("edge", None, "C3", None, "IX", None, None, None, 1),
        ("FLAT", " ", "C2", "??", "PQ", "U", 901, 2010, 2016),
        ("TIE", "Tie", "GONE", "M00", "YA", "S", 903, 2015, 2015),
        ("LOW ", "Padded in the catalog", "C1", "M00", "IX", "S", 902, 2013, 2013),
    ],
    "code_lists": [
        ("sector", "C1", "In a circle", "C2"),
        ("sector", "C2", None, "C1"),
        ("sector", "C3", "Below an unlisted sector", "GONE"),
        ("measure", "GONE", "Not a sector", "C1"),
    ],
    "national_population": _add_row_ids(
        [(None, None, "junk", "5"), ("N0", "X", "2013", "")]
    ),
    "area_population": _add_row_ids(_AREA_POPULATION),
    "feeds": [
        (feed_id, "shared-name", f"{BASE_URL}{index_path}", f"{BASE_URL}api/{feed_id}")
        for feed_id, index_path in {
            901: "a/",
            902: "broken/",
            903: "bare/",
            904: "a/",
            905: "absent/",
            906: "a/pr.",
        }.items()
    ],
    "index_pages": [
        (f"{BASE_URL}a/", 200, _LISTING_HTML),
        (f"{BASE_URL}a/pr.", 301, '<a href="pr.data.0.Current">'),
        (
            f"{BASE_URL}a/sub/",
            200,
            '<a href="../"><a href="deep/"><a href="../same"><a href="f#1">',
        ),
        (
            f"{BASE_URL}a/sub/deep/",
            200,
            '<a href="../"><a href="shut/"><a href="g"><a href="/out">',
        ),
        (f"{BASE_URL}a/sub/deep/shut/", 403, '<a href="hidden">'),
        (f"{BASE_URL}broken/", 200, '<a href="fine"><a href="refused">'),
        (f"{BASE_URL}bare/", 200, '<a href="../">'),
    ],
    "remote_files": [
        (f"{BASE_URL}a/pr.data.0.Current", 200, None, _SERIES_FILE),
        (f"{BASE_URL}a/same", 200, make_timestamp(0), b"one"),
        (f"{BASE_URL}a/old/same", 200, make_timestamp(0), b"one"),
        (f"{BASE_URL}a/empty", 200, make_timestamp(9), b""),
        (f"{BASE_URL}a/tmp", 200, make_timestamp(0), b"moved"),
        (f"{BASE_URL}a/notes?a=1&b=2", 200, None, b"\x00\xff"),
        (f"{BASE_URL}a/population.json", 200, make_timestamp(0), b"{}"),
        ("https://cdn.example/café.gz", 200, make_timestamp(0), b"not compressed"),
        (f"{BASE_URL}broken/fine", 200, make_timestamp(0), b"fine"),
        (f"{BASE_URL}broken/refused", 403, make_timestamp(0), b"no"),
    ],
    "api_responses": _add_row_ids(_RESPONSES),
    "pages": _add_row_ids(
        [(None, '<a href="x">'), ("no-scheme", '<a href="x">'), (BASE_URL, None)]
    ),
    "bucket_objects": [
        (
            901,
            "pr.data.0.Current",
            make_timestamp(0),
            HEADER + b"PRS30006032\t2014\tQ01\t1\nX\t1\tQ01\t1",
        ),
        (
            901,
            "pr.data.",
            make_timestamp(0),
            HEADER + b"X\t1\tQ01\t2\nY\t1\tQ01\t3\nY\t1\tQ01\t4",
        ),
        (901, "pr.data.1", make_timestamp(0), HEADER + b"Y\t1\tQ01\t5"),
        (901, "pr.data.latin", make_timestamp(0), HEADER + b"caf\xe9\t1\tQ01\t1"),
        (901, "pr.data.twice", make_timestamp(0), b"year\t" + HEADER),
        (901, "population.json", make_timestamp(0), b'{"data": [{"Year": 2013}]}'),
        (901, "same", make_timestamp(0), b"two"),
        (901, "empty", make_timestamp(0), b""),
        *[
            (901, key, make_timestamp(0), b"moved")
            for key in ("tmp/part", "../escape", "", "_a", "é" * 200)
        ],
        (902, "pr.data.0.Current", make_timestamp(0), _SERIES_FILE),
        (902, "population.json", make_timestamp(0), _VALID_DOCUMENT.encode()),
        (902, "refused", make_timestamp(0), b"kept"),
        (903, "pr.data.0.Current", make_timestamp(0), HEADER),
        (
            903,
            "population.json",
            make_timestamp(0),
            b'{"data": [{"Year": null}, {"Population": null}]}',
        ),
        (904, "population.json", make_timestamp(0), b"\xff"),
        *[
            (999, key, make_timestamp(0), b"no feed")
            for key in ("a", "A", "a/b", "a//b/", "~escaped/x=")
        ],
    ],
    "object_events": 2
    * _add_row_ids(
        [
            # A gap of exactly 300 seconds still extends a run and matches an arrival to a change;
            # one microsecond more does not.
            (
                902,
                "pr.data.0.Current",
                "created",
                None,
                make_timestamp(299),
                make_timestamp(599),
            ),
            (
                902,
                "x/population.json",
                "created",
                3,
                make_timestamp(599),
                make_timestamp(899.000001),
            ),
            (
                902,
                "population.json",
                "created",
                4,
                make_timestamp(599),
                make_timestamp(600),
            ),
            (
                902,
                "pr.data.0.Current",
                "created",
                5,
                make_timestamp(899.000001),
                make_timestamp(900),
            ),
            (
                902,
                "population.json",
                "created",
                None,
                make_timestamp(1199.000002),
                make_timestamp(1200),
            ),
            (
                903,
                "population.json",
                "created",
                1,
                make_timestamp(-0.5, day=3),
                make_timestamp(0, day=3),
            ),
            (
                903,
                "pr.data.0.Current",
                "created",
                1,
                make_timestamp(-0.5, day=3),
                make_timestamp(0, day=3),
            ),
            (
                903,
                "pr.data.0.Current",
                "removed",
                None,
                make_timestamp(-0.5, day=3),
                make_timestamp(0, day=3),
            ),
            (
                903,
                "population.json",
                "restored",
                7,
                make_timestamp(0, day=3),
                make_timestamp(0, day=3),
            ),
            (
                998,
                "Population.JSON",
                "created",
                1,
                make_timestamp(0),
                make_timestamp(0),
            ),
            (
                998,
                "old_population.json",
                "created",
                1,
                make_timestamp(0),
                make_timestamp(0),
            ),
        ]
    ),
}
