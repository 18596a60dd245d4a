"""Tests for the file-based reports, using data small enough to verify by hand."""

import json
import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from seriesmill.cli import main
from seriesmill.jobs.analytics import analyse_files, analyse_folder
from seriesmill.jobs.curation import export, publish_series, publish_yearly_totals
from seriesmill.jobs.merges import PopulationTable, ReleaseTable
from seriesmill.jobs.quarantine import InvalidDataError, InvalidDataPolicy
from seriesmill.operators.cleaning import (
    SERIES_COLUMNS,
    CleaningProfile,
    lenient_series,
    strict_series,
)
from seriesmill.operators.reports import ReportSettings
from seriesmill.operators.series_files import parse_file_lines
from seriesmill.operators.text_files import from_contents
from seriesmill.plans.reports import analytics_strict
from seriesmill.plans.series_files import scan_tsv
from seriesmill.sources.files import (
    read_json_records,
    read_population_document,
    read_series_file,
    write_series_file,
)
from seriesmill.sources.tables import Table
from tests.awkward_rows import EDGE_CASE_ROWS, HEADER
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    collect_rows,
    settings,
    write_dataset,
)

SERIES_FILE = """\
 Series_ID   |year|period|   value|footnote_codes
PRS30006032  |2012|Q01|   0.5|
PRS30006032  |2013|Q01|   1.0|
PRS30006032  |2013|Q02|   2.0|
PRS30006032  |2014|Q01|   9.0|
PRS30006032  |2014|Q01|   1.5|R
PRS30006032  |2014|Q01||
TIED|2014|Q01|4.0|
TIED|2013|Q01|4.0|
NEGATIVE|2013|Q01|-2.0|
NEGATIVE|2014|Q01|NA|
NEGATIVE|2014|Q02|1,5|
ANNUAL|2013|Q01|2.0|
ANNUAL|2013|Q05|2.0|
ANNUAL|2014|Q01|3.0
|2013|Q01|7.0|
""".replace("|", "\t")
POPULATION = {2011: 90, 2013: 100.0, 2014: "110", 2018: 150, 2019: 999, 2020: None}


@pytest.fixture
def inputs(tmp_path) -> tuple[str, str, str]:
    records = [
        {"Year": year, " Population ": population}
        for year, population in POPULATION.items()
    ]
    (tmp_path / "pr.data.0.Current").write_text(SERIES_FILE)
    (tmp_path / "population.json").write_text(json.dumps({"data": records}, indent=1))
    return (
        f"{tmp_path}/pr.data.0.Current",
        f"{tmp_path}/population.json",
        f"{tmp_path}/output",
    )


@pytest.fixture
def lines(spark):
    return create_df(spark, EDGE_CASE_ROWS["observations"], "observations")


def read_log_lines(output_dir: str, section: str) -> list[str]:
    parts = sorted(Path(output_dir).glob(f"log/{section}/*/part-*"))
    return "".join(part.read_text(encoding="utf-8") for part in parts).splitlines()


def test_strict_reports(spark, inputs):
    reports = analyse_files(spark, *inputs)
    assert_same_rows(reports.population_stats, [(3, 120.0, math.sqrt(700))])
    expected_totals = {"ANNUAL": 4.0, "NEGATIVE": -2.0, "PRS30006032": 3.0, "TIED": 4.0}
    assert_same_rows(
        reports.best_year,
        [(series_id, 2013, total) for series_id, total in expected_totals.items()],
    )
    joined_df = reports.series_population.select("year", "value", "population")
    assert_same_rows(joined_df, [(2012, 0.5, None), (2013, 1.0, 100), (2014, 1.5, 110)])
    invalid_df = Table(spark, f"{inputs[2]}/junk_lines").read()
    assert collect_rows(invalid_df.select("value", "reason")) == [("1,5", "junk value")]


def test_lenient_run_sums_duplicates_keeps_padding_and_writes_log(
    spark, inputs, tmp_path
):
    report_settings = ReportSettings(2011, 2013, "PRS30006032  ", "Q01")
    summary_df = analyse_folder(
        spark, str(tmp_path), inputs[2], settings=report_settings
    )
    assert_same_rows(summary_df, [("analytics complete", 95.0, math.sqrt(50), 4, 5)])
    assert read_log_lines(inputs[2], "best_year") == [
        "   • ANNUAL: 2013 → 4.000",
        "   • NEGATIVE: 2014 → 0.000",
        "   • PRS30006032  : 2014 → 10.500",
        "   • TIED: 2013 → 4.000",
    ]
    assert read_log_lines(inputs[2], "series_population")[:2] == [
        "   • Year 2012: value=0.500, population=null",
        "   • Year 2013: value=1.000, population=100",
    ]


def test_padded_ids_never_match_in_the_lenient_profile(spark, inputs):
    assert analyse_files(
        spark, *inputs, CleaningProfile.LENIENT
    ).series_population.isEmpty()


def test_fail_policy_raises_on_invalid_data_before_writing(spark, inputs, lines):
    with pytest.raises(InvalidDataError, match="1,5"):
        analyse_files(spark, *inputs, on_junk=InvalidDataPolicy.FAIL)
    with pytest.raises(InvalidDataError):
        publish_series(lines, inputs[2], InvalidDataPolicy.FAIL)
    assert not Path(inputs[2]).exists()


@pytest.mark.parametrize("clean", [strict_series, lenient_series])
def test_cleaning_requires_all_series_columns(lines, clean):
    for column in SERIES_COLUMNS:
        with pytest.raises(ValueError, match=column):
            clean(lines.drop(column))


@pytest.mark.parametrize(
    ("read", "text", "complaint"),
    [
        (read_series_file, "series_id\tyear\tperiod\tvalue\n", "footnote_codes"),
        (read_series_file, "Year\t" + SERIES_FILE, "repeated columns"),
        (read_population_document, '{"data": []} x', "invalid json"),
        (read_population_document, "", "empty file"),
        (read_population_document, '{"rows": []}', "no data array"),
        (
            read_population_document,
            '{"data": [{"Year": 1}]}',
            "no record has a population",
        ),
    ],
)
def test_invalid_inputs_are_rejected(spark, tmp_path, read, text, complaint):
    (tmp_path / "input").write_text(text)
    with pytest.raises(ValueError, match=complaint):
        read(spark, f"{tmp_path}/input")


def test_nested_fields_are_flattened_to_dotted_names(spark, tmp_path):
    (tmp_path / "input").write_text(
        '{"data": [{"A b": {"C": 1.50}}, {"A b": {}, "d": true}]}'
    )
    records_df = read_json_records(spark, f"{tmp_path}/input", ["a_b.c", "d"])
    assert_same_rows(
        records_df, [("input", 0, "1.50", None), ("input", 1, None, "true")]
    )


def test_line_ids_are_assigned_when_filename_has_special_characters(spark, tmp_path):
    (tmp_path / "a b%20+c").write_text(SERIES_FILE)
    line_ids_df = read_series_file(spark, f"{tmp_path}/a b%20+c").select("line_id")
    assert line_ids_df.dropna().distinct().count() == SERIES_FILE.count("\n") - 1


def test_path_reader_matches_bucket_reader(spark, tmp_path):
    # Synthetic malformed input: an unclosed quote, a bare CR, and a line of spaces and tabs.
    content = (
        HEADER + b'"A\t2013\tQ01\t1\t\nB\rC\t2013\tQ01\t2\t\n \t \t\nD\t2013\tQ01\t3\n'
    )
    (tmp_path / "file").write_bytes(content)
    path_df = read_series_file(spark, f"{tmp_path}/file")
    bucket_df = parse_file_lines(
        from_contents(create_df(spark, [(content,)], "content binary"))
    )
    assert_same_rows(path_df, bucket_df)
    assert_same_rows(path_df.select("series_id"), zip(['"A', "B\rC", " ", "D"]))

    (tmp_path / "file").write_bytes(content + b"caf\xe9")
    with pytest.raises(ValueError, match="not UTF-8"):
        read_series_file(spark, f"{tmp_path}/file")


def test_files_with_same_name_are_ordered_by_folder(spark, tmp_path):
    for number in (9, 10, 8):
        (tmp_path / str(number)).mkdir()
        (tmp_path / f"{number}/file").write_bytes(
            HEADER + b"A\t2013\tQ01\t%d\t" % number
        )
    lines_df = read_series_file(spark, f"{tmp_path}/*/file")
    assert lines_df.select("line_id").distinct().count() == 3
    assert collect_rows(strict_series(lines_df)) == [("A", 2013, "Q01", 10.0)]


def test_staging_preserves_all_ids_and_lines(spark, tmp_path):
    ids = [
        "a\nb",
        "a\u2028b",
        "a\rb",
        "a\u2029b",
        "a%0Ab",
        "a%250Ab",
        'a"\tb',
        "a\\",
        "#",
        "\0",
    ]
    rows = [(series_id, "2013", "Q01", "1", None) for series_id in ids] + [
        (" ",) * 5,
        (None,) * 5,
    ]
    observations = [
        (line_id, make_timestamp(), *row) for line_id, row in enumerate(rows, 1)
    ]
    dataset = write_dataset(tmp_path, observations=observations)
    assert_same_rows(
        scan_tsv(spark, dataset), [(row[0], *row[2:]) for row in observations]
    )
    best_year_df = analytics_strict(spark, dataset).filter("report = 'best_year'")
    assert_same_rows(best_year_df.select("series_id"), zip(ids))


def test_line_order_is_preserved_across_files_and_splits(spark, tmp_path):
    exprs = (
        "'A' AS series_id",
        "'2013' AS year",
        "'Q01' AS period",
        "'' AS footnote_codes",
    )
    input_df = spark.range(3000).selectExpr(
        "id AS line_id", "string(id) AS value", *exprs
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, no_coalesce_conf):
        write_series_file(input_df.repartition(5), f"{tmp_path}/file")
        result_df = read_series_file(spark, f"{tmp_path}/file", block_bytes=2500)
        assert (
            sum(part.stat().st_size > 2500 for part in tmp_path.glob("file/part-*")) > 1
        )
        assert [
            int(row.value) for row in result_df.orderBy("line_id").collect()
        ] == list(range(3000))


def test_export_overwrites_previous_output_and_rejects_unknown_columns(
    spark, lines, tmp_path
):
    series_df = strict_series(lines)
    export(series_df, str(tmp_path), ["json"])
    export(
        series_df,
        str(tmp_path),
        ["json"],
        "series_id = ''",
        ["series_id"],
        {"series_id": "id"},
    )
    table = Table(spark, f"{tmp_path}/json", file_format="json", schema="id string")
    assert collect_rows(table.read()) == [("",)]
    for invalid_kwargs in (
        {"where": "nope > 1"},
        {"columns": ["nope"]},
        {"renames": {"nope": "x"}},
    ):
        with pytest.raises((ValueError, AnalysisException), match="nope"):
            export(series_df, str(tmp_path), **invalid_kwargs)


def test_external_readers_see_only_latest_export(spark, tmp_path):
    export(spark.range(3), str(tmp_path))
    folder = export(spark.range(3, 6), str(tmp_path))["parquet"].folder
    assert_same_rows(spark.read.parquet(folder), zip([3, 4, 5]))
    current_path = tmp_path / "parquet" / (tmp_path / "parquet/_CURRENT").read_text()
    assert_same_rows(pq.read_table(current_path), zip([3, 4, 5]))


def test_yearly_totals_are_partitioned_by_year(spark, lines, tmp_path):
    publish_yearly_totals(strict_series(lines), str(tmp_path))
    [partition_dir] = tmp_path.glob("*/year=2010")
    assert collect_rows(spark.read.parquet(str(partition_dir))) == [("FLAT", 0.1, 1)]


def test_merging_same_batch_twice_leaves_values_unchanged(spark, lines, tmp_path):
    releases = ReleaseTable(spark, f"{tmp_path}/releases")
    releases.merge(lines)
    initial_df = releases.read()
    releases.merge(lines)
    expected_columns = {"previous_value": col("value"), "action": lit("unchanged")}
    assert_same_rows(releases.read(), initial_df.withColumns(expected_columns))

    responses_df = create_df(spark, EDGE_CASE_ROWS["api_responses"], "api_responses")
    population = PopulationTable(spark, f"{tmp_path}/population")
    population.merge(responses_df)
    initial_df = population.read()
    population.merge(responses_df)
    assert_same_rows(population.read(), initial_df)


def test_command_line(spark, inputs, data_root, tmp_path, capsys):
    main(
        [
            "analyse",
            "--series",
            inputs[0],
            "--population",
            inputs[1],
            "--output",
            inputs[2],
        ]
    )
    assert "analytics complete|120.0" in capsys.readouterr().out

    dataset_args = ["--dataset", str(data_root / "sf0.001")]
    main(["query", "population_stats", *dataset_args, "--output", f"{tmp_path}/stats"])
    assert not Table(spark, f"{tmp_path}/stats").read().isEmpty()

    path_args = ["--buckets", f"{tmp_path}/buckets", "--output", f"{tmp_path}/run"]
    replay_args = [*dataset_args, *path_args, "--user-agent", "tests", "--recorded"]
    main(["land", *replay_args])
    landed_paths = sorted(tmp_path.glob("buckets/*/population.json"))
    main(["mirror", *replay_args, "--protect", "population.json"])
    assert list(tmp_path.glob("buckets/*/pr.data.0.Current"))
    assert landed_paths and landed_paths == sorted(
        tmp_path.glob("buckets/*/population.json")
    )
