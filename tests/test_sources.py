"""Tests for reading files and publishing outputs. All file contents are synthetic."""

import csv
import datetime as dt
import io
import random
from types import SimpleNamespace

import pytest

from fitloom import runtime
from fitloom.plans.census.records import ingest_census_files
from fitloom.plans.flu.analysis import monthly_visits_from_files
from fitloom.plans.sales.ingest import ingest_sales_files
from fitloom.plans.wine.quality import validate_wine_files, wine_data_validation
from fitloom.sources.csv import (
    read_csv_permissive,
    read_csv,
    read_csv_dialect,
    read_time_series,
)
from fitloom.sources.lines import read_lines
from fitloom.sources.outputs import OutputFolder
from tests.support import physical_plan


@pytest.fixture
def files(tmp_path):
    """Return a function that writes contents keyed by relative path and returns their directory."""

    def write_files(contents: dict[str, str | bytes]) -> str:
        for name, content in contents.items():
            path = tmp_path / "in put" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return str(tmp_path / "in put")

    return write_files


def test_sales_ingest_quarantines_invalid_lines_and_is_idempotent(
    spark, files, tmp_path
):
    lines = [
        "family,note,id,sale_date,store_nbr,sales,onpromotion",
        '" a,""b"" ",x,1,2017-01-01,1,2.5,0',
        '" a,""b"" ",x,2,2017-01-01,1,NaN,',
        "c,x,3,2017-01-01,1,1.0,-1",
        "c,x,4,2017-02-30,1,1.0,0",
        "c,x,5,2017-01-02,1,many,0",
        "c,x,6,2017-01-03,1",
        ",x,7,2017-01-04,1,1.0,0",
    ]
    input_dir = files({"sales.csv": "\n".join(lines)})
    output = OutputFolder(spark, str(tmp_path))
    for _ in range(2):
        panel_rows = ingest_sales_files(spark, input_dir, output.root).collect()
        assert panel_rows == [(1, ' a,"b" ', dt.date(2017, 1, 1), 2, None, None)]
    reasons = dict(output.read_table("quarantine").select("id", "reason").collect())
    schema_violations = dict.fromkeys([4, 5, 6], "breaks_schema")
    assert reasons == {
        3: "negative_onpromotion",
        **schema_violations,
        7: "missing_family",
    }


def test_sales_ingest_quarantines_unmatched_quote_and_keeps_control_characters(
    spark, files, tmp_path
):
    header = "id,sale_date,store_nbr,family,sales,onpromotion"
    lines = [
        f"{n},2017-01-01,{n},{'\x00' if n == 5 else 'TEA'},1.0,0" for n in range(1000)
    ]
    lines[10] = lines[10].replace("TEA", '"TEA')
    multiline_csv = f'{header}\n1,2017-01-01,1,"A\nB",1.0,0'
    input_dir = files({"a.csv": "\n".join([header, *lines]), "b.csv": multiline_csv})
    output = OutputFolder(spark, str(tmp_path / "out"))
    panel_df = ingest_sales_files(spark, f"{input_dir}/a.csv", output.root)
    assert dict(panel_df.groupBy("family").count().collect()) == {"TEA": 998, "\x00": 1}
    assert output.read_table("quarantine").select("malformed_line").collect() == [
        (lines[10],)
    ]
    assert ingest_sales_files(spark, f"{input_dir}/b.csv").first().family == "A\nB"


def test_csv_reader_parses_multiline_fields_across_splits_and_isolates_malformed_lines(
    spark, files
):
    rng = random.Random(0)
    fragments = ["\n", "\r\n", "\r", '"', ",", "a", "é ", '\n7,"x",y\n']
    values = ["".join(rng.choices(fragments, k=rng.randint(1, 4))) for _ in range(600)]
    rows = list(zip(range(300), values[::2], values[1::2], strict=True))
    rows += [(300, "long\n" * 400, "z")]
    malformed_lines = ['301,"open,x', '302,"again', '303,x,y,closed"']
    buffer = io.StringIO()
    csv.writer(buffer).writerows([("n", "a", "b"), *rows])
    mixed_lines = [
        "n,a,b",
        malformed_lines[0],
        "304,p,q",
        malformed_lines[1],
        '305,"p\nq",r',
        malformed_lines[2],
    ]
    input_dir = files({"a.csv": buffer.getvalue(), "b.csv": "\n".join(mixed_lines)})
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    parsed_df = read_csv_permissive(
        small_split_session, input_dir, "n int, a string, b string"
    )
    assert parsed_df.rdd.getNumPartitions() > 4
    records = sorted(parsed_df.collect())
    assert [
        row.malformed_line for row in records if row.malformed_line
    ] == malformed_lines
    expected = [*rows, (304, "p", "q"), (305, "p\nq", "r")]
    assert [row[:3] for row in records if not row.malformed_line] == expected


def test_ambiguous_opening_and_closing_quotes_are_paired_in_order(spark, files):
    input_dir = files(
        {"a.csv": "text\n" + "".join(f'"\n{n}\n"\nplain\n' for n in range(3))}
    )
    expected = [f"\n{n}\n" for n in range(3)] + ["plain"] * 3
    assert sorted(row.text for row in read_csv(spark, input_dir).collect()) == expected


def test_wine_lines_with_wrong_field_count_fail_validation(spark, files, tmp_path):
    lines = [
        "a header",
        "7.5" + ",0.5" * 11,
        "7.6" + ",0.6" * 11,
        "7,5" + ",0.5" * 11,
        "7.5,0.5",
    ]
    output = OutputFolder(spark, str(tmp_path / "out"))
    report_df = validate_wine_files(
        spark, files({"wine.csv": "\n".join(lines)}), output.root
    )
    assert report_df.where("NOT passed").select("rule", "violations").collect() == [
        ("row_count", 2)
    ]
    assert (
        sorted(row[0] for row in output.read_table("quarantine").collect()) == lines[3:]
    )
    assert not output.read_table("verdict").first().passed


def test_date_parts_are_resolved_by_name_and_invalid_dates_quarantined(
    spark, files, tmp_path
):
    lines = [
        "2016,1,2,7,10",
        "2016,8,2,7,20",
        "2016,30,2,7,99",
        "2016,x,2,7,99",
        "2016,,2,7,99",
    ]
    input_dir = files(
        {"flu.csv": "\n".join(["Year,Day,Month,region_id,flu_visits", *lines])}
    )
    output = OutputFolder(spark, str(tmp_path / "out"))
    monthly_visits = monthly_visits_from_files(spark, input_dir, output.root).collect()
    assert monthly_visits == [(7, dt.date(2016, 2, 1), 2, 15.0)]
    assert output.read_table("quarantine").count() == 3


def test_wine_type_errors_are_reported_with_all_other_rules(
    spark, files, tiny_dir, tmp_path
):
    def collect_violations(report_df) -> dict:
        return {
            (row.rule, row.column_name): row.violations for row in report_df.collect()
        }

    lines = ["a header", "7.5" + ",0.5" * 11, "sour" + ",0.7" * 11, "99" + ",0.6" * 11]
    violations = collect_violations(
        validate_wine_files(spark, files({"wine.csv": "\n".join(lines)}))
    )
    failed_rules = {
        rule: n
        for (rule, column), n in violations.items()
        if n and column == "fixed_acidity"
    }
    assert len(violations) == 19 and sum(violations.values()) == 3
    assert failed_rules == {"type": 1, "range": 1, "not_null": 1}

    samples_df = spark.read.parquet(f"{tiny_dir}/wine_samples.parquet")
    mistyped_df = samples_df.withColumn(
        "citric_acid", samples_df.citric_acid.cast("string")
    )
    mistyped_df.write.parquet(str(tmp_path / "wine_samples.parquet"))
    violations = collect_violations(wine_data_validation(spark, str(tmp_path)))
    assert len(violations) == 19 and violations["type", "fixed_acidity"] == 0
    assert (
        violations["type", "citric_acid"]
        == mistyped_df.dropna(subset="citric_acid").count()
    )


def test_reads_padded_latin1_csv_with_leading_comment(spark, files):
    input_dir = files({"a.csv": "| a note\n rosé ,  1\n?, ?\n".encode("latin-1")})
    df = read_csv_dialect(
        spark, input_dir, "style string, n int", "?", "ISO-8859-1", True
    )
    assert df.collect() == [("rosé", 1), (None, None)]


def test_time_series_dates_are_parsed_from_single_column_or_date_parts(spark, files):
    input_dir = files({"a.csv": "Y,M,D,when,v\n2016,2,29,2016-03-06,1.5\n"})
    assert read_time_series(spark, input_dir, "when", "week").first().when == dt.date(
        2016, 2, 29
    )
    from_parts_df = read_time_series(
        spark, input_dir, "month", "month", date_parts=["Y", "M", "D"]
    )
    assert from_parts_df.select("month", "v").first() == (dt.date(2016, 2, 1), 1.5)


def test_line_numbers_are_correct_across_file_splits(spark, files, many_partitions):
    content = "".join(f"{number}\n" for number in range(1, 501))
    input_dir = files({"b.txt": content, "a.txt": content})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        lines_df = read_lines(spark, input_dir)
        assert "Exchange hash" not in physical_plan(lines_df)
        assert read_csv(spark, f"{input_dir}/a.txt", "n int").rdd.getNumPartitions() > 4
        lines_pdf = lines_df.toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (lines_pdf.line_no == lines_pdf.raw_line.astype(int)).all() and len(
        lines_pdf
    ) == 1000
    assert (
        lines_pdf.line_id == lines_pdf.line_no + 500 * (lines_pdf.file_name == "b.txt")
    ).all()


def test_census_ingest_skips_first_line_of_test_files_only(spark, files):
    record = "30, Company, 1, Primary, 2, Wed, Clerk, Wife, Group-K, Female, 0, 0, 40, Isles, >50K"
    input_dir = files(
        {"train_latest.csv": f"{record}\ncut, short\n", "held": f"{record}\n{record}"}
    )
    parsed_df = ingest_census_files(
        spark, f"{input_dir}/train_latest.csv", test_path=f"{input_dir}/held"
    )
    expected = [
        (1, "train", "ok", 1),
        (2, "train", "bad_width", None),
        (4, "test", "ok", 1),
    ]
    assert (
        sorted(parsed_df.select("line_id", "dataset", "status", "label").collect())
        == expected
    )


def test_interrupted_write_is_not_published(spark, tmp_path):
    def write_and_fail(path: str) -> None:
        spark.range(1).write.parquet(path)
        raise InterruptedError

    output = OutputFolder(spark, str(tmp_path))
    assert output.latest("ids") is None
    output.write_table("ids", spark.range(2))
    with pytest.raises(InterruptedError):
        output.publish("ids", write_and_fail)
    assert output.read_table("ids").count() == 2
    output.write_table("ids", spark.range(3))
    assert output.read_table("ids").count() == 3


def test_multiple_outputs_are_published_atomically(spark, tmp_path):
    def write_outputs(n_rows: int, interrupt: bool = False) -> None:
        with OutputFolder(spark, str(tmp_path)).together() as output:
            output.write_table("model", spark.range(n_rows))
            if interrupt:
                raise InterruptedError
            output.write_table("answers", spark.range(n_rows))

    reader = OutputFolder(spark, str(tmp_path))
    with pytest.raises(InterruptedError):
        write_outputs(1, interrupt=True)
    assert reader.latest("model") is reader.latest("answers") is None
    write_outputs(2)
    assert [reader.require(name)[-6:] for name in ("model", "answers")] == [
        "000002"
    ] * 2
    with pytest.raises(InterruptedError):
        write_outputs(3, interrupt=True)
    assert reader.read_table("model").count() == 2


def test_cluster_requires_configured_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        context.setCheckpointDir = lambda path: setattr(context, "checkpoints", path)
        return SimpleNamespace(sparkContext=context, conf=conf)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(make_cluster_session({}))
    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert (
        runtime.get_checkpoint_dir(session)
        == session.sparkContext.checkpoints
        == "hdfs:///shared"
    )
