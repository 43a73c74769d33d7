"""Tests for CSV reading and writing. All records are synthetic; many are deliberately malformed."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from deckwash.functions.csv_fields import MISSING_TOKENS
from deckwash.sources import csv_documents, csv_lines, csv_profiles, files
from deckwash.sources.csv_headers import HeaderRule
from tests.helpers import NAN, assert_same_rows, physical_plan, values

SCHEMA = StructType().add("n", LongType()).add("s", StringType()).add("x", DoubleType())
LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def parse(table, lines, schema=SCHEMA):
    rows = [("f", line_no, line) for line_no, line in enumerate(lines, start=2)]
    return (
        csv_lines.parse_lines(table(LINES_SCHEMA, rows), schema)
        .orderBy("line_no")
        .collect()
    )


def as_documents(table, texts):
    return table("file bigint, csv_text string", enumerate(texts))


def split(table, texts):
    return csv_documents.split_documents(as_documents(table, texts))


def fields_by_brute_force(line):
    """Split a line into fields character by character, returning None for invalid quoting."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted":
            fields[-1] += char
        elif char == ",":
            state, fields = "start", [*fields, ""]
        elif char == '"' and state != "plain":
            state, fields[-1] = "quoted", fields[-1] + '"' * (state == "closed")
        elif char == '"' or state == "closed":
            return None
        else:
            state, fields[-1] = "plain", fields[-1] + char
    return None if state == "quoted" else fields


def make_edge_case_texts(count):
    rng = random.Random(4)
    tokens = [
        *'a,"\\ \t\n\r#\0',
        "\r\n",
        "\N{SHIP}",
        "\N{LINE SEPARATOR}",
        BYTE_ORDER_MARK,
    ]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(count)]


def test_parses_valid_lines(table):
    cases = {
        '1,"Doe, Miss. A ""B""",2.5': (1, 'Doe, Miss. A "B"', 2.5),
        ' +7 , padded ," 1e3"': (7, " padded ", 1000.0),
        "-9223372036854775808,#a\\,.5": (-(2**63), "#a\\", 0.5),
        '007,"",5.': (7, None, 5.0),
        "1,na": (1, "na", None),
        ",,": (None, None, None),
        '1,"' + '""' * 100_000 + '",': (1, '"' * 100_000, None),
    }
    parsed = parse(table, cases)
    assert [(row.n, row.s, row.x) for row in parsed] == list(cases.values())
    assert {row.reason for row in parsed} == {None}


def test_missing_tokens_parse_as_null_regardless_of_type_or_quoting(table):
    parsed = parse(table, [f'{token},"{token}",{token}' for token in MISSING_TOKENS])
    assert [(row.n, row.s, row.x, row.reason) for row in parsed] == [(None,) * 4] * 18


def test_rejected_lines_report_first_matching_reason(table):
    cases = {
        '1,"open,2': ("bad_quoting", None),
        '1,in"side,2': ("bad_quoting", None),
        'x,"a" ,2,3': ("bad_quoting", None),
        "x,a,2,": ("too_many_fields", None),
        "1.5,a,x": ("bad_number", "n"),
        "9223372036854775808,a,1": ("bad_number", "n"),
        "\N{ARABIC-INDIC DIGIT ONE},a,1": ("bad_number", "n"),
        "\t": ("bad_number", "n"),
    }
    for number in ["7.5d", "Infinity", "1e999", "0x1p3", ".", " ", " NA", "1\t", "1_0"]:
        cases[f"1,a,{number}"] = ("bad_number", "x")
    assert [(row.reason, row.bad_column) for row in parse(table, cases)] == list(
        cases.values()
    )


def test_headers_and_blank_lines_are_skipped(table):
    lines = table(
        LINES_SCHEMA,
        [("f", 1, 'any"thing'), ("f", 2, ""), ("f", 3, "   "), ("f", 4, "1")],
    )
    assert values(csv_lines.parse_lines(lines, SCHEMA), "line_no") == [4]


def test_random_lines_match_reference_parser(table):
    rng = random.Random(2)
    lines = ["".join(rng.choices('a,""\\', k=rng.randint(1, 9))) for _ in range(3_000)]
    string_schema = StructType.fromDDL("a string, b string, c string")
    for line, row in zip(lines, parse(table, lines, string_schema), strict=True):
        fields = fields_by_brute_force(line)
        if fields is None or len(fields) > 3:
            assert row.reason == (
                "bad_quoting" if fields is None else "too_many_fields"
            ), line
        else:
            expected = [field or None for field in [*fields, "", ""][:3]]
            assert [row.reason, row.a, row.b, row.c] == [None, *expected], line


@pytest.mark.parametrize("rule", [None, HeaderRule()])
def test_line_numbers_continue_across_file_splits(spark, tmp_path, out, rule):
    lines = [
        "N,s,x",
        *("" if line_no % 3 == 0 else str(line_no) for line_no in range(2, 5_001)),
    ]
    (tmp_path / "big.csv").write_bytes("\r\n".join([*lines, "x", ""]).encode())
    (tmp_path / "small.csv").write_bytes(f"{BYTE_ORDER_MARK}n,s,x\n2".encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1_000)
    try:
        actual = csv_lines.load_files(
            spark, f"{tmp_path}/*.csv", SCHEMA, out, rule
        ).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [("big.csv", int(n), int(n)) for n in lines[1:] if n] + [
        ("small.csv", 2, 2)
    ]
    assert_same_rows(
        [(Path(row.file_name).name, row.line_no, row.n) for row in actual], expected
    )
    assert values(spark.read.parquet(out), "line_no") == [5_001]


def test_load_lines_quarantines_rejected_lines(spark, table, out):
    lines = table(LINES_SCHEMA, [("f", 2, "1,a,2"), ("f", 3, "x")])
    assert csv_lines.load_lines(lines, SCHEMA, out).collect() == [("f", 2, 1, "a", 2.0)]
    assert spark.read.parquet(out).collect() == [("f", 3, "x", "bad_number", "n")]


def test_header_must_name_each_required_column_once(spark, table, out, any_table_size):
    texts = {
        "good": [
            f'{BYTE_ORDER_MARK}X,other,other,"_n_",Text',
            "2.5,,,1,a",
            "x,,,1",
            "1,,,2,3,4",
        ],
        "absent": ["n,s", "1,a"],
        "twice": ["n,N,s,x", "1,1,a,2"],
        "spaced": ["n, s,x"],
        "open": ['n,s,"x', "1"],
    }
    rows = [
        (name, n, line)
        for name, lines in texts.items()
        for n, line in enumerate(lines, 1)
    ]
    lines = table(LINES_SCHEMA, [*rows, ("headless", 2, "1")])
    rule = HeaderRule({"text": "s"}, ["x"])
    valid_df = csv_lines.load_lines(lines, SCHEMA, out, rule)
    assert_same_rows(
        valid_df.collect(), [("good", 2, 1, "a", 2.5), ("absent", 2, 1, "a", None)]
    )
    assert_same_rows(
        spark.read.parquet(out).drop("line_text").collect(),
        [
            ("good", 3, "bad_number", "x"),
            ("good", 4, "too_many_fields", None),
            *(("twice", n, "repeated_column", "n") for n in (1, 2)),
            ("spaced", 1, "missing_column", "s"),
            *(("open", n, "bad_header", None) for n in (1, 2)),
            ("headless", 2, "no_header", None),
        ],
    )


def test_split_documents_scans_source_once(spark, small_data):
    documents = files.read_table(spark, small_data, "manifest_files")
    assert (
        physical_plan(csv_documents.split_documents(documents)).count("FileScan ") == 1
    )


def test_invalid_documents_are_reported_and_not_profiled(table):
    cases = {
        "": "no_record",
        f"{BYTE_ORDER_MARK}\r\n  \n": "no_record",
        'a,b\n1,"cut off\n2,3': "bad_quoting",
        'a,b\n1,"x"\r2': "bad_quoting",
        "a,b\n1,2,": "too_many_fields",
        'a,"a"\n1,2': "repeated_header",
        'a,a\n1,2,3\n"': "bad_quoting",
    }
    invalid_df = csv_documents.get_invalid_documents(
        split(table, [*cases, "a,A,NA,\n1"])
    )
    assert sorted(invalid_df.collect()) == list(enumerate(cases.values()))
    assert csv_profiles.infer_column_types(split(table, cases)).isEmpty()


def test_types_are_inferred_from_all_values(table):
    text = "\nwhole,gap,huge,word,NA,short\n1,1,1,1,,1\n\n 2 ,NA,9223372036854775808,x,null\n"
    assert_same_rows(
        csv_profiles.infer_column_types(split(table, [text, "only,header"])).collect(),
        [
            (0, 1, "whole", "bigint", 2, 0),
            (0, 2, "gap", "double", 2, 1),
            (0, 3, "huge", "double", 2, 0),
            (0, 4, "word", "string", 2, 0),
            (0, 5, "NA", "double", 2, 2),
            (0, 6, "short", "double", 2, 1),
            (1, 1, "only", "string", 0, 0),
            (1, 2, "header", "string", 0, 0),
        ],
    )


@pytest.mark.parametrize("piece", [7, csv_documents.RECORDS_PER_PIECE])
def test_loads_any_column_order_quoting_and_line_ending(table, out, monkeypatch, piece):
    monkeypatch.setattr(csv_documents, "RECORDS_PER_PIECE", piece)
    records = [
        {"n": n, "s": text, "x": n / 4}
        for n, text in enumerate(make_edge_case_texts(300))
    ]

    def render_csv(header, **dialect):
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, header, **dialect)
        writer.writeheader()
        writer.writerows(records)
        return buffer.getvalue()

    texts = [
        BYTE_ORDER_MARK + render_csv(["n", "s", "x"], lineterminator="\r\n"),
        render_csv(
            ["x", "extra", "n", "s"], lineterminator="\n", quoting=csv.QUOTE_ALL
        ),
    ]
    expected = [(file, r["n"] + 1, *r.values(), 0) for file in (0, 1) for r in records]
    actual_df = csv_documents.load_documents(as_documents(table, texts), SCHEMA, out)
    assert_same_rows(actual_df.collect(), expected)


def test_missing_and_unparseable_fields_are_null(spark, tmp_path, out):
    (tmp_path / "good.csv").write_text("x,n\nabc,1.5\n2\n")
    (tmp_path / "bad.csv").write_text('x\n"')
    documents = csv_documents.read_documents(spark, f"{tmp_path}/*.csv")
    records = csv_documents.load_documents(documents, SCHEMA, out).drop("file_name")
    assert records.collect() == [(1, None, None, None, 2), (2, None, None, 2.0, 0)]
    assert values(spark.read.parquet(out), "fault") == ["bad_quoting"]


def test_csv_round_trips_through_spark_and_stdlib_readers(spark, table, out):
    texts = [*make_edge_case_texts(2_000), "x" * 50_000]
    rows = [(n, text, (n + 0.1) ** 7 / 3e9) for n, text in enumerate(texts)]
    files.write_csv(table(SCHEMA, rows).repartition(3), out)
    assert sorted(files.read_csv(spark, out, SCHEMA).collect()) == rows

    stdlib_rows = []
    for part in Path(out).glob("*.csv"):
        with part.open(encoding="utf-8", newline="") as handle:
            header, *records = csv.reader(handle, strict=True)
        assert header == ["n", "s", "x"]
        stdlib_rows += [(int(n), s, float(x)) for n, s, x in records]
    assert sorted(stdlib_rows) == rows


def test_missing_values_are_written_as_empty_fields(spark, table, out):
    files.write_csv(
        table(SCHEMA, [(None, None, NAN), (1, "", None), (2, "NA", 1.0)]), out
    )
    (part,) = Path(out).glob("*.csv")
    assert part.read_text() == "n,s,x\n,,\n1,,\n2,NA,1.0\n"
    expected = [(None, None, None), (1, None, None), (2, None, 1.0)]
    assert files.read_csv(spark, out, SCHEMA).collect() == expected


def test_read_csv_infers_schema_when_omitted(spark, tmp_path):
    (tmp_path / "in.csv").write_bytes(b"id,a.b,code\r\n1,NA,7\r\n2,3,7b\r\n")
    inferred = files.read_csv(spark, str(tmp_path))
    assert inferred.dtypes == [("id", "bigint"), ("a.b", "double"), ("code", "string")]
    assert inferred.collect() == [(1, None, "7"), (2, 3.0, "7b")]


def test_write_json_preserves_nested_nulls(spark, out):
    df = spark.sql(
        "SELECT map('a', struct(1.5D AS low, double(NULL) AS high)) AS bounds"
    )
    assert files.write_json(df, out).collect() == df.collect()
    assert '"high":null' in "".join(
        part.read_text() for part in Path(out).glob("*.json")
    )


def test_write_overwrites_previous_output(spark, table, out):
    files.write_csv(table(SCHEMA, [(1, "old", 1.0)]), out)
    files.write_csv(table(SCHEMA, [(2, "new", 2.0)]), out)
    assert files.read_csv(spark, out, SCHEMA).collect() == [(2, "new", 2.0)]


def test_write_refuses_to_overwrite_unrelated_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        files.write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_profile_counts_values_without_expand_operator(table):
    text = f"n,x,s\n030,0.0,030\n30,-0.0,30\n{2**53},1e1,a\n{2**53 + 1},10,b\n-0,,a\n0,2.5,\n"
    records = csv_documents.split_documents(
        table("file_id long, csv_text string", [(1, text)])
    )
    report = csv_profiles.profile_columns(records)
    assert "Expand" not in physical_plan(report)
    assert_same_rows(
        report.select(
            "dtype", "unique_values", "missing_count", "example_value"
        ).collect(),
        [("bigint", 4, 0, "30"), ("double", 3, 1, "0.0"), ("string", 4, 1, "030")],
    )
