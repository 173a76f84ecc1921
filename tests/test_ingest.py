"""Ingestion of CSV files without a schema or header. The edge-case values are synthetic."""

import csv
import io
import math
import re
from datetime import datetime

import pytest

from foresift.operators.inference import infer_types
from foresift.plans import ingest
from foresift.sources.inputs import Inputs
from foresift.sources.store import TableStore
from tests.support import assert_rows_equal, read_table_rows

SAMPLE_COLUMNS_BY_TYPE = {
    "bigint": [["+7", "-0", "007", None], [str(2**63 - 1), str(-(2**63))]],
    "double": [["1", "1.4e9", ".5", "5.", "-1E-3"], [str(2**63)]],
    "boolean": [["TRUE", "false", None]],
    "string": [
        [None],
        ["1", "true"],
        *zip("5,000 NA NaN 1e999 ١ 1d 0x1 t . -".split()),
        [" 1"],
    ],
}


def reference_infer_type(values):
    def is_decimal(value):
        match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII)
        return match and math.isfinite(float(value))

    checks = {
        "bigint": lambda text: re.fullmatch("[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63,
        "double": is_decimal,
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    return next(
        (dtype for dtype in checks if values and all(map(checks[dtype], values))),
        "string",
    )


@pytest.fixture
def splitting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 8_000)
    return session


def test_infers_first_type_matching_all_column_values(spark):
    cases = [
        (dtype, list(values))
        for dtype in SAMPLE_COLUMNS_BY_TYPE
        for values in SAMPLE_COLUMNS_BY_TYPE[dtype]
    ]
    rows = [[(values * 5)[n] for _, values in cases] for n in range(5)]
    schema = ", ".join(f"`c.{n}` string" for n in range(len(cases)))
    typed_df, _ = infer_types(spark.createDataFrame(rows, schema))
    assert [dtype for _, dtype in typed_df.dtypes] == [dtype for dtype, _ in cases]
    assert typed_df.collect()[0][:7] == (7, 2**63 - 1, 1.0, 2.0**63, True, None, "1")


def test_inferred_columns_match_csv_module_reference(spark, sample_dir, tmp_path):
    files = sorted(
        read_table_rows(sample_dir, "source_files"), key=lambda file: file["file_path"]
    )
    texts = (
        file["file_bytes"].decode()
        for file in files
        if file["folder"] == "campaign_csv"
    )
    tables = [
        list(filter(None, csv.reader(io.StringIO(text, newline="")))) for text in texts
    ]
    records = [record for table in tables for record in table[1:]]
    expected = []
    for index, name in enumerate(next(filter(None, tables))[0]):
        values = [
            record[index] for record in records if "".join(record[index : index + 1])
        ]
        numbers = (
            list(map(float, values))
            if reference_infer_type(values) in ("bigint", "double")
            else [None]
        )
        counts = len(records), len(records) - len(values)
        expected.append(
            (
                index + 1,
                name,
                reference_infer_type(values),
                *counts,
                min(numbers),
                max(numbers),
            )
        )
    assert_rows_equal(
        ingest.csv_inferred_ingest(spark, sample_dir, str(tmp_path)), expected
    )
    stored_df = TableStore(spark, f"{tmp_path}/records").read()
    assert (stored_df.dtypes, stored_df.count()) == (
        [row[1:3] for row in expected],
        len(records),
    )


def test_value_in_last_row_widens_type_and_fields_match_by_position(
    splitting, tmp_path
):
    (input_dir := tmp_path / "in").mkdir()
    (input_dir / "a").write_text("")
    (input_dir / "b").write_text(
        '\n"n,1",x,X,\n' + "".join(f"{n},{n},{n}\n" for n in range(3_000))
    )
    (input_dir / "c").write_text('other,names\n-1\n1,2.5,"N\nA",,surplus')
    report_df = ingest.csv_inferred_ingest(
        splitting, Inputs(files=str(input_dir)), f"{tmp_path}/out"
    )
    expected = [
        (1, "n,1", "bigint", 3_002, 0, -1.0, 2_999.0),
        (2, "x", "double", 3_002, 1, 0.0, 2_999.0),
        (3, "X", "string", 3_002, 1, None, None),
        (4, "", "string", 3_002, 3_002, None, None),
    ]
    assert_rows_equal(report_df, expected)
    stored_df = TableStore(splitting, f"{tmp_path}/out/records").read()
    assert stored_df.columns == ["n,1", "x_2", "X_3", "_4"]
    assert_rows_equal(stored_df.filter("x_2 = 2.5"), [(1, 2.5, "N\nA", None)])


def test_files_without_header_have_no_columns(spark, tmp_path):
    (tmp_path / "blank").write_text("\n\n")
    assert (
        ingest.csv_inferred_ingest(spark, Inputs(files=str(tmp_path))).collect() == []
    )


def test_large_news_file_is_ingested_by_multiple_tasks(splitting, tmp_path):
    fields_by_line = {
        "#a, b\t,2018-02-28 23:59:59": ("#a", " b\t", "2018-02-28 23:59:59"),
        '"x, ""y""\\",c:\\d,2018-02-29 00:00:00': (
            'x, "y"\\',
            "c:\\d",
            "2018-02-29 00:00:00",
        ),
        ",,": (None, None, None),
        'NA,"",0000-00-00 00:00:00\r': ("NA", None, "0000-00-00 00:00:00"),
        "t,b,2018-02-28 23:59": ("t", "b", "2018-02-28 23:59"),
        "t,b,2018-02-28 24:00:00": ("t", "b", "2018-02-28 24:00:00"),
    }
    (tmp_path / "news.csv").write_bytes("\n".join([*fields_by_line] * 300).encode())
    news_df = ingest.news_csv_ingest(
        splitting, f"{tmp_path}/news.csv", f"{tmp_path}/out"
    )
    timestamps = [datetime(2018, 2, 28, 23, 59, 59)] + [None] * 5
    assert_rows_equal(
        news_df,
        [(*row, ts) for row, ts in zip(fields_by_line.values(), timestamps)] * 300,
    )
    assert len(news_df.inputFiles()) > 3
