"""Raw file readers. Malformed inputs are deliberately corrupted for these tests."""

import csv
import io
import json
import os
import random
import re
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from foresift.plans import campaign_text, catalog, ingest
from foresift.sources import delimited
from foresift.sources.delimited import read_csv, write_csv
from foresift.sources.inputs import Inputs, load_files, load_stop_words, load_table
from foresift.sources.records import split_into_records
from foresift.sources.store import TableStore
from tests.support import assert_rows_equal, get_physical_plan, read_table_rows

CAMPAIGN_HEADER = ",".join(ingest.CAMPAIGN_FIELDS)


@pytest.fixture
def folder(tmp_path):
    def write_files(**files: str) -> str:
        (tmp_path / "in").mkdir()
        for name, text in files.items():
            (tmp_path / "in" / name).write_bytes(text.encode())
        return f"{tmp_path}/in"

    return write_files


def read_source_file_texts(data_dir, folder_name):
    files = (
        row
        for row in read_table_rows(data_dir, "source_files")
        if row["folder"] == folder_name
    )
    return [
        (row["file_path"], row["file_bytes"].decode(errors="replace")) for row in files
    ]


def test_campaign_ingest_matches_csv_module_reference(spark, sample_dir, tmp_path):
    valid_pattern = r".+\0(-?[\d.]+)?\0(-?\d+)?\0(-?\d+)?\0(-?\d+)?\0(-?\d+)?\0[01]?"
    expected, n_invalid = [], 0
    for path, text in read_source_file_texts(sample_dir, "campaign_csv"):
        for fields in list(filter(None, csv.reader(io.StringIO(text, newline=""))))[1:]:
            joined_fields = "\0".join(fields[:1] + fields[3:4] + fields[8:])
            if len(fields) != 13 or not re.fullmatch(valid_pattern, joined_fields):
                n_invalid += 1
                continue
            row = [field or None for field in fields]
            row[3], row[12] = row[3] and float(row[3]), row[12] and int(row[12])
            row[5] = {"true": True, "false": False}.get(fields[5].lower())
            row[8:12] = [
                ts and datetime.fromtimestamp(int(ts), UTC) for ts in row[8:12]
            ]
            expected.append((path, *row))
    assert_rows_equal(
        ingest.campaign_csv_ingest(spark, sample_dir, str(tmp_path)), expected
    )
    assert TableStore(spark, f"{tmp_path}/quarantine").read().count() == n_invalid > 0


@pytest.mark.parametrize("line_bits", [0, 6])
def test_only_malformed_records_are_quarantined_and_reruns_are_idempotent(
    spark, folder, tmp_path, monkeypatch, line_bits
):
    monkeypatch.setattr("foresift.sources.records.BLOCK_LINE_BITS", line_bits)
    padding = ",,,,,,,,,"
    records = [
        f'a,"x, ""y""\r\nz\\", NA ,1.5{padding}1',
        f'b,"never closed,d,1{padding}0',
        f'#c,5" disk,"",{padding}',
        f'd,n,d,"1,000"{padding}0',
        f",n,d,1{padding}0",
        f"e,n,d,1{padding}2",
        f"f,n,d,1{padding}0,",
        "",
        " ",
    ]
    source = Inputs(files=folder(a="\r\n".join([CAMPAIGN_HEADER, *records]), empty=""))
    for _ in range(2):
        campaigns_df = ingest.campaign_csv_ingest(spark, source, f"{tmp_path}/out")
    expected = [("a", 'x, "y"\r\nz\\', " NA "), ("#c", '5" disk', None)]
    assert_rows_equal(
        campaigns_df.select("project_id", "name", "description"), expected
    )
    expected_errors = ["goal", "project_id", "final_status", *["number of fields"] * 3]
    assert_rows_equal(
        TableStore(spark, f"{tmp_path}/out/quarantine").read().select("fault"),
        zip(expected_errors),
    )


def test_raw_and_packed_files_yield_same_records(spark, sample_dir, folder):
    texts = {
        path.split("/")[1]: text
        for path, text in read_source_file_texts(sample_dir, "campaign_csv")
    }
    packed_df = split_into_records(load_files(spark, sample_dir, "campaign_csv")).drop(
        "file_path"
    )
    assert_rows_equal(
        delimited.read_records(spark, folder(**texts)).drop("file_path"), packed_df
    )


def test_large_file_is_read_by_multiple_tasks(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    input_dir = folder(export="id\r\n" + "".join(f"{n}\r\n" for n in range(3_000)))
    scans = [
        catalog.catalog_csv_scan(session, Inputs(files=input_dir), ["id"]).filter(
            "id != 'id'"
        ),
        read_csv(session, input_dir, "id string", multi_line=False),
        delimited.read_headerless(session, input_dir, ["id"]).filter("id != 'id'"),
    ]
    for scan_df in scans:
        ids, partition_ids = zip(
            *scan_df.select("id", F.spark_partition_id()).collect()
        )
        assert (
            sorted(map(int, ids)) == list(range(3_000)) and len(set(partition_ids)) > 3
        )


def test_multiline_csv_is_read_by_multiple_tasks(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    rows = [(n, 'a,"b"\n\n' * (700 if n == 7 else n % 4) + "c") for n in range(400)]
    csv.writer(buffer := io.StringIO()).writerows([("id", "note"), *rows])
    input_dir = folder(export=buffer.getvalue())
    records_df = delimited.read_records(session, input_dir).filter("not is_first")
    parsed_df = delimited.parse_csv_fields(records_df, ["id", "note"]).select(
        F.col("id").cast("int"), "note"
    )
    explicit_schema_df = read_csv(session, input_dir, "id int, note string")
    assert_rows_equal(explicit_schema_df.collect(), rows)
    final_plan = get_physical_plan(explicit_schema_df).split("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 1 and not re.search(
        "Python|Arrow", final_plan
    )
    for scan_df in (read_csv(session, input_dir), explicit_schema_df, parsed_df):
        actual = scan_df.select("*", F.spark_partition_id()).collect()
        assert sorted(row[:2] for row in actual) == rows
        assert max(Counter(row[2] for row in actual).values()) < len(rows) / 3


@pytest.mark.parametrize(
    "split_bytes, line_bits, n_files, n_marks",
    [(16, 6, 6, 50), (1 << 28, 1, 300, 50), (1_500, 6, 40, 1_500)],
)
def test_unbalanced_quotes_parse_independently_of_split_boundaries(
    spark, folder, monkeypatch, split_bytes, line_bits, n_files, n_marks
):
    monkeypatch.setattr("foresift.sources.records.BLOCK_LINE_BITS", line_bits)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    # Synthetic fuzz input: random sequences of the characters that affect CSV parsing.
    tokens = ['"', '""', ',"', '",', "\n", "\n", "\r\n", "ab"]
    texts = {
        f"f{n}": "".join(random.Random(n).choices(tokens, k=n_marks))
        for n in range(n_files)
    }
    texts["late"] = "\n" * 20 + '"' + "h\n" * 20 + '"\n"open\n' + "x\n" * 10
    files = [(f"in/{name}", text.encode()) for name, text in texts.items()]
    packed_df = spark.createDataFrame(files, "file_path string, file_bytes binary")
    records_df = delimited.read_records(session, folder(**texts))
    assert_rows_equal(records_df, split_into_records(packed_df))


def test_quote_state_propagates_across_ambiguous_lines(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    records = {
        str(n_lines): '"\n' + "x\n" * n_lines + '"'
        for n_lines in (0, 1, 30, 62, 63, 150)
    }
    input_dir = folder(**{name: f"{record}\n" * 9 for name, record in records.items()})
    expected = [
        (f"in/{name}", records[name], n == 0) for name in records for n in range(9)
    ]
    assert_rows_equal(delimited.read_records(session, input_dir), expected)


@pytest.mark.parametrize(
    "split, refusal", [("1m", "FAILED_READ_FILE"), ("4b", "header differs")]
)
def test_keeps_blank_and_header_like_records_and_rejects_mismatched_headers(
    spark, folder, split, refusal
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    input_dir = folder(a="id,x\n \nid,x\n#1,2,3\n", b="x,id\n1,2\n", c="id,x\r1,2\r")
    assert_rows_equal(
        read_csv(spark, f"{input_dir}/a"), [(" ", None), ("id", "x"), ("#1", "2")]
    )
    assert_rows_equal(read_csv(spark, f"{input_dir}/c"), [(1, 2)])
    with pytest.raises(Exception, match=refusal):
        read_csv(spark, f"{input_dir}/[ab]").collect()


def test_hidden_files_are_read_with_original_names(spark, folder):
    input_dir = folder(**{"_a 1%.csv": "1", ".b": "2", "copy": "3"})
    os.mkdir(f"{input_dir}/_temporary")
    lines_df = catalog.catalog_csv_scan(spark, Inputs(files=input_dir), ["id"])
    assert_rows_equal(
        lines_df, [("in/_a 1%.csv", "1"), ("in/.b", "2"), ("in/copy", "3")]
    )


def reference_parse_fields(line):
    matches = re.findall(r'(?:"((?:\\"|[^"])*)"|([^;]*));', line + ";" * 6)
    return [
        quoted.replace('\\"', '"') or unquoted or None
        for quoted, unquoted in matches[:6]
    ]


def test_parses_packed_catalog_lines(spark, sample_dir):
    expected = [
        (path, *reference_parse_fields(line))
        for path, text in read_source_file_texts(sample_dir, "catalog_csv")
        for line in filter(None, re.split(r"\r?\n", text))
    ]
    assert_rows_equal(catalog.catalog_csv_scan(spark, sample_dir), expected)


def test_parses_ragged_catalog_lines(spark, folder):
    lines = [
        '1; a ;;5" x',
        '#2;"b;\\"c\\"";"";d\\e;"f\\g";h;i;j',
        ";",
        r'"a\\b";c\\d;e\"f',
    ]
    input_dir = folder(export="\r\n\n".join(lines))
    expected = [reference_parse_fields(line) for line in lines]
    assert_rows_equal(
        catalog.catalog_csv_scan(spark, Inputs(files=input_dir)).drop("file_path"),
        expected,
    )
    products_df = load_table(spark, Inputs(catalog=input_dir), "catalog_products")
    assert_rows_equal(products_df.drop("medium_image", "exported_at"), expected)


def test_malformed_json_file_is_rejected_entirely(spark, folder, tmp_path):
    record = '{"Name": "Aç!", "Other": [1]}'
    malformed = {
        "cut": f"[{record}, {{",
        "lone": record,
        "trailing": f"[{record}] x",
        "mixed": f"[{record}, 1]",
    }
    malformed["_spliced"] = f'[{record}],"x":1'
    input_dir = folder(good=f"[\n{record}\n]\n", none="[]", blank="", **malformed)
    names_df = catalog.catalog_name_cleaning_job(
        spark, Inputs(files=input_dir), f"{tmp_path}/out"
    )
    assert_rows_equal(names_df, [("in/good", None, None, "Aç!", "Ac!", "ac")])
    unreadable_df = spark.read.parquet(f"{tmp_path}/out/unreadable_files")
    assert_rows_equal(
        unreadable_df, [(f"in/{name}",) for name in ["blank", *malformed]]
    )


@pytest.mark.parametrize("name", ["campaigns", "credit_applications"])
def test_tables_round_trip_through_csv(spark, awkward_dir, tmp_path, name):
    df = load_table(spark, awkward_dir, name).filter("split IN ('train', 'test')")
    for split in ("train", "test"):
        write_csv(df.filter(df.split == split).drop("split"), f"{tmp_path}/{split}")
    reloaded_df = load_table(
        spark, Inputs(train=f"{tmp_path}/train", test=f"{tmp_path}/test"), name
    )
    assert_rows_equal(reloaded_df, df.replace("", None))


def test_ingests_credit_files_with_different_schemas(spark, folder):
    input_dir = folder(
        train="ids,default,income,last_payment\na,TRUE,NaN,2016-02-30\nb,,1e3,2016-02-29\n",
        test="income,ids,other\nmuch,c,1\n",
    )
    credit_df = ingest.credit_csv_ingest(
        spark, Inputs(train=f"{input_dir}/train", test=f"{input_dir}/test")
    )
    expected = [
        ("a", "train", 1, None, 1),
        ("b", "train", 0, 1e3, 0),
        ("c", "test", None, None, 0),
    ]
    assert_rows_equal(
        credit_df.select("ids", "split", "label", "income", "bad_dates"), expected
    )
    assert dict(read_csv(spark, f"{input_dir}/test").dtypes)["other"] == "bigint"


def test_rejects_file_without_key_column(spark, folder):
    with pytest.raises(ValueError, match="no column project_id"):
        load_table(
            spark, Inputs(train=folder(other="country,region\nBR,South\n")), "campaigns"
        )


def test_loads_word_lists_from_text_files(spark, folder):
    input_dir = folder(
        positive="; a heading\n\na+\r\n fine ; remark\n",
        negative="Poor\n",
        graded="fine\t2\nthe\t5\n",
        train="project_id,desc\np,The fine fine day\n",
    )
    source = Inputs(**{name: f"{input_dir}/{name}" for name in os.listdir(input_dir)})
    assert_rows_equal(
        campaign_text.signed_lexicon(spark, source),
        [("a+", 1), ("fine", 1), ("Poor", -1)],
    )
    assert_rows_equal(campaign_text.sentiment_score(spark, source), [("p", 4)])
    assert ("de",) in load_stop_words(spark, source, "portuguese").collect()


def test_article_ids_follow_file_order_across_splits(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    lines = [f'{n},"a\nb",\n' if n % 3 else f"{n},a,\n" for n in range(300)]
    source = Inputs(news=folder(a="".join(lines[:200]), b="".join(lines[200:])))
    articles_df = load_table(session, source, "news_articles")
    assert_rows_equal(
        articles_df.select("article_id", "title"), [(n, str(n)) for n in range(300)]
    )


def test_loads_news_export_and_raises_on_missing_input(spark, folder):
    source = Inputs(news=folder(news='Um,"a,\nb",2018-01-01 10:00:00\nDois,,\n'))
    articles_df = load_table(spark, source, "news_articles")
    assert_rows_equal(
        articles_df,
        [(0, "Um", "a,\nb", "2018-01-01 10:00:00"), (1, "Dois", None, None)],
    )
    with pytest.raises(ValueError, match="needs baskets"):
        load_table(spark, source, "baskets")
