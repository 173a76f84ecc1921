"""Tests for reading large JSON arrays, validated against Python's parser. The exports are synthetic and some are deliberately malformed."""

import json
import random

import pytest
from pyspark.sql import functions as F

from foresift.sources import array_pieces
from foresift.sources.exports import read_json_arrays
from foresift.sources.records import scan_text
from tests.support import assert_rows_equal

PRODUCT_NAMES = ["Aç!", "},", '"],[{', "\\", "a\nb", "", None]


@pytest.fixture
def splitting(spark, monkeypatch):
    monkeypatch.setattr(array_pieces, "PIECE_LINE_BITS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1_500)
    return session


def make_products(count):
    return [
        {"Id": str(n), "Name": PRODUCT_NAMES[n % 7], "Other": [{}, [n]]}
        for n in range(count)
    ]


def reference_parse_array(text):
    try:
        parsed = json.loads(text.encode())
    except ValueError:
        return None
    is_object_array = isinstance(parsed, list) and all(
        isinstance(element, dict) for element in parsed
    )
    return parsed if is_object_array else None


def test_split_file_is_fully_parsed_or_reported_unreadable(splitting, tmp_path):
    valid_json = json.dumps(make_products(22), indent=2, ensure_ascii=False)
    rng = random.Random(3)
    file_contents = {
        "good": valid_json,
        "_windows": "\N{ZERO WIDTH NO-BREAK SPACE}" + valid_json.replace("\n", " \r\n"),
        "by line": "[" + ",\n".join(map(json.dumps, make_products(40))) + "]\n\n",
        "one line": json.dumps(make_products(40)),
        "small": json.dumps(make_products(2)),
        "empty": "",
        "ends in a comma": valid_json[: valid_json.rindex("\n  },") + 5],
        "last comma": valid_json[:-2] + ",\n" + "\n" * 20 + "]",
        "first comma": "[,\n" + "\n" * 20 + valid_json[1:],
        "twice": f"{valid_json},\n{valid_json}",
        "nested": f"[{valid_json}]",
        "number": valid_json.replace("\n  },", "\n  },\n1,", 1),
    }
    for position in rng.sample(
        [i for i, character in enumerate(valid_json) if character in '[]{},"'], 10
    ):
        file_contents[f"without {position}"] = (
            valid_json[:position] + valid_json[position + 1 :]
        )
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())

    parsed = {
        f"{tmp_path.name}/{name}": reference_parse_array(text)
        for name, text in file_contents.items()
    }
    result = read_json_arrays(splitting, str(tmp_path), ["Id", "Name"])
    expected = [
        (path, record["Id"], record["Name"])
        for path in parsed
        for record in parsed[path] or []
    ]
    assert len(expected) == 126
    assert_rows_equal(result.objects, expected)
    assert_rows_equal(
        result.unreadable, [(path,) for path in parsed if parsed[path] is None]
    )


def test_large_file_is_split_into_small_rows_across_partitions(splitting, tmp_path):
    splitting.conf.set("spark.sql.adaptive.enabled", False)
    (tmp_path / "export").write_text(json.dumps(make_products(120), indent=2))
    pieces = array_pieces.split_json_arrays(scan_text(splitting, [str(tmp_path)]))
    sizes, partition_ids = zip(
        *pieces.select(F.length("file_bytes"), F.spark_partition_id()).collect()
    )
    assert max(sizes) < 300
    assert max(map(partition_ids.count, partition_ids)) < len(partition_ids) / 3
