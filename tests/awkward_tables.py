"""Synthetic edge-case rows for the input tables."""

from datetime import date, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from foresift.sources.schemas import SCHEMAS

MAY_DAY = date(2017, 5, 1)
NOON = datetime(2017, 6, 10, 12)
YEAR_1 = -62_135_596_800
YEAR_9999 = 253_402_300_799
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t ",
    "the",
    'Don\'t re-do 3.14, "really"\r\nnow\\',
    "  Straße, AÇÃO<br />ﬁm™ de  café de,\v",
    "the-cats-cats--cat-3d-٣abc-",
    "🎈 日本語 a_b `x`.y",
    "long " * 5_000,
]


def _make_campaign_rows() -> list[dict]:
    timestamps = [
        None,
        0,
        -1,
        YEAR_1,
        YEAR_1 - 1,
        YEAR_9999,
        YEAR_9999 + 1,
        2**63 - 1,
        -(2**63),
    ]
    goals = [None, nan, inf, -inf, 0.0, -1.0, -0.5, 1.7e308]
    return [
        {
            "project_id": f"odd{i}",
            "split": ["train", "test", "train", "later"][i % 4],
            "name": EDGE_CASE_TEXTS[i % 9],
            "description": EDGE_CASE_TEXTS[i // 4 % 9],
            "keywords": EDGE_CASE_TEXTS[i // 2 % 9],
            "goal": goals[i % 8],
            "disable_communication": [None, "", "TRUE", " true", "false"][i % 5],
            "country": [None, "", "NA", "us", "CA"][i % 5],
            "currency": ["GBP", None, "usd"][i % 3],
            "deadline": timestamps[i % 9],
            "state_changed_at": timestamps[i // 3 % 9],
            "created_at": timestamps[i // 2 % 9],
            "launched_at": timestamps[i // 5 % 9],
            "final_status": [0, 1, None, 2, 1, 0, -1][i % 7],
        }
        for i in range(72)
    ]


def _make_application_rows() -> list[dict]:
    numbers = [None, nan, inf, -inf, 0.0, -0.0, -1.0, -2.0, 0.25, 0.5, 1.0, 7.0, 0.6]
    dates = [
        None,
        "",
        "2016-02-29",
        "2015-02-29",
        "2016-2-3",
        " 2016-02-03",
        "0999-01-01",
        "NA",
    ]
    categories = [None, "", " ", "Leo", "leo", "a.b`c", 'x,"y"\nz', "é"]
    return [
        {
            "ids": f"odd{i}",
            "split": ["train", "train", "test"][i % 3],
            "defaulted": ["TRUE", "", None, "False", "true "][i % 5],
            "score_1": categories[i % 8],
            "sign": categories[i // 2 % 8],
            "real_state": f"only{i}" if i < 3 else categories[i % 7],
            "gender": ["f", "F", None][i % 3],
            "channel": categories[i % 8],
            "last_payment": dates[i % 8],
            "end_last_loan": dates[i // 3 % 8],
            "score_5": numbers[i % 13],
            "risk_rate": numbers[i // 2 % 13],
            "income": numbers[i // 3 % 13],
        }
        for i in range(52)
    ]


def _make_bar_rows() -> list[dict]:
    def make_bar(
        symbol: str, day: int, price: float | None, delay_days: int = 0
    ) -> dict:
        prices = dict.fromkeys(
            ("open_price", "high_price", "low_price", "close_price"), price
        )
        time_fields = {
            "bar_date": MAY_DAY + timedelta(day),
            "received_at": NOON + timedelta(delay_days),
        }
        return {"symbol": symbol, **time_fields, **prices}

    invalid_prices = [None, nan, inf, 0.0, -1.0]
    invalid_corrections = [
        make_bar("FIXED", 40 + i, price, delay_days=1)
        for i, price in enumerate(invalid_prices)
    ]
    return [
        *(make_bar("FLAT", day, 0.1) for day in range(60)),
        *(make_bar("FIXED", day, 10.0 + day % 7) for day in range(60)),
        *invalid_corrections * 2,
        make_bar("ONCE", 35, 3.0),
    ]


def _make_quote_rows() -> list[dict]:
    prices = [0.3] * 45 + [None, nan, inf, 0.0, -2.0]
    common_fields = {"symbol": "flat=X", "quoted_at": NOON, "received_at": NOON}
    return [
        {"quote_id": -i - 1, "price": price, **common_fields}
        for i, price in enumerate(prices)
    ]


def _make_image_rows() -> list[dict]:
    image_specs = [
        (1, 1, 3, b"abc"),
        (1, 200, 3, bytes(range(200)) * 3),
        (7, 11, 3, b"\x07" * 231),
        (2, 2, 3, b"short"),
        (2, 2, 3, None),
        (0, 0, 3, b""),
        (-1, -1, 3, b"abc"),
        (2**31 - 1, 2**31 - 1, 3, b"abc"),
    ]
    return [
        {
            "image_id": -i - 1,
            "origin": "odd",
            "product_id": f"odd{i % 2}",
            "fetched_at": NOON,
        }
        | dict(zip(("height", "width", "n_channels", "pixels"), spec))
        for i, spec in enumerate(image_specs * 2)
    ]


def _vectors() -> list[dict]:
    vector_specs = [
        (None, None),
        (None, []),
        ([], []),
        ([], None),
        ([1, 7], [0.0, -0.0]),
        ([3, 1], [1.0, 2.0]),
        ([1, 1], [1.0, 2.0]),
        ([-1], [1.0]),
        ([8], [1.0]),
        ([None], [1.0]),
        ([0], [None]),
        ([0], [inf]),
        (None, [0.0] * 9),
    ]
    return [
        {
            "vector_id": -i - 1,
            "label": [nan, 2.0, 1.0][i % 3],
            "indices": indices,
            "vals": values,
        }
        for i, (indices, values) in enumerate(vector_specs)
    ]


def _make_edge_case_rows() -> dict[str, list[dict]]:
    basket_items = [None, [], [None], [5, 5, None, -5], list(range(500))]
    word_list_entries = [("graded", "really", 2)] * 2 + [
        ("graded", "now", None),
        ("graded", "the", 5),
        ("positive", " long ; remark\r", 9),
        ("positive", "cats", None),
        ("negative", "cats", None),
        ("stop_en", "the", None),
    ]
    return {
        "campaigns": _make_campaign_rows(),
        "credit_applications": _make_application_rows(),
        "catalog_products": [
            {
                "product_id": f"odd{i // 2}",
                "name": text,
                "description": text,
                "exported_at": NOON,
            }
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ]
        * 2,
        "news_articles": [
            {"article_id": -i - 1, "title": text, "body": text}
            for i, text in enumerate(EDGE_CASE_TEXTS * 2)
        ],
        "product_images": _make_image_rows(),
        "price_bars": _make_bar_rows(),
        "fx_quotes": _make_quote_rows() * 2,
        "baskets": [
            {"basket_id": -i - 1, "item_ids": items}
            for i, items in enumerate(basket_items)
        ],
        "feature_vectors": _vectors(),
        "word_lists": [
            dict(zip(("list_name", "entry", "score"), entry))
            for entry in word_list_entries
        ],
    }


def write_edge_case_tables(source_dir: str, output_dir: Path) -> None:
    """Copy every table to ``output_dir`` with the edge-case rows appended."""
    edge_case_rows = _make_edge_case_rows()
    for name in SCHEMAS:
        base_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(
            edge_case_rows.get(name, []), base_table.schema
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_case_table]),
            output_dir / f"{name}.parquet",
        )
