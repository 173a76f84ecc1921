"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foresift.operators.bounded import local_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly".split(),
    "de": "sch ein ung ich ber ge zu keit ä ö ü pf tz".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ть".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> tuple:
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, and duplicate IDs and rows."""
    return [
        make_document(-1, None),
        make_document(-2, "", None),
        make_document(-3, " \t\r\n\v\f", source=None),
        make_document(
            -4, "12 34 \N{NO-BREAK SPACE} \N{EM DASH} \x00 \N{GRINNING FACE}", None, ""
        ),
        make_document(-5, "One"),
        make_document(-6, generate_text(-6, 250_000)),
        make_document(-7, "x" * 30_000),
        make_document(None, generate_text(1_007, 90)),
        make_document(None, generate_text(1_008, 90), source=None),
        make_document(-9, generate_text(1_009, 90)),
        make_document(-9, generate_text(1_009, 90)),
        make_document(-9, generate_text(1_010, 90)),
        make_document(2**63 - 1, "É\nÉ\n\n\n \n \né"),
        (None,) * 5,
    ]


def make_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    pandas_df = pd.DataFrame(
        rows, columns=StructType.fromDDL(schema).names, dtype=object
    )
    return local_table(spark, pandas_df, schema).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = """
        key member fingerprint component_id spans notices kept score languages n_words size quality
        copies target origin draw weight rank lane first count offset sequence_id block id vector"""
    return df.withColumns(dict.fromkeys([*column_names.split(), "a.b"], F.lit("clash")))
