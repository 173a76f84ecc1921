"""Token lookups from an array column against a table, such as a lexicon or a vocabulary.

A small table is inlined in the query plan as a hash table. The lookup is then a plain projection,
which needs no shuffle and also works on streams. A larger table is joined.
"""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType

from foresift.functions.tokens import array_or_empty
from foresift.operators.bounded import collect_if_small
from foresift.operators.joins import join_row_results, join_skewed
from foresift.session import materialize

MAX_INLINE_ENTRIES = 50_000


def look_up_tokens(
    df: DataFrame, tokens: Column, table: DataFrame, output: str
) -> DataFrame:
    """Add the array column ``output``, with a (``value``, ``token``) struct per token, in order.

    ``table`` has two columns: distinct tokens and their values. Unmatched tokens get a null
    value. Neither the token arrays nor their elements may be null.
    """
    lookup_df = table.toDF("token", "value").filter(F.col("token").isNotNull())
    rows = collect_if_small(
        lookup_df.withColumn("hash", F.hash("token")), MAX_INLINE_ENTRIES
    )
    if rows is None:
        return _look_up_by_join(df, tokens, lookup_df, output)
    return df.withColumn(
        output, _look_up_inline(tokens, rows, lookup_df.schema["value"].dataType)
    )


def _look_up_inline(tokens: Column, rows: list[Row], value_type: DataType) -> Column:
    # Spark map lookups are linear scans, so hash the entries into many small buckets.
    buckets = [{} for _ in range(len(rows) + 1)]
    for row in sorted(rows):
        buckets[row.hash % len(buckets)][row.token] = row.asDict(recursive=True)[
            "value"
        ]
    hash_table = F.from_json(
        F.lit(json.dumps(buckets)), ArrayType(MapType(StringType(), value_type))
    )

    def look_up(token: Column) -> Column:
        value = hash_table[F.pmod(F.hash(token), F.lit(len(buckets)))][token]
        return F.struct(value.alias("value"), token.alias("token"))

    return F.transform(tokens, look_up)


def _look_up_by_join(
    df: DataFrame, tokens: Column, lookup_df: DataFrame, output: str
) -> DataFrame:
    indexed_df = materialize(
        df.withColumns({"_row": F.monotonically_increasing_id(), output: tokens})
    )
    exploded_df = indexed_df.select(
        "_row", F.posexplode(output).alias("place", "token")
    )
    token_counts = exploded_df.groupBy("token").count().join(lookup_df, "token", "left")
    indexed_result = F.struct("place", F.struct("value", "token").alias("found"))
    results_df = (
        join_skewed(exploded_df, token_counts, ["token"], "count")
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(indexed_result))["found"].alias("_found"))
    )
    joined_df = join_row_results(indexed_df, results_df, "_row").withColumn(
        output, array_or_empty(F.col("_found"))
    )
    return joined_df.drop("_row", "_found")
