"""Write a job's side outputs: predictions, reports and models."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foresift.session import run_in_parallel, new_scratch_path
from foresift.sources.delimited import write_csv
from foresift.sources.filesystem import HadoopFolder


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, defaulting to a new path in the shared scratch directory."""
    return output or new_scratch_path(spark, "output")


def require_empty_output(spark: SparkSession, output: str | None) -> None:
    """Fail fast if the output directory is not empty, rather than at the end of a long job."""
    if output and HadoopFolder(spark, output).names():
        raise FileExistsError(
            f"The output folder {output} already exists and is not empty."
        )


def rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance partitions to write one file for a small table, or well-sized files otherwise."""
    return df.hint("rebalance")


def write_outputs(
    spark: SparkSession, output: str | None, tables: Mapping[str, DataFrame]
) -> None:
    """Write each table to a subdirectory named after it: CSV for ".csv" names, else Parquet.

    Existing data is never overwritten.
    """
    output_dir = resolve_output_dir(spark, output)

    def write_table(name: str) -> None:
        if name.endswith(".csv"):
            write_csv(tables[name], f"{output_dir}/{name}")
        else:
            tables[name].write.parquet(f"{output_dir}/{name}")

    run_in_parallel(spark, {name: partial(write_table, name) for name in tables})
