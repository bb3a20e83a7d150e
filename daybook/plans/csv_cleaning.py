"""Standalone cleaning job for raw CSV extracts produced by another tool."""

from pyspark.sql import DataFrame, SparkSession

from daybook.operators.cleaning import standardize
from daybook.operators.profiling import COPY_COUNT, count_copies, profile
from daybook.session import run_concurrently
from daybook.sources.csv_files import read_csv, write_csv
from daybook.sources.raw_records import read_text_table
from daybook.storage import FileSystem, Stage


def clean_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Clean every `<table>.csv` in a folder into `transformed/`, and return the written tables.

    Null and duplicate counts from before cleaning are written to `profile/<table>.csv`. Only time
    columns are parsed; all other text passes through unchanged. A malformed record or unparseable
    time value fails the job. Large files are split across multiple tasks.
    """

    def clean_file(file: str) -> tuple[str, DataFrame]:
        table = file.removesuffix(".csv")
        output_path = f"{folder}/transformed/{file}"
        with Stage.temporary(spark) as stage:
            counted = stage.keep(
                count_copies(read_text_table(spark, f"{folder}/{file}", stage))
            )
            write_csv(profile(counted), f"{folder}/profile/{file}")
            cleaned = standardize(counted.drop(COPY_COUNT), table)
            write_csv(cleaned, output_path)
        return table, read_csv(spark, output_path, cleaned.schema)

    files = [
        name
        for name in FileSystem(spark, folder).names(folder)
        if name.endswith(".csv")
    ]
    return dict(run_concurrently(spark, clean_file, files))
