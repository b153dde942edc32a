"""Console output for DataFrames."""

from pyspark.sql import DataFrame


def print_table(df: DataFrame) -> None:
    """Print all rows untruncated and tab-separated, collecting one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")
