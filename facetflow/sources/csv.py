"""CSV sources.  Fact files have a header ``State,Color,Count``.

Cells are bound by header name, never by position, and read as text so that every
cell can be checked before it is typed (see :mod:`facetflow.operators.typed`).
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names of the fact CSV and the line columns they become.
FACT_HEADER = {"State": "state", "Color": "color", "Count": "count_raw"}


#: Keeps every cell as it was written, also one that holds quotes, commas or line breaks.
WHOLE_CELLS = {"header": "true", "multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def header_line(spark: SparkSession, file: str) -> str | None:
    """The first line of a file on any file system that Spark reads; None if it is empty."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(file)
    stream, codec = path.getFileSystem(conf).open(path), jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(path)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
    try:
        return reader.readLine()
    finally:
        reader.close()


def files_by_header(spark: SparkSession, path: str, threads: int = 16) -> dict[str, list[str]]:
    """The files under ``path`` by their header line; only the start of each file is read."""
    files = [unquote(file) for file in spark.read.option("recursiveFileLookup", True).text(path).inputFiles()]
    groups = defaultdict(list)
    with ThreadPoolExecutor(threads) as pool:
        for file, header in zip(files, pool.map(lambda file: header_line(spark, file), files)):
            if header is not None:
                groups[header].append(file)
    return groups


def read_csv_by_name(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read headed CSV files, whatever order their columns come in, with the named ones as text.

    The files are grouped by their header line, and each group is read in its own column
    order.  Further columns are ignored.  Cells are kept exactly, line breaks in quotes
    included (only in files whose lines end in CR LF does such a pair become LF); for that,
    one task reads a whole file, so very large deliveries should come in several.  Empty cells are null.  A file that lacks a named column is refused
    with a ``ValueError``; one without any line adds nothing.
    """
    groups = []
    for header, files in files_by_header(spark, path).items():
        names = next(csv.reader([header]))
        if missing := [c for c in columns if c not in names]:
            raise ValueError(f"{files[0]} lacks the column {', '.join(missing)}")
        cells = spark.read.schema(", ".join(f"_{i} string" for i in range(len(names)))).csv(files, **WHOLE_CELLS)
        groups.append(cells.select(*[F.nullif(F.col(f"_{names.index(c)}"), F.lit("")).alias(c) for c in columns]))
    return reduce(DataFrame.union, groups) if groups else spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
