"""CSV deliveries: folders of files that agree in their header names, but perhaps not in their order.

Text is kept exactly: quotes, commas, line breaks and outer blanks included.  An
empty field means null, a quoted empty one means empty text.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.sources.staging import _hadoop_path

#: Files whose headers are read at a time.
HEADERS_AT_ONCE = 16
#: Stands for an empty field while a file is parsed, so that it differs from a quoted one.
ABSENT = "\x01absent\x01"


def data_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of every data file in ``folder``, or of the file of that name."""
    fs, path = _hadoop_path(spark, folder)
    found, files = [], fs.listFiles(path, True)
    while files.hasNext():
        status = files.next()
        if not status.getPath().getName().startswith(("_", ".")):
            found.append((str(status.getPath()), int(status.getLen()), int(status.getModificationTime())))
    return sorted(found)


def header(spark: SparkSession, file: str) -> tuple[str, ...]:
    """The column names in the first line of a file; none if it is empty."""
    fs, path = _hadoop_path(spark, file)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(path)
    stream = fs.open(path)
    try:
        plain = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(plain, "UTF-8")).readLine()
    finally:
        stream.close()
    names = next(csv.reader([(line or "").removeprefix("\ufeff")]), [])
    return tuple(n.strip() for n in names)


def with_line_breaks(spark: SparkSession, files: list[str]) -> set[str]:
    """Those of ``files`` in which a row may not be exactly one line.

    Fields that hold quotes or line breaks are quoted, so a row that goes on in
    the next line leaves an odd number of quotes in its own.  Lone carriage
    returns and lines of blanks count too.
    """
    lines = spark.read.text(files, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    unclear = lines.where((quotes % 2 == 1) | F.col("value").rlike(r"\r(?!\z)|^\s*[ \t\f\x0B]\s*\z"))
    jvm = spark.sparkContext._jvm
    return {jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r["file"])).toString() for r in unclear.select("file").distinct().collect()}


def read_csv_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all CSV files in ``folder`` with the columns of ``schema``, matched by header name.

    Other columns are left out.  A file without one of the columns, or a value
    that does not fit its type, is an error.  Files are read in one pass for each
    order of columns that occurs, and one more for files with line breaks in
    fields.  Only those are read whole by one task, others in parts.
    """
    files = [path for path, _, _ in data_files(spark, folder)]
    with ThreadPoolExecutor(HEADERS_AT_ONCE) as pool:
        headers = list(pool.map(lambda f: header(spark, f), files))
    whole = with_line_breaks(spark, files) if files else set()
    by_header = defaultdict(list)
    for file, names in zip(files, headers):
        if names:
            by_header[names, file in whole].append(file)
    parts = []
    for (names, breaks), group in sorted(by_header.items()):
        missing = [f.name for f in schema.fields if f.name not in names]
        if missing:
            raise ValueError(f"{group[0]}: missing columns {missing}")
        text = T.StructType([T.StructField(f"{i}", T.StringType()) for i in range(len(names))])
        raw = spark.read.csv(group, text, header=True, multiLine=breaks, quote='"', escape='"', nullValue=ABSENT, emptyValue="", encoding="UTF-8", mode="FAILFAST")
        parts.append(raw.select(*[F.col(str(names.index(f.name))).cast(f.dataType).alias(f.name) for f in schema.fields]))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)
