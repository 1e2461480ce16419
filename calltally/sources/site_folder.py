"""Read site files recursively from a folder. Each file is identified by its path relative to that folder."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.schemas import EXPORT_HEADERS
from calltally.sources.csv_records import (
    URI_PREFIX,
    split_csv_records,
    uri_to_path,
    scan_lines,
)
from calltally.sources.site_files import SiteDelivery
from calltally.storage.files import Location

# The site name is the subfolder name, falling back to the file name without its date and extension.
SITE_PATTERN = r"^(.*?)(?:/.*|(?:_\d{4}-\d{2}-\d{2})?(?:\.[^./]*)?)$"


def read_site_folder(spark: SparkSession, folder: str) -> SiteDelivery:
    """Read all files in a single scan, which combines small files and splits large ones."""
    root = Location(spark, folder).path
    scan = scan_lines(spark, root)
    records = split_csv_records({root: scan})

    file_name = F.substr("path", F.lit(len(re.sub(URI_PREFIX, "", root)) + 2))
    source_columns = [
        file_name.alias("file_name"),
        F.regexp_extract(file_name, SITE_PATTERN, 1).alias("site_name"),
    ]
    files = _listed_files(scan).join(records.headers(), "path", "left")
    return SiteDelivery(
        records.rows([root], EXPORT_HEADERS).select(
            *source_columns, "record_no", *EXPORT_HEADERS
        ),
        files.select(*source_columns, F.coalesce("names", F.array()).alias("names")),
    )


def _listed_files(scan: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, including empty files, from Spark's file index."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uris_jdf = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(uris_jdf, spark).select(uri_to_path(F.col("value")).alias("path"))
