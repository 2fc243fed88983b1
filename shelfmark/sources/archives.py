"""Zipped XML exports: one row per record element of the first member of each archive.

Archives are read with Spark's ``binaryFile`` source, so listing, splitting
over tasks and retrying lost tasks are Spark's.  Spark cannot open a ZIP, so
each task opens its archives in an Arrow-batched pandas function: the first
member is decompressed as a stream and walked with ``iterparse``, each record
element is emitted as XML text and cleared at once, and output leaves the
task in bounded batches.  Memory per task is one archive's bytes (capped by
``spark.sql.sources.binaryFile.maxLength``) plus one batch of rows, never the
parsed document.
"""

from __future__ import annotations

import io
import sys
import xml.etree.ElementTree as ET
import zipfile
import zlib

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Functions of this module run inside tasks; ship them by value so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_SCHEMA = "path string, position int, application_id string, doc string, error string"
BATCH_ROWS = 2_000


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _rows_of_archive(path: str, content: bytes, row_tag: str, key_tag: str):
    """(position, key, xml text, error) of each row element of the archive's first member."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        names = archive.namelist()
        if not names:
            yield (None, None, None, "empty archive")
            return
        position = 0
        with archive.open(names[0]) as member:
            for _, elem in ET.iterparse(member, events=("end",)):
                if _local(elem.tag) != row_tag:
                    continue
                position += 1
                key = None
                for child in elem:
                    if _local(child.tag) == key_tag:
                        key = (child.text or "").strip() or None
                        break
                yield (position, key, ET.tostring(elem, encoding="unicode"), None)
                elem.clear()
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, OSError) as exc:
        yield (None, None, None, f"{type(exc).__name__}: {exc}")


def _explode_archives(row_tag: str, key_tag: str):
    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                for position, key, doc, error in _rows_of_archive(path, content, row_tag, key_tag):
                    out.append((path, position, key, doc, error))
                    if len(out) >= BATCH_ROWS:
                        yield pd.DataFrame(out, columns=["path", "position", "application_id", "doc", "error"])
                        out = []
            if out:
                yield pd.DataFrame(out, columns=["path", "position", "application_id", "doc", "error"])

    return run


def zipped_xml_rows(archives: DataFrame, row_tag: str = "row", key_tag: str = "APPLICATION_ID") -> DataFrame:
    """Row elements of each archive (a ``binaryFile`` DataFrame), keyed by ``key_tag``.

    An archive that cannot be read yields one row with ``error`` set and no
    document, so a bad file is reported instead of failing the job.
    """
    out = archives.select("path", "content").mapInPandas(_explode_archives(row_tag, key_tag), ROW_SCHEMA)
    return out.withColumn("position", F.col("position").cast("int"))


def read_zipped_xml(spark: SparkSession, folder: str, row_tag: str = "row", key_tag: str = "APPLICATION_ID") -> DataFrame:
    """Every ``*.zip`` under ``folder`` read into one row per record element."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(folder)
    return zipped_xml_rows(archives, row_tag, key_tag)
