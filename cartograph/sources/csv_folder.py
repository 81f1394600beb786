"""Folders of CSV files, read as lines for the parser of landed files."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartograph.session import run_folder

_PATTERN = re.compile(r"[][{}*?\\]")  # characters that Spark reads as a pattern in a path
_BEFORE, _AFTER = "file", "-"  # around the name of a copied file


def _number_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``line_no``: 1 where the block at the start of a file begins, else null.

    A task reads the blocks of files one after another, each from its first line to its last.
    """
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        name, start = batch.column("file_name"), batch.column("start").to_numpy()
        code = name.dictionary_encode().indices.to_numpy()
        fresh = np.append(last != (name[0].as_py(), start[0]), (code[1:] != code[:-1]) | (start[1:] != start[:-1]))
        last = name[-1].as_py(), start[-1]
        number = pa.array(np.ones(len(start), np.int64), mask=~(fresh & (start == 0)))
        yield pa.RecordBatch.from_arrays([name, number, batch.column("line"), batch.column("arrived_at")],
                                         names=["file_name", "line_no", "line", "arrived_at"])


def _direct_files(spark: SparkSession, path: str) -> tuple[list[str], str | None]:
    """The files that lie in ``path`` itself: paths that Spark reads, and a folder with copies of the others.

    Spark skips some files for their names; these are copied under names that it reads.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    hadoop, skips = jvm.org.apache.hadoop.fs, jvm.org.apache.spark.util.HadoopFSUtils.shouldFilterOutPathName
    source = hadoop.Path(path).getFileSystem(conf)
    files = [file for found in source.globStatus(hadoop.Path(path)) or [] for file in source.listStatus(found.getPath())
             if file.isFile()]
    skipped = [file for file in files if skips(file.getPath().getName())]
    plain = [_PATTERN.sub(r"\\\g<0>", file.getPath().toString()) for file in files if not skips(file.getPath().getName())]
    if not skipped:
        return plain, None
    folder = run_folder(spark, "csv-files")
    target = hadoop.Path(folder).getFileSystem(conf)
    target.mkdirs(hadoop.Path(folder))
    for file in skipped:
        copy = hadoop.Path(f"{folder}/{_BEFORE}{file.getPath().getName()}{_AFTER}")
        hadoop.FileUtil.copy(source, file.getPath(), target, copy, False, conf)
        target.setTimes(copy, file.getModificationTime(), -1)
    return plain, folder


def _read_lines(spark: SparkSession, path: str | list[str], file_name: Column) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(path).select(
        file_name.alias("file_name"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"))


def csv_lines(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """The lines of all files in ``path``, shaped like landed lines of the kind ``folder``.

    Only a newline ends a line, also inside quotes.  Large files are split over
    tasks, so a file's header has line number 1 and the other lines have none.
    Subfolders are not read.  Spark skips files whose names begin with an underscore or a dot, so these are read from copies.
    """
    # Spark gives names as in a URL, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    files, copies = _direct_files(spark, path)
    lines = spark.createDataFrame([], "file_name string, start long, line string, arrived_at timestamp_ntz")
    if files:
        lines = _read_lines(spark, files, name)
    if copies:
        original = F.substring(name, F.lit(len(_BEFORE) + 1), F.length(name) - len(_BEFORE + _AFTER))
        copied = _read_lines(spark, copies, original)
        lines = lines.union(copied) if files else copied
    numbered = lines.mapInArrow(_number_first_lines,
                                "file_name string, line_no long, line string, arrived_at timestamp_ntz")
    return numbered.select(F.lit(folder).alias("folder"), "*")
