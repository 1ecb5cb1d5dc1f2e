"""Releases: what readers see of a folder changes all at once.

New data is written beside the data in use. Then one small numbered record is put in place that
says which data counts, and readers follow the record with the greatest number. A job that
breaks off before that leaves readers where they were, and whoever began to read goes on with
files that nobody touches. One job at a time may publish to a folder.

Nothing is deleted here. Files that no record names any more are left to the expiry rule of
the storage, which knows how long readers may still need them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from literalake.session import _fs

_RECORD = re.compile(r"release-(\d{9})\.json")


def _latest(spark: SparkSession, folder: str) -> int:
    fs, path = _fs(spark, folder)
    found = [_RECORD.fullmatch(s.getPath().getName()) for s in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(m[1]) for m in found if m), default=0)


def _path(folder: str, number: int) -> str:
    return f"{folder}/release-{number:09d}.json"


def current_release(spark: SparkSession, folder: str) -> dict | None:
    """The record that counts now, or None before the first release."""
    number = _latest(spark, folder)
    return json.loads(spark.read.text(_path(folder, number), wholetext=True).first()[0]) if number else None


def read_parts(spark: SparkSession, base: str, parts: Mapping[str, str], schema: T.StructType) -> DataFrame:
    """Rows of the folders ``part=<part>/<partition>`` under ``base``, given as partition to part; ``schema`` has the partition's column."""
    folders = [f"{base}/part={part}/{partition}" for partition, part in parts.items()]
    if not folders:
        return spark.createDataFrame([], schema)
    with_part = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    return spark.read.schema(with_part).option("basePath", base).parquet(*folders)


def release(spark: SparkSession, folder: str, record: dict) -> int:
    """Make ``record`` the one that counts; returns its number.

    It is written under a hidden name first and renamed when complete, so readers find all of it or none.
    """
    number = _latest(spark, folder) + 1
    fs, draft = _fs(spark, f"{folder}/.draft-{uuid.uuid4().hex}")
    out = fs.create(draft)
    out.write(json.dumps(record).encode())
    out.close()
    _, final = _fs(spark, _path(folder, number))
    if not fs.rename(draft, final):
        raise FileExistsError(f"{_path(folder, number)} was released by another job")
    return number
