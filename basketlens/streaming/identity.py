"""A name for each stream that lasts as long as its checkpoint."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from basketlens.sources.loads import FileSystem


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id kept beside the stream's progress; a new checkpoint gets a new one."""
    fs, folder = FileSystem(spark), f"{checkpoint.rstrip('/')}/stream_id"
    names = fs.children(folder)
    if not names:
        names = [uuid.uuid4().hex[:12]]
        fs.mkdirs(f"{folder}/{names[0]}")
    return names[0]
