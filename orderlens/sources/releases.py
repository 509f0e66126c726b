"""Sets of files that are replaced as a whole, in one step.

A release is written into a folder of its own. Only when it is complete does the file ``_current`` name it, and that
file is replaced by a single rename. Readers that follow it see the earlier release or the new one, whatever fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from orderlens.sources.csv_files import file_system

POINTER = "_current"


class ReleaseFolder:
    """Releases under ``root``. Earlier ones stay until their owner removes them."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def new(self) -> str:
        """The path of a folder for the next release. Nobody reads it before it is published."""
        return f"{self.root}/release-{uuid.uuid4().hex[:12]}"

    def publish(self, spark: SparkSession, folder: str) -> None:
        """Make a complete release the current one."""
        jvm = spark.sparkContext._jvm
        staged = f"{self.root}/_staging-{uuid.uuid4().hex[:12]}"
        fs, staged_path = file_system(spark, staged)
        out = fs.create(staged_path)
        out.write(bytearray(folder.rsplit("/", 1)[-1].encode()))
        out.close()
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        modes = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        modes[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        context.rename(staged_path, file_system(spark, f"{self.root}/{POINTER}")[1], modes)

    def current(self, spark: SparkSession) -> str | None:
        """The folder of the current release, or None before the first."""
        fs, pointer = file_system(spark, f"{self.root}/{POINTER}")
        if not fs.exists(pointer):
            return None
        stream = fs.open(pointer)
        try:
            return f"{self.root}/{spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, 'UTF-8')}"
        finally:
            stream.close()
