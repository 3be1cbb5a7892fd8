"""Open files in the cluster's shared storage from Python tasks."""

from __future__ import annotations

import re

import pyarrow.fs as pafs


def file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of ``folder`` and the folder's path there.

    Takes plain paths and the schemes file, hdfs, viewfs, s3, gs and abfs,
    besides s3a and s3n, Hadoop's names for s3. Others raise an error, so call
    this before any work that ends in a file.
    """
    return pafs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", folder))
