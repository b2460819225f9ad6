"""Files that Python tasks write and read on the shared file system.

Spark's own writers cover tables and text.  For other formats, tasks open
files through pyarrow, which reaches local disks, HDFS, S3 and Google Cloud
Storage under the same addresses that Spark uses.
"""

from __future__ import annotations


def open_folder(address: str):
    """The file system of ``address`` (a path or URI) and the path within it."""
    from pyarrow import fs

    for hadoop, own in (("s3a://", "s3://"), ("s3n://", "s3://")):
        if address.startswith(hadoop):
            address = own + address[len(hadoop):]
    if address.startswith("file:/") and not address.startswith("file://"):
        address = "file://" + address[len("file:"):]
    system, path = fs.FileSystem.from_uri(address)
    return system, path.rstrip("/")


from tidemark._ship import by_value

by_value(__name__)
