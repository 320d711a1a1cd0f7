"""Executor-side file access for I/O that Spark's built-in readers and writers do not support."""

import posixpath
import uuid
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

_S3_SCHEMES = ("s3", "s3a")
# Maps Hadoop ``fs.s3a`` settings to the equivalent Arrow options.
_S3_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


@dataclass(frozen=True)
class Store:
    """A folder that tasks access through Arrow, on the same storage that Spark uses."""

    uri: str
    options: dict = field(default_factory=dict, repr=False)

    @classmethod
    def at(cls, spark: SparkSession, uri: str) -> "Store":
        """Create a store for a full URI, using the session's bucket endpoint and credentials."""
        parsed_uri = urlsplit(uri)
        if parsed_uri.scheme not in _S3_SCHEMES:
            return cls(uri)
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()

        def get_setting(name: str) -> str | None:
            for key in (f"fs.s3a.bucket.{parsed_uri.netloc}.{name}", f"fs.s3a.{name}"):
                # getPassword also checks Hadoop's credential providers.
                if value := hadoop_conf.getPassword(key):
                    return "".join(value)
            return None

        options = {
            option: value
            for key, option in _S3_OPTIONS.items()
            if (value := get_setting(key))
        }
        options["scheme"] = (
            "http" if get_setting("connection.ssl.enabled") == "false" else "https"
        )
        options["force_virtual_addressing"] = get_setting("path.style.access") != "true"
        return cls(uri, options)

    def open(self) -> arrow_fs.SubTreeFileSystem:
        """Return an Arrow file system rooted at the folder."""
        scheme, path = self.uri.split(":", 1)
        if scheme == "file":
            filesystem = arrow_fs.LocalFileSystem()
            base_path = posixpath.normpath(path)
        elif scheme in _S3_SCHEMES:
            filesystem = arrow_fs.S3FileSystem(**self.options)
            base_path = path.strip("/")
        else:
            filesystem, base_path = arrow_fs.FileSystem.from_uri(self.uri)
        return arrow_fs.SubTreeFileSystem(base_path, filesystem)


def unfinished_name(folder: str) -> str:
    """Return a temporary path, hidden from readers, for a file that is renamed once complete."""
    return posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
