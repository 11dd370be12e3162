"""File utilities built on the Hadoop FileSystem API, supporting any path that Spark can read."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Enables conditional writes, where the object store itself rejects the create if the file exists.
_CONDITIONAL_CREATE_OPTION = "fs.option.create.conditional.overwrite"


def qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the path as an absolute, percent-encoded URI."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_pyarrow_uri(uri: str) -> str:
    """Convert a qualified URI for `pyarrow.fs`, which Python tasks use to access files."""
    return re.sub("^s3a:", "s3:", uri)


@contextmanager
def whole_file(system: FileSystem, path: str) -> Iterator[NativeFile]:
    """Yield a stream to a temporary file and rename it on success, making task retries safe."""
    temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
    with system.open_output_stream(temp_path) as stream:
        yield stream
    system.move(temp_path, path)


def to_path_safe_name(spark: SparkSession, name: str) -> str:
    """Return the name, Punycode-encoded if it is non-ASCII and JVM paths are not UTF-8."""
    if name.isascii() or _get_path_encoding(spark) == "UTF-8":
        return name
    return "xn--" + name.encode("punycode").decode()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the sorted, non-hidden entry names in a directory; empty if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise FileExistsError rather than overwrite the target."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(_get_filesystem_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, failing if it already exists.

    Rename is atomic on a file system. On an object store it is an existence check followed by a
    copy, so a conditional write is used where supported.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.hasPathCapability(hadoop_path, _CONDITIONAL_CREATE_OPTION):
        with closing(
            fs.createFile(hadoop_path).must(_CONDITIONAL_CREATE_OPTION, True).build()
        ) as stream:
            stream.write(text.encode())
        return
    temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
    with closing(
        fs.create(_get_filesystem_and_path(spark, temp_path)[1], False)
    ) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def _get_path_encoding(spark: SparkSession) -> str:
    return getattr(spark._jvm, "java.lang.System").getProperty("sun.jnu.encoding")


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
