"""Write one file per row from the executors to shared storage."""

from collections.abc import Callable, Iterator
from contextlib import suppress
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallywatch.sources.locations import Location

# Called in each task to resolve a URI to an authenticated file system and a path within it.
Connector = Callable[[str], tuple[FileSystem, str]]


def default_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a file system and path, using the executor's environment credentials."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_documents(
    documents_df: DataFrame,
    output_dir: str,
    encode: Callable[[str], bytes] = str.encode,
    connect: Connector = default_file_system,
) -> DataFrame:
    """Write each row's ``document`` to its ``file_name`` in ``output_dir``, created if missing.

    Files are written each time the result is evaluated, so materialize it before reusing it. Each
    file is written atomically via a hidden temporary file. File names are deterministic, so task
    retries and reruns overwrite the same files without creating duplicates.

    Returns:
        The input without ``document``, plus ``file_bytes`` (set on success) and ``error`` (set on
        failure). A failed write does not stop the remaining documents.
    """
    location = Location(documents_df.sparkSession, output_dir)
    location.make_folder()
    uri = location.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = connect(uri)

        def try_write(file_name: str, text: str) -> tuple[int | None, str | None]:
            try:
                return (
                    _write_atomically(file_system, root, file_name, encode(text)),
                    None,
                )
            except Exception as error:
                return None, f"{type(error).__name__}: {error}"

        for batch in batches:
            file_names = batch["file_name"].to_pylist()
            texts = batch["document"].to_pylist()
            results = list(map(try_write, file_names, texts))
            yield (
                batch.drop_columns(["document"])
                .append_column(
                    "file_bytes", pa.array([size for size, _ in results], pa.int64())
                )
                .append_column(
                    "error", pa.array([error for _, error in results], pa.string())
                )
            )

    schema = StructType(
        [field for field in documents_df.schema if field.name != "document"]
    )
    return documents_df.mapInArrow(
        write_partition, schema.add("file_bytes", "long").add("error", "string")
    )


def _write_atomically(
    file_system: FileSystem, root: str, file_name: str, content: bytes
) -> int:
    if "/" in file_name:
        raise ValueError("the file name leads out of the folder")
    temp_path = f"{root}/.{uuid4().hex}.draft"
    try:
        with file_system.open_output_stream(temp_path, compression=None) as file:
            file.write(content)
        file_system.move(temp_path, f"{root}/{file_name}")
    except OSError:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise
    return len(content)
