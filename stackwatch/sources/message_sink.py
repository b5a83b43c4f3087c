"""A message sink whose batches arrive whole and once, as a Spark data source.

Register it with ``spark.dataSource.register(CommittedMessages)`` and use the
format ``committed_messages`` for writing (also as the hourly jobs' message sink)
and for reading. Tasks write their messages to files that no reader looks at;
when all tasks of a batch have succeeded, one small file that lists them makes
the whole batch visible. So a reader never sees part of a batch, nor messages
of a failed, repeated or abandoned task.

Options: ``path``, a folder that driver and executors share (any address that
Arrow's file systems know), and when writing ``batch``, a name for the batch. A
batch with a name that is already there is left out, so a job that is repeated
after a failure adds nothing twice.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

SCHEMA = "topic string, key string, value string, headers array<struct<key: string, value: binary>>"


@dataclass
class WrittenFile(WriterCommitMessage):
    """What a task tells of its file; no name if it had no messages."""

    name: str | None
    messages: int


class CommittedMessages(DataSource):
    @classmethod
    def name(cls) -> str:
        return "committed_messages"

    def schema(self) -> str:
        return SCHEMA

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("messages that were sent can't be replaced: use the mode append")
        return BatchWriter(self.options["path"], self.options.get("batch") or uuid.uuid4().hex)

    def reader(self, schema: StructType) -> DataSourceReader:
        return BatchReader(self.options["path"])


def _open(path: str) -> tuple[pa.fs.FileSystem, str]:
    files, root = pa.fs.FileSystem.from_uri(path) if ":" in path else (pa.fs.LocalFileSystem(), path)
    return files, root.rstrip("/")


class BatchWriter(DataSourceArrowWriter):
    def __init__(self, path: str, batch: str):
        if "/" in batch:
            raise ValueError("the name of a batch can't hold a slash")
        self.path, self.batch = path, batch

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        files, root = _open(self.path)
        # A repeated task writes a file of its own; the one it replaces is never listed.
        name, count, out = f"{self.batch}-{uuid.uuid4().hex}.parquet", 0, None
        for rows in iterator:
            if rows.num_rows == 0:
                continue
            if out is None:
                files.create_dir(f"{root}/messages")
                out = pq.ParquetWriter(f"{root}/messages/{name}", rows.schema, filesystem=files)
            out.write_batch(rows)
            count += rows.num_rows
        if out is None:
            return WrittenFile(None, 0)
        out.close()
        return WrittenFile(name, count)

    def commit(self, messages: list[WrittenFile]) -> None:
        files, root = _open(self.path)
        listing = f"{root}/batches/{self.batch}.json"
        if files.get_file_info(listing).type != pa.fs.FileType.NotFound:
            self.abort(messages)
            return
        files.create_dir(f"{root}/batches")
        written = [{"name": m.name, "messages": m.messages} for m in messages if m and m.name]
        # Renaming makes the finished listing appear at once.
        unfinished = f"{root}/batches/{uuid.uuid4().hex}.unfinished"
        with files.open_output_stream(unfinished) as out:
            out.write(json.dumps(written).encode())
        files.move(unfinished, listing)

    def abort(self, messages: list[WrittenFile]) -> None:
        """Remove the files that this write made."""
        files, root = _open(self.path)
        for message in messages:
            if message and message.name:
                files.delete_file(f"{root}/messages/{message.name}")


@dataclass
class MessageFile(InputPartition):
    name: str


class BatchReader(DataSourceReader):
    """Reads the listed files, one task for each."""

    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[MessageFile]:
        files, root = _open(self.path)
        found = []
        for info in files.get_file_info(pa.fs.FileSelector(f"{root}/batches", allow_not_found=True)):
            if info.path.endswith(".json"):
                with files.open_input_stream(info.path) as listing:
                    found += [MessageFile(entry["name"]) for entry in json.loads(listing.read())]
        return found or [MessageFile("")]

    def read(self, partition: MessageFile) -> Iterator[pa.RecordBatch]:
        if partition.name:
            files, root = _open(self.path)
            yield from pq.ParquetFile(f"{root}/messages/{partition.name}", filesystem=files).iter_batches()
