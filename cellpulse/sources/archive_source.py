"""The raw archive as a source of its own: ``spark.read.format("signal_archive")``, or ``readStream``.

One row per payload of the gzip objects under ``<path>/raw/year=YYYY/month=MM/day=DD/``,
also where payloads run together without separators.  Options: ``path``;
``start_day`` and ``end_day`` (yyyy-mm-dd, both inclusive), outside of which no
folder is listed; ``settle_seconds`` for streams.  Register it once per session:
``spark.dataSource.register(ArchiveSource)``.
"""

from __future__ import annotations

import datetime as dt
import re
import sys
import time
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from .archive import RECORD_PATTERN

cloudpickle.register_pickle_by_value(sys.modules[__name__])

COLUMNS = "object_key string, ordinal int, value string, folder_date date"
_ARROW = pa.schema([("object_key", pa.string()), ("ordinal", pa.int32()), ("value", pa.string()), ("folder_date", pa.date32())])
PARTITION_BYTES = 32 * 1024 * 1024


class Objects(InputPartition):
    """Archive objects that one task reads."""

    def __init__(self, keys: list[str]):
        self.keys = keys


def folder_day(key: str) -> str:
    """yyyy-mm-dd of an object or folder; shorter for a folder of a month or year."""
    return "-".join(re.findall(r"(?:year|month|day)=(\d+)", key))


class Archive:
    """Listing and reading of the objects between two days."""

    def __init__(self, options: dict):
        self.path = options["path"].rstrip("/")
        self.start, self.end = options.get("start_day", "0000"), options.get("end_day", "9999")
        self.store, self.root = fs.FileSystem.from_uri(self.path)

    def __getstate__(self) -> dict:
        return {"path": self.path, "start_day": self.start, "end_day": self.end}

    def __setstate__(self, options: dict) -> None:
        self.__init__(options)

    def objects(self) -> list[tuple[str, int, int]]:
        """(key, size, time it was written in nanoseconds), from the folders inside the range alone."""
        folders = [f"{self.root}/raw"]
        for _ in ("year", "month", "day"):
            inside = (info.path for folder in folders for info in self._listed(folder) if info.type == fs.FileType.Directory)
            folders = [path for path in inside if (day := folder_day(path[len(self.root) :])) and self.start[: len(day)] <= day <= self.end[: len(day)]]
        files = (info for folder in folders for info in self._listed(folder) if info.type == fs.FileType.File and info.path.endswith(".gz"))
        return sorted((info.path[len(self.root) + 1 :], info.size or 0, info.mtime_ns or 0) for info in files)

    def _listed(self, folder: str) -> list:
        return self.store.get_file_info(fs.FileSelector(folder, allow_not_found=True))

    def partitions(self, objects: list[tuple[str, int, int]]) -> list[Objects]:
        """Objects dealt over tasks by their size, in order."""
        tasks, size = [], PARTITION_BYTES
        for key, bytes_of_key, _ in objects:
            if size + bytes_of_key > PARTITION_BYTES:
                tasks.append([])
                size = 0
            tasks[-1].append(key)
            size += bytes_of_key
        return [Objects(keys) for keys in tasks]

    def read(self, partition: Objects) -> Iterator[pa.RecordBatch]:
        record = re.compile(RECORD_PATTERN)
        for key in partition.keys:
            with self.store.open_input_stream(f"{self.root}/{key}", compression="gzip") as stream:
                values = record.findall(stream.read().decode("utf-8", "replace"))
            day = dt.date.fromisoformat(folder_day(key))
            columns = ([key] * len(values), range(len(values)), values, [day] * len(values))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW, strict=True)], schema=_ARROW)


class ArchiveReader(DataSourceReader):
    def __init__(self, options: dict):
        self.archive = Archive(options)

    def partitions(self) -> list[Objects]:
        return self.archive.partitions(self.archive.objects()) or [Objects([])]

    def read(self, partition: Objects) -> Iterator[pa.RecordBatch]:
        return self.archive.read(partition)


class ArchiveStreamReader(DataSourceStreamReader):
    """A position is the time at which the newest object read was written.

    Objects count once they are ``settle_seconds`` old, so that none written at
    about the same time turns up behind a position.
    """

    def __init__(self, options: dict):
        self.archive, self.settle = Archive(options), float(options.get("settle_seconds", 10))

    def initialOffset(self) -> dict:
        return {"written": 0}

    def latestOffset(self) -> dict:
        settled = time.time_ns() - int(self.settle * 1e9)
        return {"written": max((written for _, _, written in self.archive.objects() if written <= settled), default=0)}

    def partitions(self, start: dict, end: dict) -> list[Objects]:
        return self.archive.partitions([o for o in self.archive.objects() if start["written"] < o[2] <= end["written"]])

    def read(self, partition: Objects) -> Iterator[pa.RecordBatch]:
        return self.archive.read(partition)

    def commit(self, end: dict) -> None:
        pass


class ArchiveSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "signal_archive"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(dict(self.options))

    def streamReader(self, schema) -> ArchiveStreamReader:
        return ArchiveStreamReader(dict(self.options))
