"""Arrays and priority queues that spill to shared storage when they exceed a task's memory limit."""

import uuid
from collections import defaultdict, deque
from contextlib import ExitStack
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyarrow import fs

from riskweave.llm.arrays import runs
from riskweave.llm.storage import resolve_filesystem


class SpillManager:
    """Context manager for a task's spill directory, created lazily under ``folder`` and deleted on exit.

    ``memory_bytes`` is the memory limit for each individual array or queue.
    """

    def __init__(self, folder: str, memory_bytes: int) -> None:
        self.memory_bytes = memory_bytes
        self.files_made = 0
        self._path = f"{folder}/{uuid.uuid4().hex}"
        self._cleanup = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._cleanup.close()

    def array(self, size: int, dtype: type) -> np.ndarray:
        """Allocate a zeroed array, memory-mapped if it exceeds the memory limit and the storage is locally mounted."""
        fits_in_memory = size * np.dtype(dtype).itemsize <= self.memory_bytes
        if fits_in_memory or not isinstance(
            resolve_filesystem(self._path)[0], fs.LocalFileSystem
        ):
            return np.zeros(size, dtype)
        return np.asarray(np.memmap(self._new_file()[1], dtype, "w+", shape=size))

    def store(self, chunks: list[np.ndarray]) -> pa.NativeFile:
        """Write the chunks sequentially to a new spill file and open it for reading."""
        file_system, path = self._new_file()
        with file_system.open_output_stream(path, buffer_size=1 << 20) as file:
            for chunk in chunks:
                file.write(chunk.tobytes())
        return self._cleanup.enter_context(file_system.open_input_file(path))

    def _new_file(self) -> tuple[fs.FileSystem, str]:
        file_system, spill_dir = resolve_filesystem(self._path)
        if not self.files_made:
            file_system.create_dir(spill_dir)
            self._cleanup.callback(file_system.delete_dir, spill_dir)
        self.files_made += 1
        return file_system, f"{spill_dir}/{self.files_made}"


class _SpilledChunk(NamedTuple):
    file: pa.NativeFile
    offset: int
    size: int


class BucketQueue:
    """Disk-backed priority queue of 64-bit records for a small number of priorities, FIFO within each priority.

    When the memory limit is exceeded, all buffered records are spilled as a single run sorted by priority.
    """

    def __init__(self, spill: SpillManager) -> None:
        self._spill = spill
        self._stored: dict[int, deque[_SpilledChunk]] = defaultdict(deque)
        self._recent: dict[int, deque[np.ndarray]] = defaultdict(deque)
        self._recent_bytes = 0

    def push(self, priorities: np.ndarray, records: np.ndarray) -> None:
        """Enqueue records. Records with the same priority are expected to be contiguous."""
        for start, count in zip(*runs(priorities), strict=True):
            self._recent[int(priorities[start])].append(
                records[start : start + count].copy()
            )
        self._recent_bytes += records.nbytes
        if self._recent_bytes > self._spill.memory_bytes:
            self._write_run()

    def pop(
        self, priority: int, min_records: float, newest_first: bool = False
    ) -> np.ndarray:
        """Dequeue at least ``min_records`` records of one priority, or all that remain. FIFO unless ``newest_first``."""
        popped, count = [np.empty(0, np.int64)], 0
        queues_by_age = (self._stored[priority], self._recent[priority])
        for chunks in reversed(queues_by_age) if newest_first else queues_by_age:
            while chunks and count < min_records:
                chunk = self._load(chunks.pop() if newest_first else chunks.popleft())
                popped.append(chunk[::-1] if newest_first else chunk)
                count += len(chunk)
        return np.concatenate(popped)

    def _load(self, chunk: _SpilledChunk | np.ndarray) -> np.ndarray:
        if isinstance(chunk, _SpilledChunk):
            return np.frombuffer(chunk.file.read_at(chunk.size, chunk.offset), np.int64)
        self._recent_bytes -= chunk.nbytes
        return chunk

    def _write_run(self) -> None:
        run = [
            (priority, chunk)
            for priority in sorted(self._recent)
            for chunk in self._recent[priority]
        ]
        file = self._spill.store([chunk for _, chunk in run])
        offset = 0
        for priority, chunk in run:
            self._stored[priority].append(_SpilledChunk(file, offset, chunk.nbytes))
            offset += chunk.nbytes
        self._recent.clear()
        self._recent_bytes = 0
