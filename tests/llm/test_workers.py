"""Memory that a finished task leaves with its process."""

import os

import pyarrow as pa

from starload.llm.workers import releasing


def _resident() -> float:
    """Megabytes of this process in memory."""
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_finished_task_gives_its_memory_back():
    lasting, peaks = [], []

    def work(batches):
        for batch in batches:
            blocks = [b"x" * 10_000 for _ in range(30_000)]
            lasting.append(blocks[-1])  # what lies below it stays with the process unless it is given back
            peaks.append(_resident())
            yield batch

    batch = pa.RecordBatch.from_arrays([pa.array([1, 2])], names=["n"])
    before = _resident()
    assert list(releasing(work)(iter([batch]))) == [batch]
    assert peaks[0] - before > 250
    assert _resident() - before < 100
