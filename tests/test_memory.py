import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citerate.functions.memory import with_memory_release


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_memory_is_released_after_task_completes():
    def task():
        ones = pa.array(np.ones(2**17))
        arrays = [pc.add(ones, step) for step in range(200)]
        yield len(arrays), resident_bytes()

    [(n_megabytes, rss_during_task)] = with_memory_release(task())
    assert rss_during_task - resident_bytes() > n_megabytes * 2**20 / 2
