"""Large helper objects in Python workers, which Spark reuses for later stages."""

from __future__ import annotations

import io
from collections.abc import Callable, Hashable, Iterable
from typing import Any

import numpy as np
import pyarrow as pa

_kept: dict[tuple, Any] = {}


def one_per_worker(make: Callable, *args: Hashable) -> Any:
    """``make(*args)``, made once per worker and kept until another object is asked for.

    Holding a single one bounds a worker's memory over a job of many stages.
    """
    key = (make, args)
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(*args)
    return _kept[key]


def bytes_array(values: Iterable[bytes | None], kind: pa.DataType = pa.binary()) -> pa.Array:
    """An Arrow array of binary or text values, written one by one into its buffer.

    Only one value is held besides the buffer, so a batch of long texts needs little more than its size.
    """
    data, ends, missing = io.BytesIO(), [0], []
    for value in values:
        missing.append(value is None)
        ends.append(ends[-1] + data.write(value or b""))
    offsets = pa.py_buffer(np.array(ends, np.int32))
    valid = pa.py_buffer(np.packbits(~np.array(missing, bool), bitorder="little")) if any(missing) else None
    return pa.Array.from_buffers(kind, len(missing), [valid, offsets, pa.py_buffer(data.getbuffer())])
