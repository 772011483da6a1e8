"""Split documents into lines, each with a position key that sorts in corpus order."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollcall.llm.expressions import PADDING
from rollcall.llm.tables import ROW_KEY_BYTES
from rollcall.llm.tasks import to_binary_array, flatten_binary_values

_POSITION_FIELDS_DTYPE = np.dtype([("row", f"S{ROW_KEY_BYTES}"), ("number", ">u4")])

POSITION_DTYPE = np.dtype(f"S{_POSITION_FIELDS_DTYPE.itemsize}")


def placed_lines(
    docs: pa.RecordBatch, shortest: float = 1, longest: float = math.inf
) -> pa.RecordBatch:
    """Return each trimmed, non-blank `line` of `text` with its `place` (`row` key, line number)."""
    doc_lines = _split(docs["text"])
    lines = pc.ascii_trim(doc_lines.values, PADDING)
    lengths = pc.utf8_length(lines).to_numpy()
    valid_indices = np.flatnonzero((lengths >= max(shortest, 1)) & (lengths <= longest))
    doc_indices = pc.list_parent_indices(doc_lines).to_numpy()[valid_indices]
    row_keys = flatten_binary_values(docs["row"], _POSITION_FIELDS_DTYPE["row"])
    line_numbers = valid_indices - doc_lines.offsets.to_numpy()[doc_indices]
    positions = to_binary_array(
        np.rec.fromarrays([row_keys[doc_indices], line_numbers], _POSITION_FIELDS_DTYPE)
    )
    return pa.record_batch({"place": positions, "line": lines.take(valid_indices)})


def _split(texts: pa.Array) -> pa.ListArray:
    """Split on newlines, decoding invalid UTF-8 as replacement characters like Spark's `split`."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        texts = pa.array(
            raw.decode(errors="replace") for raw in texts.cast("binary").to_pylist()
        )
    return pc.split_pattern(texts, "\n")
