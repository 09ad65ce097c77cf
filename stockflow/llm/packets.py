"""Pack small integers into compact binary packets so billions can be shuffled efficiently.

With one row per value, the row overhead would be several times the size of the value.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each slice of unsigned `values` as binary, at the byte width of the overall maximum."""
    byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
    data = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].tobytes()
    buffers = [
        None,
        pa.py_buffer((offsets * byte_width).astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack(packets: pa.ChunkedArray, counts: np.ndarray) -> np.ndarray:
    """Decode `packets` in order into a flat array, given the number of values in each."""
    byte_widths = pc.binary_length(packets).to_numpy() // counts
    values = np.zeros(counts.sum(), "<u8")
    for byte_width in np.unique(byte_widths[byte_widths > 0]):
        data = b"".join(packets.filter(byte_widths == byte_width).to_numpy())
        packed = np.frombuffer(data, np.uint8).reshape(-1, byte_width)
        padded = np.pad(packed, [(0, 0), (0, 8 - byte_width)])
        values[np.repeat(byte_widths == byte_width, counts)] = padded.view(
            "<u8"
        ).ravel()
    return values
