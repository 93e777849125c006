"""Decoder for AMBER NetCDF trajectory files (classic and 64-bit offset).

Pure Python + NumPy, so it runs inside Spark tasks without a NetCDF
library.  Layout (NetCDF classic format specification, versions 1 and 2),
all big-endian:

    'C' 'D' 'F' version  numrecs  dim_list  gatt_list  var_list  data
    list      = tag(int32) nelems(int32) items   |  0 0 when absent
    dim       = name  length                      (length 0 = record dimension)
    attribute = name  nc_type  nelems  values (padded to 4 bytes)
    variable  = name  rank  dimids[rank]  vatt_list  nc_type  vsize  begin
    name      = nelems(int32) bytes (padded to 4 bytes)

``begin`` is 4 bytes in version 1 and 8 bytes in version 2.  Record
variables are interleaved: record k of a variable starts at
``begin + k * recsize`` where ``recsize`` is the sum of the record
variables' ``vsize``.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass, field

import numpy as np

NC_DIMENSION = 10
NC_VARIABLE = 11
NC_ATTRIBUTE = 12
STREAMING = 0xFFFFFFFF
# Element sizes and NumPy big-endian dtypes of the six classic types.
TYPE_SIZE = {1: 1, 2: 1, 3: 2, 4: 4, 5: 4, 6: 8}
TYPE_DTYPE = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}


class FormatError(ValueError):
    """The bytes are not a readable NetCDF classic file."""


@dataclass
class Variable:
    name: str
    dim_ids: list[int]
    nc_type: int
    vsize: int
    begin: int


@dataclass
class Header:
    version: int
    numrecs: int
    dims: list[tuple[str, int]]
    variables: dict[str, Variable] = field(default_factory=dict)
    record_dim: int | None = None
    recsize: int = 0

    def dim_length(self, name: str) -> int | None:
        for n, length in self.dims:
            if n == name:
                return length
        return None

    def is_record(self, var: Variable) -> bool:
        return bool(var.dim_ids) and var.dim_ids[0] == self.record_dim

    def record_bytes(self, var: Variable) -> int:
        """Bytes of one record of a record variable (without padding)."""
        n = 1
        for d in var.dim_ids[1:]:
            n *= self.dims[d][1]
        return n * TYPE_SIZE[var.nc_type]


class _Reader:
    def __init__(self, buf: bytes):
        self.buf = buf
        self.pos = 0

    def take(self, n: int) -> bytes:
        if n < 0 or self.pos + n > len(self.buf):
            raise FormatError("header runs past the end of the file")
        out = self.buf[self.pos:self.pos + n]
        self.pos += n
        return out

    def int32(self) -> int:
        return struct.unpack(">i", self.take(4))[0]

    def uint32(self) -> int:
        return struct.unpack(">I", self.take(4))[0]

    def int64(self) -> int:
        return struct.unpack(">q", self.take(8))[0]

    def name(self) -> str:
        n = self.int32()
        raw = self.take(n)
        self.take((4 - n % 4) % 4)
        return raw.decode("utf-8", errors="replace")

    def skip_values(self, nc_type: int, n: int) -> None:
        if nc_type not in TYPE_SIZE:
            raise FormatError(f"unknown type {nc_type}")
        size = TYPE_SIZE[nc_type] * n
        self.take(size + (4 - size % 4) % 4)

    def list_header(self, tag: int) -> int:
        got, n = self.int32(), self.int32()
        if got == 0 and n == 0:
            return 0
        if got != tag or n < 0:
            raise FormatError(f"expected list tag {tag}, found {got}")
        return n

    def attributes(self) -> None:
        for _ in range(self.list_header(NC_ATTRIBUTE)):
            self.name()
            nc_type = self.int32()
            self.skip_values(nc_type, self.int32())


def parse_header(buf: bytes) -> Header:
    """Parse the header; raises ``FormatError`` when it is not readable."""
    if len(buf) < 8 or buf[:3] != b"CDF":
        raise FormatError("not a NetCDF classic file")
    version = buf[3]
    if version not in (1, 2):
        raise FormatError(f"unsupported version {version}")
    r = _Reader(buf)
    r.take(4)
    numrecs = r.uint32()
    dims = []
    record_dim = None
    for i in range(r.list_header(NC_DIMENSION)):
        name, length = r.name(), r.int32()
        if length == 0:
            record_dim = i
        dims.append((name, length))
    r.attributes()
    header = Header(version=version, numrecs=numrecs, dims=dims, record_dim=record_dim)
    for _ in range(r.list_header(NC_VARIABLE)):
        name = r.name()
        rank = r.int32()
        dim_ids = [r.int32() for _ in range(rank)]
        if any(d < 0 or d >= len(dims) for d in dim_ids):
            raise FormatError(f"variable {name} names an unknown dimension")
        r.attributes()
        nc_type, vsize = r.int32(), r.uint32()
        begin = r.int32() if version == 1 else r.int64()
        if nc_type not in TYPE_SIZE:
            raise FormatError(f"variable {name} has unknown type {nc_type}")
        header.variables[name] = Variable(name, dim_ids, nc_type, vsize, begin)
    record_vars = [v for v in header.variables.values() if header.is_record(v)]
    header.recsize = sum(v.vsize for v in record_vars)
    if len(record_vars) == 1:
        header.recsize = header.record_bytes(record_vars[0])
    if numrecs == STREAMING:
        header.numrecs = _records_present(header, len(buf)) if record_vars else 0
    return header


def _records_present(header: Header, size: int) -> int:
    """Whole records the file holds (used for an indefinite record count)."""
    counts = []
    for v in header.variables.values():
        if header.is_record(v) and header.recsize > 0:
            counts.append(max(0, (size - v.begin - header.record_bytes(v)) // header.recsize + 1))
    return min(counts) if counts else 0


def is_complete(header: Header, size: int) -> bool:
    """True when every announced record of every variable lies in the file."""
    for v in header.variables.values():
        if header.is_record(v):
            if header.numrecs == 0:
                continue
            end = v.begin + (header.numrecs - 1) * header.recsize + header.record_bytes(v)
        else:
            n = 1
            for d in v.dim_ids:
                n *= header.dims[d][1]
            end = v.begin + n * TYPE_SIZE[v.nc_type]
        if end > size:
            return False
    return True


def read_record_variable(buf: bytes, header: Header, name: str) -> np.ndarray:
    """A record variable as an array of shape ``(numrecs, *record_shape)``."""
    v = header.variables.get(name)
    if v is None or not header.is_record(v):
        raise FormatError(f"no record variable {name}")
    shape = [header.dims[d][1] for d in v.dim_ids[1:]]
    per = header.record_bytes(v)
    dtype = np.dtype(TYPE_DTYPE[v.nc_type])
    if header.recsize == per:
        flat = np.frombuffer(buf, dtype=dtype, count=header.numrecs * int(np.prod(shape, dtype=np.int64)), offset=v.begin)
        return flat.reshape([header.numrecs, *shape])
    out = np.empty([header.numrecs, *shape], dtype=dtype)
    for k in range(header.numrecs):
        start = v.begin + k * header.recsize
        out[k] = np.frombuffer(buf, dtype=dtype, count=per // dtype.itemsize, offset=start).reshape(shape)
    return out


def records_start(header: Header) -> int | None:
    """Offset of the first record: what lies before it belongs to every frame."""
    return min((v.begin for v in header.variables.values() if header.is_record(v)), default=None)


def part_of_file(head: bytes, records: bytes, count: int) -> bytes:
    """A complete file of ``count`` records, with the header of the file they come from.

    ``head`` is all that lies before the first record of that file.
    """
    return head[:4] + struct.pack(">I", count) + head[8:] + records


def file_summary(buf: bytes) -> tuple[int | None, int | None, bool]:
    """``(n_frames, n_atoms, complete)``; counts are None if the header fails."""
    try:
        header = parse_header(buf)
    except (FormatError, struct.error, UnicodeDecodeError):
        return None, None, False
    return header.numrecs, header.dim_length("atom"), is_complete(header, len(buf))


def has_coordinates(buf: bytes) -> bool:
    """True when the header announces positions of atoms, x, y and z for each frame."""
    try:
        header = parse_header(buf)
    except (FormatError, struct.error, UnicodeDecodeError):
        return False
    v = header.variables.get("coordinates")
    return v is not None and header.is_record(v) and len(v.dim_ids) == 3 and header.dims[v.dim_ids[2]][1] == 3


def _time_values(buf: bytes, header: Header, byte_order: str) -> np.ndarray:
    """The ``time`` variable in the given byte order.

    The format prescribes big-endian values; the engines that write the
    uploads store this one variable little-endian.
    """
    if byte_order not in ("little", "big"):
        raise ValueError("byte order of time must be 'little' or 'big'")
    raw = read_record_variable(buf, header, "time").reshape(header.numrecs)
    if byte_order == "little":
        raw = raw.view(raw.dtype.newbyteorder())
    return raw.astype(np.float64)


def stored_coordinates(buf: bytes, time_byte_order: str = "little") -> tuple[np.ndarray, np.ndarray]:
    """``(coordinates[frame, atom, 3] as stored, time[frame] as float64)``.

    Raises ``FormatError`` for unreadable or cut-off files.
    """
    header = parse_header(buf)
    if not is_complete(header, len(buf)):
        raise FormatError("file is cut off before its last record")
    coords = read_record_variable(buf, header, "coordinates")
    if coords.ndim != 3 or coords.shape[2] != 3:
        raise FormatError("coordinates must be frame x atom x 3")
    if "time" in header.variables:
        time = _time_values(buf, header, time_byte_order)
    else:
        time = np.full(header.numrecs, np.nan)
    return coords, time


def decode_coordinates(buf: bytes, time_byte_order: str = "little") -> tuple[np.ndarray, np.ndarray]:
    """As ``stored_coordinates``, with coordinates as float64, which holds float32 exactly."""
    coords, time = stored_coordinates(buf, time_byte_order)
    return coords.astype(np.float64), time


def write_trajectory(coords: np.ndarray, time: np.ndarray | None = None, version: int = 1) -> bytes:
    """Encode ``coords[frame, atom, 3]`` (and ``time``) as an AMBER NetCDF file.

    The inverse of ``decode_coordinates`` with times read as ``big``-endian, as
    the format prescribes.  Variables: ``spatial`` (char), ``time`` and ``coordinates``
    (float32 record variables).
    """
    coords = np.asarray(coords, dtype=">f4")
    n_frames, n_atoms = coords.shape[0], coords.shape[1]
    time = np.zeros(n_frames, dtype=">f4") if time is None else np.asarray(time, dtype=">f4")

    def name(s: str) -> bytes:
        b = s.encode()
        return struct.pack(">i", len(b)) + b + b"\0" * ((4 - len(b) % 4) % 4)

    def attr_text(key: str, value: str) -> bytes:
        b = value.encode()
        return name(key) + struct.pack(">ii", 2, len(b)) + b + b"\0" * ((4 - len(b) % 4) % 4)

    dims = [("frame", 0), ("spatial", 3), ("atom", n_atoms)]
    head = b"CDF" + bytes([version]) + struct.pack(">I", n_frames)
    head += struct.pack(">ii", NC_DIMENSION, len(dims)) + b"".join(name(n) + struct.pack(">i", ln) for n, ln in dims)
    head += struct.pack(">ii", NC_ATTRIBUTE, 1) + attr_text("Conventions", "AMBER")
    off = 4 if version == 1 else 8
    specs = [("spatial", [1], 2, 4, False), ("time", [0], 5, 4, True), ("coordinates", [0, 2, 1], 5, n_atoms * 12, True)]
    var_bytes_wo_begin = []
    for vname, dim_ids, nc_type, vsize, _ in specs:
        body = name(vname) + struct.pack(">i", len(dim_ids)) + b"".join(struct.pack(">i", d) for d in dim_ids)
        body += struct.pack(">ii", 0, 0) + struct.pack(">iI", nc_type, vsize)
        var_bytes_wo_begin.append(body)
    header_len = len(head) + 8 + sum(len(b) + off for b in var_bytes_wo_begin)
    begin_spatial = header_len
    begin_time = begin_spatial + 4
    begin_coords = begin_time + 4
    begins = [begin_spatial, begin_time, begin_coords]
    head += struct.pack(">ii", NC_VARIABLE, len(specs))
    for body, begin in zip(var_bytes_wo_begin, begins):
        head += body + (struct.pack(">i", begin) if version == 1 else struct.pack(">q", begin))
    data = bytearray(b"xyz\0")
    for k in range(n_frames):
        data += time[k:k + 1].tobytes()
        data += coords[k].tobytes()
    return bytes(head) + bytes(data)
