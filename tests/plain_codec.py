"""Plain-Python encoder and decoder of the flow record, used as the brute-force
baseline the Spark codec is compared with."""

from __future__ import annotations

from flowlane.schema import FLOW_FIELDS


def zigzag_varint(n: int) -> bytes:
    z = ((n << 1) ^ (n >> 63)) & 0xFFFFFFFFFFFFFFFF
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode_record(row: dict) -> bytes | None:
    out = bytearray()
    for name, kind in FLOW_FIELDS:
        v = row[name]
        if v is None:
            return None
        if kind == "long":
            out += zigzag_varint(v)
        else:
            b = v.encode("utf-8")
            out += zigzag_varint(len(b)) + b
    return bytes(out)


class Malformed(Exception):
    pass


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    z = 0
    for k in range(10):
        if pos >= len(buf):
            raise Malformed("ran out")
        b = buf[pos]
        pos += 1
        z |= (b & 0x7F) << (7 * k)
        if b < 0x80:
            z &= 0xFFFFFFFFFFFFFFFF
            n = (z >> 1) ^ -(z & 1)
            return n, pos
    raise Malformed("varint too long")


def decode_record(buf: bytes | None) -> tuple[str, dict | None, int]:
    """('null'|'malformed'|'ok', fields, trailing byte count)."""
    if buf is None:
        return "null", None, 0
    pos = 0
    row = {}
    try:
        for name, kind in FLOW_FIELDS:
            n, pos = _read_varint(buf, pos)
            if kind == "long":
                row[name] = n
            else:
                if n < 0 or pos + n > len(buf):
                    raise Malformed("bad length")
                try:
                    row[name] = buf[pos : pos + n].decode("utf-8")
                except UnicodeDecodeError as e:
                    raise Malformed("utf8") from e
                pos += n
    except Malformed:
        return "malformed", None, 0
    return "ok", row, len(buf) - pos
