"""Secrets in texts, also behind encodings: assigned passwords and tokens, access key ids, hexadecimal keys.

Each text is the first layer of a worklist.  A layer is searched for secrets
and for pieces that decode: percent and backslash-u escapes, base64, and gzip or
zlib data in it.  What a piece decodes to is a new layer with a note of where
each part of it came from, until no layer has anything left to decode.  A layer
that was seen before in the same text isn't opened again, which ends cycles such
as archives that contain themselves.  Secrets of all layers are mapped back to
places in the text.

Most texts have neither secrets nor encoded pieces; Arrow's own search passes
over them, so only the others are looked at one by one.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm.arrow_text import plain_text
from batchlens.sources.tables import read_table

#: Patterns of each kind of secret, with the group that holds the secret and its least length.
KINDS = {
    "assign": (rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (rb"AKIA[A-Z0-9]+", 0, 20),
    "hex": (rb"[0-9a-f]{24,}", 0, 24),
}
ESCAPES = rb"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+"
BASE64 = rb"[A-Za-z0-9+/_-]{16,}={0,2}"
#: A text that none of these matches has no secret and nothing to decode.
WORTH_A_LOOK = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|[A-Za-z0-9+/_-]{16}"""
#: Bytes that the layers of one text may take beyond four times its size.  Packed data can grow a thousandfold at
#: each layer; layers beyond this stay closed and are counted.
UNFOLDED_BYTES = 64 << 20

#: Maps a stretch of a layer to the stretch of the text that it came from.
Origin = Callable[[int, int], tuple[int, int]]


def _readable(data: bytes) -> bool:
    """Whether the bytes are text without control characters."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return False
    return not re.search(r"[\x00-\x08\x0e-\x1f\x7f-\x9f]", text)


def _is_packed(data: bytes) -> bool:
    """Whether the bytes begin like gzip or zlib data."""
    return data[:2] == b"\x1f\x8b" or len(data) > 2 and data[0] == 0x78 and int.from_bytes(data[:2], "big") % 31 == 0


def _unescaped(piece: bytes) -> bytes:
    if piece[:1] == b"%":
        return bytes.fromhex(piece.replace(b"%", b"").decode())
    units = bytes.fromhex(piece.replace(b"\\u", b"").decode())
    return units.decode("utf-16-be", "replace").encode()


def without_escapes(data: bytes, origin: Origin) -> Iterator[tuple[str, bytes, Origin]]:
    """The layer with all its escapes resolved, if it has any, and each escaped piece that is packed data."""
    parts, begins, sources, size, at = [], [], [], 0, 0
    for m in re.finditer(ESCAPES, data):
        plain = _unescaped(m[0])
        if _is_packed(plain):
            yield "escapes", plain, lambda start, stop, a=m.start(), b=m.end(): origin(a, b)
        for part, source, width in ((data[at : m.start()], at, 0), (plain, m.start(), len(m[0]))):
            parts.append(part)
            begins.append(size)
            sources.append((source, width))
            size += len(part)
        at = m.end()
    if not parts:
        return
    parts.append(data[at:])
    begins.append(size)
    sources.append((at, 0))

    def back(start: int, stop: int) -> tuple[int, int]:
        first, last = bisect_right(begins, start) - 1, bisect_right(begins, stop - 1) - 1
        (a, escaped), (b, width) = sources[first], sources[last]
        return origin(a if escaped else a + start - begins[first], b + width if width else b + stop - begins[last])

    yield "escapes", b"".join(parts), back


def from_base64(data: bytes, origin: Origin) -> Iterator[tuple[str, bytes, Origin]]:
    """What the layer's base64 pieces say, where that is text or packed data."""
    for m in re.finditer(BASE64, data):
        digits = m[0].rstrip(b"=").replace(b"-", b"+").replace(b"_", b"/")
        try:
            plain = base64.b64decode(digits + b"=" * (-len(digits) % 4), validate=True)
        except binascii.Error:
            continue
        if _is_packed(plain) or _readable(plain):
            back = lambda start, stop, a=m.start(), b=m.end(): origin(a + start // 3 * 4, min(b, a - (-stop // 3) * 4))
            yield "base64", plain, back


def unpacked(data: bytes, most: int) -> bytes | None:
    """The content of gzip or zlib data, or its first ``most + 1`` bytes; None if it is damaged."""
    unpack = zlib.decompressobj(47)
    try:
        content = unpack.decompress(data, most + 1)
    except zlib.error:
        return None
    return content if unpack.eof or len(content) > most else None


def secret_places(data: bytes) -> Iterator[tuple[str, int, int]]:
    """``kind, start, stop`` of the secrets that stand openly in data, in bytes."""
    for kind, (pattern, group, least) in KINDS.items():
        for m in re.finditer(pattern, data):
            if len(m[group]) >= least:
                yield kind, m.start(), m.end()


def secrets_of(text: bytes, most: int = UNFOLDED_BYTES) -> tuple[dict[tuple[str, int, int], str], int]:
    """Each secret's ``kind, start, stop`` in bytes with the layers it lay under, and the number of layers left closed."""
    found: dict[tuple[str, int, int], str] = {}
    layers: list[tuple[str, bytes, Origin, tuple[bytes, ...]]] = [("", text, lambda start, stop: (start, stop), ())]
    left, closed = most + 4 * len(text), 0
    while layers:
        under, data, origin, above = layers.pop(0)
        digest = hashlib.blake2b(data, digest_size=16).digest()
        if digest in above:
            continue
        for kind, a, b in secret_places(data):
            found.setdefault((kind, *origin(a, b)), under)
        content = unpacked(data, left) if under and _is_packed(data) else None
        if content is None:
            inner = [*without_escapes(data, origin), *from_base64(data, origin)]
        else:
            inner = [("packed", content, lambda start, stop, n=len(data), origin=origin: origin(0, n))]
        for name, content, back in inner:
            if len(content) > left:
                closed += 1
                continue
            left -= len(content)
            layers.append((f"{under}>{name}".lstrip(">"), content, back, (*above, digest)))
    return found, closed


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find the secrets of every row of ``doc_id, text``.

    Returns ``doc_id, secrets, n_closed``: secrets have ``kind, start, stop`` (in characters, stop exclusive) and
    ``layers``, the encodings around them from the outside in, empty for those that stand openly.  They are ordered
    by start, kind and stop.  A secret under an encoding spans the encoded characters that hold it, under packed
    data the whole piece.  n_closed counts packed layers that were too large to open.  Null and empty texts have no
    secrets; texts are searched whole, however long; repeated and null ids are rows like any other, further columns
    are ignored, and an empty table gives no rows.
    """
    secret = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("layers", pa.string())])
    kinds = list(KINDS)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.compute as pc

        for batch in batches:
            texts = plain_text(batch.column("text"))
            secrets: list[list[dict]] = [[] for _ in range(len(texts))]
            closed = np.zeros(len(texts), np.int64)
            for row in np.flatnonzero(pc.match_substring_regex(texts, WORTH_A_LOOK).to_numpy(zero_copy_only=False)).tolist():
                text = texts[row].as_py().encode()
                found, closed[row] = secrets_of(text)
                if found:
                    before = np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))
                    order = sorted(found, key=lambda f: (f[1], kinds.index(f[0]), f[2]))
                    secrets[row] = [{"kind": k, "start": int(before[a]), "stop": int(before[b]), "layers": found[k, a, b]} for k, a, b in order]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(secrets, pa.list_(secret)), pa.array(closed)], ["doc_id", "secrets", "n_closed"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, secrets array<struct<kind:string,start:long,stop:long,layers:string>>, n_closed long")


def written_spans(secrets: Column) -> Column:
    """Secrets as ``kind:start:stop``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many of each kind stand openly, a digest of those, and the places of all."""
    found = find_secrets(read_table(spark, root, "documents")).withColumn("open", F.filter("secrets", lambda s: s["layers"] == ""))
    of_kind = lambda kind: F.size(F.filter("open", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written_spans(F.col("open")), 256).alias("base_sha256"), written_spans(F.col("secrets")).alias("spans"))
