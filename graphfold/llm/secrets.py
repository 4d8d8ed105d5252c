"""Secrets in texts, also behind URL, Unicode, base64 and compressed layers.

A worklist starts with the text itself.  Every encoded run found in a layer is
decoded and becomes a layer of its own, with the place in the original text
that it came from; layers seen before are not opened again, so the list runs
empty.  Each layer is scanned with the same patterns.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import unquote, unquote_plus

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from graphfold.functions.batches import slices

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(?:[pP][aA][sS][sS](?:[wW][oO][rR][dD]|[wW][dD])|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
LEAST = {"assign": 8, "access": 16}
#: Encoded runs are tried only where they begin, so that a long one without a code is read once.
URL = re.compile(r"(?<![^\s\"'<>])[^\s\"'<>]*%[0-9A-Fa-f]{2}[^\s\"'<>]*")
UNICODE = re.compile(r"(?<![\x21-\x7e])(?:[\x21-\x7e]*?\\u[0-9A-Fa-f]{4})+[\x21-\x7e]*")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}={0,2}")
#: A base64 run wrapped over lines; each further line holds nothing else, or ends with padding or a closing mark.
WRAPPED = re.compile(r"""(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}+(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++(?=[="'<>,;)\]}]|[ \t]*(?:\r?\n|\Z)))+={0,2}""")
#: Where gzip (H4sI) or zlib data may begin within a base64 run.
COMPRESSED = re.compile(r"[/+](?=H4sI|e[AFJN])")
#: Bytes of a compressed run unfolded at a time; longer ones are scanned in several overlapping parts.
WINDOW = 1 << 22


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the secrets that stand openly in a text, in code points."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST["assign"]]
    if "AKIA" in text:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST["access"]]
    return found + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def _unescape(run: str) -> str:
    """The text a run of Unicode escapes stands for; surrogate pairs are joined, lone ones replaced."""
    text = re.sub(r"\\u([0-9A-Fa-f]{4})", lambda m: chr(int(m[1], 16)), run)
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _inflate(data: bytes) -> Iterator[bytes]:
    """What gzip members or a zlib stream unfold to, in parts of bounded size.

    A part repeats the end of the one before, from its last space and by 4096
    bytes at least, so that no run of up to WINDOW bytes is seen only in pieces.
    """
    tail = b""
    while data:
        reader = zlib.decompressobj(47)
        while data and not reader.eof:
            part = reader.decompress(data, WINDOW)
            data = reader.unconsumed_tail
            if part:
                part = tail + part
                yield part
                tail = part[max(0, min(part.rfind(b" ") + 1, len(part) - 4096), len(part) - WINDOW) :]
            elif not data:
                break
        data = reader.unused_data.lstrip(b"\0")  # the next member, if there is one


def _texts(data: bytes) -> Iterator[str]:
    """Bytes as text: UTF-8, and UTF-16 if every other byte is mostly zero."""
    yield data.decode("utf-8", "replace")
    for first, code in ((1, "utf-16-le"), (0, "utf-16-be")):
        if data[first::2].count(0) * 4 > len(data):
            yield data.decode(code, "replace")


def _is_compressed(data: bytes) -> bool:
    return data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2], "big") % 31 == 0


def _from_base64(run: str) -> Iterator[str]:
    """What a base64 run holds, unfolded if compressed; bytes that are no text are replaced.

    In a path such as /files/cGFzc3dvcmQ the run has other characters before
    the encoded ones.  So it is also read from its second, third and fourth
    character on, one of which falls into step with what follows, and from
    every mark after which compressed data seem to begin.
    """
    body = run.rstrip("=").replace("-", "+").replace("_", "/")
    starts = [0]
    if "/" in body or "+" in body:
        starts += [1, 2, 3, *(m.end() for m in COMPRESSED.finditer(body))]
    for start in starts:
        part = body[start:]
        part = part[: len(part) - (len(part) % 4 == 1)]
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        if _is_compressed(data):
            try:
                for unfolded in _inflate(data):
                    yield from _texts(unfolded)
                continue
            except zlib.error:  # damaged, or not compressed after all
                pass
        if start < 4:
            yield from _texts(data)


def layers(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, decoded text) of every run of a text that hides another text."""
    if "%" in text:
        for m in URL.finditer(text):
            yield m.start(), m.end(), unquote(m[0], errors="replace")
            if "+" in m[0]:  # forms write a space so
                yield m.start(), m.end(), unquote_plus(m[0], errors="replace")
    if "\\u" in text:
        for m in UNICODE.finditer(text):
            yield m.start(), m.end(), _unescape(m[0])
    for m in WRAPPED.finditer(text):
        for inner in _from_base64("".join(m[0].split())):
            yield m.start(), m.end(), inner
    for m in BASE64.finditer(text):
        if not m[0].isalpha() or len(m[0]) >= 24 and not (m[0].islower() or m[0].isupper()):
            for inner in _from_base64(m[0]):
                yield m.start(), m.end(), inner


def find_secrets(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Spans (start, end, kind) in the text: those that stand openly, and these with the hidden ones.

    A secret found in a decoded layer has the span of the encoded run in the
    original text.  Each distinct layer text is opened once for each place.
    """
    base = base_spans(text)
    mark = lambda layer: hashlib.blake2b(layer.encode("utf-8", "surrogatepass"), digest_size=16).digest()
    found, seen, work = set(base), {(0, len(text), mark(text))}, [((0, len(text)), layers(text))]
    while work:
        place, inside = work[-1]
        layer = next(inside, None)
        if layer is None:
            work.pop()
            continue
        start, end = layer[:2] if len(work) == 1 else place
        key = (start, end, mark(layer[2]))
        if key not in seen:
            seen.add(key)
            found.update((start, end, kind) for _, _, kind in base_spans(layer[2]))
            work.append(((start, end), layers(layer[2])))
    order = lambda spans: sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return order(base), order(found)


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            base, found = find_secrets(text or "")
            counts = [sum(kind == k for _, _, kind in base) for k in KINDS]
            rows.append((doc_id, *counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(found)))
        columns = zip(*rows)
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per row of docs (doc_id, text): counts and digest of open secrets, and all spans.

    A null or empty text has no secrets.  Texts are handled whole, one row at a
    time, in the task that reads them.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def _mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts = []
        for text in batch.column("text").to_pylist():
            at, parts = 0, []
            for start, end, kind in find_secrets(text)[1] if text else ():
                if end > at:
                    parts += [text[at:max(at, start)], f"<{kind}>"] if start >= at else []
                    at = end
            texts.append("".join(parts) + text[at:] if at else text)
        place = batch.schema.get_field_index("text")
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))


def mask_secrets(docs: DataFrame) -> DataFrame:
    """docs with every secret in text replaced by its kind in angle brackets; other columns stay.

    Overlapping secrets become one mark, that of the first.  Null stays null.
    """
    return docs.mapInArrow(_mask, docs.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Open and hidden secrets of every document."""
    return scan_documents(spark.read.parquet(f"{folder}/documents.parquet"))
