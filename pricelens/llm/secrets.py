"""Secrets in texts, also those wrapped in URL escapes, Unicode escapes, base64 or compression.

Each text is scanned as it stands. Then a worklist unwraps its encoded parts,
scans what comes out, and goes on with that until nothing new appears. What is
found in an unwrapped layer is reported where it lies in the original text.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricelens.llm.spans import Span, with_masked_text, with_spans

#: Kinds of secrets in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")

#: A part that unpacks to more bytes than this is reported whole, as kind ``packed``.
LAYER_LIMIT = 1 << 26

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")

_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
# The shortest secret, an access key of 16 characters, has 22 characters in base64.
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{22,}")
# Base64 over several lines, also quoted or with line breaks written as escapes.
_BREAK = r"[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[>\x20\t]*"
_WRAPPED = re.compile(rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{8,}}+(?:{_BREAK}[A-Za-z0-9+/_-]++)+")
_LINE = re.compile(rf"{_BREAK}|([A-Za-z0-9+/_-]+)")
# Where gzip or zlib data may begin in base64: its first characters, for zlib only at the start of a part.
_PACKED = re.compile(r"H4sI|(?:\A|(?<=[+/]))e[A-P]")
# Readable parts of other data that are long enough for a secret.
_READABLE = re.compile(rb"[\t\n\r\x20-\x7e]{14,}")

# Texts without a match hold neither a secret nor an encoded part.
_SUSPECT = (
    r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{32}"
    r"|%[0-9A-Fa-f]{2}|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|[A-Za-z0-9+/_-]{22}"
    r"|[A-Za-z0-9+/_-]{8}[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[>\x20\t]*[A-Za-z0-9+/_-]"
)


@dataclass(frozen=True)
class Layer:
    """Unwrapped text, and where each of its characters starts and ends in the original."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def plain_secrets(text: str) -> list[Span]:
    """Secrets that stand in the text as it is: leftmost matches of each kind that don't overlap."""
    found = [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return found + [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]


def find_secrets(text: str) -> list[Span]:
    """All secrets of the text; those from unwrapped layers have kinds such as ``unwrapped_assign``."""
    found = set(plain_secrets(text))
    whole = np.arange(len(text) + 1)
    todo, seen = [Layer(text, whole[:-1], whole[1:])], set()
    while todo:
        for layer in _unwrapped(todo.pop()):
            if not layer.text:
                found.add(("packed", int(layer.starts[0]), int(layer.ends[-1])))
                continue
            key = (layer.text, int(layer.starts[0]))
            if key in seen:
                continue
            seen.add(key)
            todo.append(layer)
            for kind, a, b in plain_secrets(layer.text):
                start, end = int(layer.starts[a]), int(layer.ends[b - 1])
                if (kind, start, end) not in found:
                    found.add((f"unwrapped_{kind}", start, end))
    rank = {k: i for i, k in enumerate(KINDS)}
    return sorted(found, key=lambda s: (s[1], rank.get(s[0], len(rank)), s[0], s[2]))


def _unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layer with its escapes resolved, and each of its base64 parts decoded."""
    texts, starts, ends, at = [], [], [], 0
    for m in _ESCAPES.finditer(layer.text):
        plain = _resolved(m[0])
        if plain is None:
            yield Layer("", layer.starts[m.start() : m.end()], layer.ends[m.start() : m.end()])
            continue
        texts += [layer.text[at : m.start()], plain]
        starts += [layer.starts[at : m.start()], np.full(len(plain), layer.starts[m.start()])]
        ends += [layer.ends[at : m.start()], np.full(len(plain), layer.ends[m.end() - 1])]
        at = m.end()
    if texts:
        joined = "".join([*texts, layer.text[at:]])
        if joined:
            yield Layer(joined, np.concatenate([*starts, layer.starts[at:]]), np.concatenate([*ends, layer.ends[at:]]))
    for m in _BASE64.finditer(layer.text):
        yield from _decoded(layer, m[0], np.arange(m.start(), m.end()))
    for m in _WRAPPED.finditer(layer.text):
        lines = [x for x in _LINE.finditer(layer.text, m.start(), m.end()) if x[1]]
        run = "".join(x[1] for x in lines)
        if len(run) >= 22:
            yield from _decoded(layer, run, np.concatenate([np.arange(x.start(), x.end()) for x in lines]))


def _bytes(run: str) -> bytes:
    """The bytes of a run of base64 without its padding."""
    run = run[: len(run) - (len(run) % 4 == 1)]
    return base64.b64decode(run + "=" * (-len(run) % 4))


def _decoded(layer: Layer, run: str, places: np.ndarray) -> Iterator[Layer]:
    """What a run of base64 holds, wherever in it the encoded part begins; ``places`` are its characters in the layer."""
    run = run.replace("-", "+").replace("_", "/")
    for m in _PACKED.finditer(run):
        plain, size = _unpacked(run, m.start())
        first, last = places[m.start()], places[min(m.start() + size, len(run)) - 1]
        for text in [""] if plain is None else [text for text, _ in _texts(plain)]:
            yield Layer(text, np.full(max(len(text), 1), layer.starts[first]), np.full(max(len(text), 1), layer.ends[last]))
    for shift in range(4):
        data = _bytes(run[shift:])
        for text, at in _texts(data):
            # The byte at which each character starts; each byte lies in known characters of the run.
            sizes = np.ones(len(text), np.int64) if text.isascii() else np.array([len(c.encode()) for c in text])
            ends = at + np.cumsum(sizes)
            first, last = shift + (ends - sizes) * 4 // 3, shift + np.minimum((ends * 8 + 5) // 6, len(run) - shift) - 1
            yield Layer(text, layer.starts[places[first]], layer.ends[places[last]])


def _texts(data: bytes) -> list[tuple[str, int]]:
    """The data as text, or its readable parts if it is not text as a whole, each with the byte at which it starts."""
    try:
        return [(data.decode("utf-8"), 0)] if data else []
    except UnicodeDecodeError:
        return [(m[0].decode("ascii"), m.start()) for m in _READABLE.finditer(data)]


def _unpacked(run: str, start: int) -> tuple[bytes | None, int]:
    """What compressed data in base64 unpacks to, as far as it is whole, or None if that is too much; and its characters."""
    unpacker, out, size, read = zlib.decompressobj(wbits=47), [], 0, 0
    for i in range(start, len(run), 1 << 12):
        data = _bytes(run[i : i + (1 << 12)])
        try:
            out.append(unpacker.decompress(data, LAYER_LIMIT + 1 - size))
        except zlib.error:
            break
        size, read = size + len(out[-1]), read + len(data) - len(unpacker.unused_data)
        if size > LAYER_LIMIT or unpacker.unconsumed_tail:
            return None, len(run)
        if unpacker.eof:
            break
    return b"".join(out), max(1, (read * 8 + 5) // 6)


def _resolved(escapes: str) -> str | None:
    """The text of a run of escapes of one sort, decompressed if need be; None if it unpacks to too much.

    Bytes that are no text become replacement characters, so that what stands
    next to them can be read.
    """
    if escapes[:2] == "\\u":
        return bytes.fromhex(escapes.replace("\\u", "")).decode("utf-16-be", "replace")
    data = bytes.fromhex(escapes.replace("%", "").replace("\\x", ""))
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2], "big") % 31 == 0:
        try:
            plain = zlib.decompressobj(wbits=47).decompress(data, LAYER_LIMIT + 1)
        except zlib.error:
            plain = b""
        if len(plain) > LAYER_LIMIT:
            return None
        data = plain or data
    return data.decode("utf-8", "replace")


def secrets_of(texts: pa.Array) -> list[list[Span]]:
    """The secrets of each text of a column; a quick pattern first sets aside texts that hold none."""
    suspect = pc.fill_null(pc.match_substring_regex(texts, _SUSPECT), False).to_pylist()
    return [find_secrets(texts[i].as_py()) if s else [] for i, s in enumerate(suspect)]


def secret_spans(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replaces the text column by the secrets in it; see ``spans.with_spans`` for odd input."""
    return with_spans(df, secrets_of, text, spans)


def mask_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with all secrets masked in the text."""
    return with_masked_text(df, secrets_of, text)
