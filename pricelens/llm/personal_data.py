"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is written in the usual forms. A character tagger,
trained on made-up examples, adds what is written differently, such as
addresses with "(at)" and numbers with other separators. Whatever counts as
personal data holds four digits, an "@" or the word "at" before a host name, so
the tagger reads all text around these, in overlapping windows; the windows'
votes are joined and each stretch is decoded as a whole.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricelens.llm.spans import Span, with_masked_text, with_spans
from pricelens.llm.tagger import Tagger

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")

#: Characters that the tagger reads at a time, and how many of them two windows share.
WINDOW, SHARED = 512, 40
#: Windows read together, which bounds the memory of one step.
WINDOWS = 1024
#: Characters read before and after each of these signs. What lies farther away changes a find in rare close cases only.
REACH = 128
EXAMPLE_SIZE, EXAMPLE_CUT = 64, 20
UNITS, EXAMPLES, STEPS = 16, 3_000, 250

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_SIGN = re.compile(
    r"[0-9]|(@|\bat\b\s?[\])}]?\s?[A-Za-z0-9-]+(?:\.|\s?[\[({]?\s?\bdot\b\s?[\])}]?\s?)[A-Za-z0-9-])"
)
#: Digits without which no number counts as personal data.
LEAST_DIGITS = 4
_NUMBERS = re.compile(r"[0-9].*[0-9]", re.DOTALL)

_ALPHABET = "\x00abcdefghijklmnopqrstuvwxyz0 \n@.,:;-+()[]{}_%/#'\"=&"
_SYMBOLS = np.full(128, len(_ALPHABET), np.int64)
for _i, _c in enumerate(_ALPHABET):
    _SYMBOLS[ord(_c)] = _SYMBOLS[ord(_c.upper())] = _i
_SYMBOLS[48:58] = _ALPHABET.index("0")
_LETTER, _COUNT = len(_ALPHABET) + 1, len(_ALPHABET) + 2


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _is_byte(digits: str) -> bool:
    """Whether a number, however many zeros it begins with, is at most 255."""
    short = digits.lstrip("0")
    return len(short) <= 3 and int(short or 0) < 256


def plain_personal_data(text: str) -> list[Span]:
    """Leftmost matches of each kind that don't overlap and hold up to its check."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m[0].split("."))]
    cards = ((m, _digits(m[0])) for m in _CARD.finditer(text))
    found += [("card", *m.span()) for m, digits in cards if 12 <= len(digits) <= 19 and passes_luhn(digits)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def symbols(text: str) -> np.ndarray:
    """The tagger's input: letters without case, one symbol for all digits, one for all letters beyond ASCII."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, _SYMBOLS[np.minimum(codes, 127)], _LETTER)


def _example(rng: np.random.Generator) -> tuple[str, list[int]]:
    """A made-up line with personal data and numbers of other sorts, and the label of each character."""

    def word() -> str:
        return "".join(rng.choice(list("aeioubcdfghlmnprstvw"), rng.integers(2, 9)))

    def number(size: int) -> str:
        return "".join(map(str, rng.integers(0, 10, size)))

    def pick(*choices: str) -> str:
        return choices[rng.integers(len(choices))]

    def personal(kind: int) -> str:
        if kind == 1:
            name, host, end = word() + pick("", ".", "_") + pick("", word(), number(2)), word(), pick("com", "org", "net", "de")
            at, dot = pick("@", "@", " at ", " (at) ", "(at)", " [at] ", "[at]"), pick(".", ".", " dot ", " (dot) ", "[dot]")
            dot = dot if at != " at " else " dot "
            return name + at + host + pick("", dot + word()) + dot + end
        if kind == 2:
            return pick(".", ".", "[.]", " . ").join(str(rng.integers(1, 256)) for _ in range(4))
        if kind == 3:
            return pick("", " ", "-", ".", "  ", " - ").join(number(4) for _ in range(4))
        a, b, c = number(3), number(3), number(4)
        return pick(f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"+{number(2)} {a} {c}{b}", f"00{number(2)} {a} {b} {c}", f"{a} {b} {c}")

    def other() -> str:
        return pick(
            f"20{number(2)}-{number(2)}-{number(2)}", f"{number(2)}/{number(2)}/20{number(2)}", f"{number(1)}.{number(1)}.{number(2)}",
            number(int(rng.integers(1, 15))), f"{number(1)},{number(3)}.{number(2)}", f"{number(2)}:{number(2)}:{number(2)}",
            f"978-{number(1)}-{number(2)}-{number(6)}-{number(1)}", f"{word()}-{number(8)}", f"#{number(9)}", "".join(rng.choice(list("0123456789abcdef"), 32)),
        )

    text, labels = "", []
    while len(text) < EXAMPLE_SIZE + EXAMPLE_CUT:
        kind = int(rng.choice([0, 0, 0, 0, 0, 0, 1, 2, 3, 4, 5, 5]))
        part = other() if kind == 5 else personal(kind) if kind else word()
        gap = pick(" ", " ", " ", " ", ". ", ", ", "\n", ": ")
        text += part + gap
        labels += [kind % 5] * len(part) + [0] * len(gap)
    start = int(rng.integers(0, EXAMPLE_CUT))
    return text[start : start + EXAMPLE_SIZE], labels[start : start + EXAMPLE_SIZE]


@lru_cache(maxsize=1)
def trained_tagger() -> Tagger:
    """A tagger fitted to made-up lines; the same on each machine."""
    rng = np.random.default_rng(11)
    lines, labels = zip(*(_example(rng) for _ in range(EXAMPLES)), strict=True)
    tagger = Tagger.new(_COUNT, len(KINDS) + 1, UNITS, seed=3)
    tagger.train(np.stack([symbols(t) for t in lines]), np.array(labels), STEPS, batch=64, rate=0.04, seed=5)
    return tagger


def _holds_up(kind: str, text: str) -> bool:
    """The checks of the strict patterns, for freer ways to write."""
    digits = _digits(text)
    if kind == "email":
        plain = re.sub(r"\s?[\[({]?\s?\bdot\b\s?[\])}]?\s?", ".", re.sub(r"\s?[\[({]?\s?(?:@|\bat\b)\s?[\])}]?\s?", "@", text))
        local, _, host = plain.partition("@")
        return bool(_LOCAL.match(local) and _HOST.fullmatch(host))
    if kind == "ip":
        parts = re.findall(r"[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) < 256 for p in parts)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits)
    return 9 <= len(digits) <= 15 and not digits == text


def stretches(text: str) -> list[tuple[int, int]]:
    """All parts of the text in which personal data can lie."""
    out: list[tuple[int, int, int]] = []
    for m in _SIGN.finditer(text):
        start, end, digits = max(0, m.start() - REACH), min(len(text), m.end() + REACH), LEAST_DIGITS if m[1] else 1
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end, out[-1][2] + digits)
        else:
            out.append((start, end, digits))
    return [(start, end) for start, end, digits in out if digits >= LEAST_DIGITS]


def _fits(parts: list[str], tagger: Tagger) -> list[np.ndarray]:
    """How well each kind fits each character of each part, joined from all windows over it."""
    codes = [symbols(part) for part in parts]
    windows = [(i, at) for i, c in enumerate(codes) for at in range(0, max(len(c) - SHARED, 1), WINDOW - SHARED)]
    fits = [np.zeros((len(c), len(KINDS) + 1), np.float32) for c in codes]
    weights = [np.zeros((len(c), 1), np.float32) for c in codes]
    for first in range(0, len(windows), WINDOWS):
        some = windows[first : first + WINDOWS]
        found = tagger.emissions([codes[i][at : at + WINDOW] for i, at in some])
        for (i, at), fit in zip(some, found, strict=True):
            place = np.arange(len(fit), dtype=np.float32)
            trust = np.minimum(place + 1, len(fit) - place)[:, None]  # low at the edges
            fits[i][at : at + WINDOW] += fit * trust
            weights[i][at : at + WINDOW] += trust
    return [fit / weight for fit, weight in zip(fits, weights, strict=True)]


def tagged(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text."""
    out: list[list[Span]] = [[] for _ in texts]
    parts = [(i, start, end) for i, text in enumerate(texts) for start, end in stretches(text)]
    for (i, start, _), fit in zip(parts, _fits([texts[i][a:b] for i, a, b in parts], tagger), strict=True):
        labels = tagger.decode(fit)
        edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
        for a, b in pairwise(edges):
            if labels[a]:
                kind, part = KINDS[labels[a] - 1], texts[i][start + a : start + b]
                a += len(part) - len(part.lstrip(" .,:;-\n"))
                part = part.strip(" .,:;-\n")
                if kind == "ip" and (numbers := _NUMBERS.search(part)):  # without letters tagged by mistake
                    a, part = a + numbers.start(), numbers[0]
                if _holds_up(kind, part):
                    out[i].append((kind, start + a, start + a + len(part)))
    return out


def find_personal_data(texts: pa.Array, tagger: Tagger | None = None) -> list[list[Span]]:
    """All personal data of each text. What only the tagger finds has kinds such as ``tagged_phone``."""
    tagger = tagger or trained_tagger()
    values = [text or "" for text in texts.to_pylist()]
    out: list[list[Span]] = []
    rank = {k: i for i, k in enumerate(KINDS)}
    for text, more in zip(values, tagged(values, tagger), strict=True):
        found = plain_personal_data(text)
        free = [s for s in more if all(s[2] <= a or s[1] >= b for _, a, b in found)]
        found += [(f"tagged_{kind}", a, b) for kind, a, b in free]
        out.append(sorted(found, key=lambda s: (s[1], rank.get(s[0], len(rank)), s[0], s[2])))
    return out


def personal_data_spans(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Replaces the text column by the personal data in it; see ``spans.with_spans`` for odd input."""
    tagger = trained_tagger()
    return with_spans(df, lambda texts: find_personal_data(texts, tagger), text, spans)


def mask_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with all personal data masked in the text."""
    tagger = trained_tagger()
    return with_masked_text(df, lambda texts: find_personal_data(texts, tagger), text)
