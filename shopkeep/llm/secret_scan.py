"""Find credentials in texts, also where they are encoded.

Each text is scanned as it is.  Then its encoded parts are unwrapped and
scanned in turn, and theirs too, until nothing is left to unwrap.  A layer
seen before at the same place is not opened again, so data that unpacks to
itself ends.  What is found in a layer is reported at the place in the
original text it came from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import hashlib
import lzma
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.texts import documents, keep_columns
from shopkeep.session import ship_library

KINDS = ("assign", "access", "hex")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

#: A stretch in which escapes can stand, and the end of a complete one.
_ESCAPES = re.compile(r"[%\\][%\\ux0-9A-Fa-f]+")
_ESCAPE_END = re.compile(r"(%|\\x|\\u[0-9A-Fa-f]{2})[0-9A-Fa-f]{2}\Z")
_HEX_DIGITS = frozenset("0123456789ABCDEFabcdef")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_BASE64_LINES = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[\t\x20]*[A-Za-z0-9+/_-]+)*={0,2}")
_STANDARD = str.maketrans("-_", "+/")
#: Ends of what no secret and no encoded part goes on behind: a character that neither has, or a short line.
_BREAK = re.compile(r"""[^A-Za-z0-9+/_=.%\\"':\t\r\n\x20-]|(?<=\n)[^\n]{0,15}\n|[^A-Za-z0-9+/_=\t\r\n\x20-]\r?\n""")
_NO_BASE64 = re.compile(r"[^A-Za-z0-9+/_\t\r\n\x20-]|(?<=\S)\x20")
_CONTROLS = re.compile(r"[^\t\n\r\x20-\x7e\x80-\U0010ffff]")

#: Packed layers of any size are read in pieces.  A stretch without any place to
#: cut may get this long; then base64 is decoded in steps, and anything else is
#: cut with an overlap and reported as unread.
MAX_LAYER_BYTES = 64 << 20
#: Bytes that are unpacked at a time.
STEP = 1 << 20
#: Lines of at least this width that are equally long are read as one base64 token; packed ones may be narrower.
LINE_WIDTH = 60

ZLIB = b"\x78"
#: Decompressors by what their data begins with.  The strongest xz preset takes 65 MB.
PACKERS = {b"\x1f\x8b\x08": lambda: zlib.decompressobj(31), ZLIB: zlib.decompressobj, b"BZh": bz2.BZ2Decompressor,
           b"\xfd7zXZ\x00": lambda: lzma.LZMADecompressor(memlimit=256 << 20)}


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the secrets that ``text`` shows as they are, in order."""
    found = [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    small = text.lower()
    if any(name in small for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    return sorted(found)


class _Layer:
    """A text unwrapped from another, with the parts that were replaced."""

    def __init__(self, text: str, source: _Layer | None = None, parts: list[tuple[int, int, int, int]] = ()):
        self.text, self.source, self.parts = text, source, parts
        self.begins = [part[0] for part in parts]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span of the outermost text that ``start:end`` of this layer came from."""
        layer = self
        while layer.source is not None:
            start, end, layer = layer._back(start, 2), layer._back(end - 1, 3), layer.source
        return start, end

    def _back(self, at: int, side: int) -> int:
        """The place in the source of a character: its start (2) or its end (3)."""
        last = bisect_right(self.begins, at) - 1
        if last < 0:
            return at + side - 2
        _, stop, *source = self.parts[last]
        return source[side - 2] if at < stop else source[1] + at - stop + side - 2


def _characters(escapes: str) -> Iterator[tuple[str, int, int]]:
    """What a stretch of escapes stands for in the end, with the place of each part.

    A decoded character may complete or begin another escape, so each is put
    back and looked at again; nested escapes take one pass, however deep.
    """
    read = []  # character, start, and the code of half a character with its kind
    for at, character in enumerate(escapes):
        read.append((character, at, None))
        while read[-1][0] in _HEX_DIGITS and (found := _ESCAPE_END.search("".join([c for c, *_ in read[-6:]]))):
            kind, code = found[0][0], int(found[0].lstrip("%\\ux"), 16)
            is_half = code > 0x7F if kind == "%" else 0xD800 <= code < 0xE000
            start = read[-len(found[0])][1]
            del read[-len(found[0]):]
            read.append(("\ufffd", start, (kind, code)) if is_half else (chr(code), start, None))
    ends = [start for _, start, _ in read[1:]] + [len(escapes)]
    for kind, group in groupby(zip(read, ends), lambda part: part[0][2] and part[0][2][0]):
        if kind is None:
            yield from ((character, start, end) for (character, start, _), end in group)
            continue
        halves = [(code, start, end) for (_, start, (_, code)), end in group]
        data = bytes(code for code, *_ in halves).decode("utf-8", "replace") if kind == "%" else b"".join(
            code.to_bytes(2, "little") for code, *_ in halves).decode("utf-16-le", "replace")
        yield data, halves[0][1], halves[-1][2]


def _unescaped(layer: _Layer) -> _Layer | None:
    """``layer`` with all URL and Unicode escapes decoded in place."""
    out, parts, last, length = [], [], 0, 0
    for stretch in _ESCAPES.finditer(layer.text):
        for plain, start, end in _characters(stretch[0]):
            if end - start == 1:
                continue
            start, end = start + stretch.start(), end + stretch.start()
            length += start - last
            out += [layer.text[last:start], plain]
            parts.append((length, length + len(plain), start, end))
            length, last = length + len(plain), end
    return _Layer("".join([*out, layer.text[last:]]), layer, parts) if parts else None


def _steps(packed, data: bytes) -> Iterator[bytes]:
    """What ``packed`` makes of ``data``, at most ``STEP`` bytes at a time."""
    while True:
        content = packed.decompress(data, STEP)
        yield content
        data = getattr(packed, "unconsumed_tail", b"")
        if packed.eof or len(content) < STEP and not data:
            return


def _unpack(blocks: Iterator[bytes], magic: bytes, unread: list[str]) -> Iterator[bytes]:
    """The content of all compressed streams that follow each other, and what stands behind them.

    Adds to ``unread`` if a stream is broken or ends too early.
    """
    packed, data, any_content = PACKERS[magic](), b"", False
    for block in chain(blocks, [None]):
        data += block or b""
        while data:
            if packed is None:
                data = data.lstrip(b"\0")
                if len(data) < len(magic) and block is not None:
                    break
                if not data.startswith(magic):
                    yield from chain([b"\n", data], blocks)
                    return
                packed = PACKERS[magic]()
            try:
                for content in _steps(packed, data):
                    any_content = any_content or bool(content)
                    yield content
            except (zlib.error, OSError, lzma.LZMAError, EOFError):
                if any_content or magic != ZLIB:  # two bytes alone do not tell that data is compressed
                    unread.append("broken")
                return
            data, packed = (packed.unused_data, None) if packed.eof else (b"", packed)
    if packed is not None and (any_content or magic != ZLIB):
        unread.append("cut short")


def _ahead(blocks: Iterator[bytes]) -> tuple[bytes, Iterator[bytes]]:
    """The first ``STEP`` bytes or more, and the blocks behind them."""
    head, size = [], 0
    for block in blocks:
        head.append(block)
        size += len(block)
        if size >= STEP:
            return b"".join(head), blocks
    return b"".join(head), iter(())


def _contents(data: bytes, unread: list[str], rest: Iterator[bytes] = iter(())) -> Iterator[bytes] | None:
    """``data`` and the ``rest`` unpacked as often as it was packed; None if it is not compressed."""
    head, seen, is_packed = data, set(), False
    while magic := next((m for m in PACKERS if head.startswith(m)), None):
        digest = hashlib.blake2b(head).digest()
        if digest in seen:
            break
        seen.add(digest)
        before = len(unread)
        inner, behind = _ahead(_unpack(chain([head], rest), magic, unread))
        if not inner and len(unread) == before and magic == ZLIB:
            break
        head, rest, is_packed = inner, behind, True
    return chain([head], rest) if is_packed else None


def _last_break(text: str, start: int) -> int:
    """The end of the last break in ``text`` behind ``start``, or 0."""
    for low in (max(start, len(text) - 4096), start):
        last = 0
        for found in _BREAK.finditer(text, low):
            last = found.end()
        if last:
            return last
    return 0


def _token_start(text: str) -> int:
    """Where the base64 token begins that reaches to the end of ``text``."""
    start = 0
    for found in _NO_BASE64.finditer(text):
        start = found.end()
    while 0 <= (line := text.find("\n", start)) and line - start < (text.find("\n", line + 1) % (len(text) + 1)) - line - 1:
        start = line + 1  # a token's first line is no shorter than its second
    return start


def _unwrapped(texts: Iterator[str], behind: list[str]) -> Iterator[bytes]:
    """What a base64 token decodes to that begins ``texts``.

    Leaves in ``behind`` the secrets that the token itself shows, and the text that follows it.
    """
    digits, last, shown = "", "", {}
    for text in texts:
        end = _NO_BASE64.search(text)
        part = text[:end.start()] if end else text
        last += part
        shown.update((kind, last[start:min(stop, start + 99)]) for start, kind, stop in find_plain(last))
        last = last[-99:]
        digits += "".join(part.split()).translate(_STANDARD)
        if end:
            last += text[end.start():]
            break
        whole = len(digits) // 4 * 4
        yield base64.b64decode(digits[:whole])
        digits = digits[whole:]
    behind += [*(f"{secret}\n" for secret in shown.values()), last]
    if len(digits) % 4 != 1:
        yield base64.b64decode(digits + "=" * (-len(digits) % 4))


def _pieces(blocks: Iterator[bytes], unread: list[str]) -> Iterator[str]:
    """The text of ``blocks`` in pieces that cut through no secret and no encoded part.

    Secrets are ASCII, so bytes of any encoding that contains it are read as Latin-1.
    """
    decode, held, tried = (lambda data: data.decode("latin-1")), "", 0
    for block in blocks:
        held += decode(block)
        if len(held) - tried < min(STEP, MAX_LAYER_BYTES):
            continue
        if cut := _last_break(held, max(0, tried - 20)):
            yield held[:cut]
            held = held[cut:]
        elif len(held) > MAX_LAYER_BYTES and (start := _token_start(held)) < len(held) // 2:
            yield held[:start + 15]  # enough of the token to be a value, too little to be opened
            behind = []
            token = (held[at:at + STEP] for at in range(start, len(held), STEP))
            yield from _large_token(chain(token, map(decode, blocks)), behind, unread)
            held = "".join(behind)
        elif len(held) > MAX_LAYER_BYTES:
            unread.append("without a break")
            yield held
            held = held[-STEP:]
        tried = len(held)
    yield held


def _large_token(texts: Iterator[str], behind: list[str], unread: list[str]) -> Iterator[str]:
    """The text inside a base64 token that is too large to be held."""
    data = _unwrapped(texts, behind)
    head, rest = _ahead(data)
    if blocks := _contents(head, unread, rest):
        yield from _pieces(blocks, unread)
    else:
        yield from (text for text in _pieces(chain([head], rest), unread) if not _CONTROLS.search(text))
    for _ in data:  # what follows the token is known at its end
        pass


def _opened(token: str, unread: list[str]) -> Iterator[str]:
    """The text inside a base64 token, in pieces; nothing if it holds none."""
    body = "".join(token.split()).rstrip("=").translate(_STANDARD)
    try:
        data = base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return
    if blocks := _contents(data, unread):
        yield from _pieces(blocks, unread)
        return
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return
    if not _CONTROLS.search(text):
        yield text


def _is_new(places: list[tuple[int, int]], start: int, end: int) -> bool:
    """Add a span to sorted ``places`` unless it overlaps one of them."""
    after = bisect_left(places, (end,))
    if after and places[after - 1][1] > start:
        return False
    places.insert(after, (start, end))
    return True


def _tokens(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start and end of the base64 tokens of ``text``, and whether one is wrapped over several lines."""
    for found in _BASE64_LINES.finditer(text):
        lines = [(m.start() + found.start(), m.end() + found.start()) for m in re.finditer(r"[^\s]+", found[0])]
        at = 0
        while at < len(lines):
            (start, end), next_at = lines[at], at + 1
            first, width = text[start:end], end - start
            if width % 4 == 0:
                is_packed = base64.b64decode(first[:8].translate(_STANDARD)).startswith(tuple(PACKERS))
                again = first[:4] if is_packed else first  # another token that begins, or is, like this one
                while (is_packed or width >= LINE_WIDTH) and next_at < len(lines):
                    low, high = lines[next_at]
                    if high - low > width or (high - low) % 4 or text.startswith(again, low):
                        break
                    next_at += 1
                    if high - low < width:
                        break
            if next_at > at + 1:
                yield start, lines[next_at - 1][1], True
            elif _BASE64.fullmatch(first):
                yield start, end, False
            at = next_at


def _inner(layer: _Layer, unread: dict[str, list]) -> Iterator[_Layer]:
    """The layers that ``layer`` holds."""
    for start, end, is_wrapped in _tokens(layer.text):
        token, broken, opened = layer.text[start:end], [], False
        for text in _opened(token, broken):
            opened = True
            yield _Layer(text, layer, [(0, len(text), start, end)])
        if broken:
            _is_new(unread.setdefault(token.rstrip("="), []), *layer.origin(start, end))
        if is_wrapped and not opened:
            for line in _BASE64.finditer(layer.text, start, end):
                for text in _opened(line[0], []):
                    yield _Layer(text, layer, [(0, len(text), *line.span())])
    if found := _unescaped(layer):
        yield found


def find_secrets(text: str | None) -> dict:
    """All secrets of a text: those in plain sight, those in layers, and layers not read in full."""
    top = _Layer(text or "")
    plain = find_plain(top.text)
    hidden, seen, unread, work = set(), {}, {}, [iter([top])]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        digest = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        if not layer.text or not _is_new(seen.setdefault(digest, []), *layer.origin(0, len(layer.text))):
            continue
        if layer is not top:
            hidden.update((start, kind, end) for begin, kind, stop in find_plain(layer.text)
                          for start, end in [layer.origin(begin, stop)])
        work.append(_inner(layer, unread))
    shown = set(plain)
    entry = lambda span: {"kind": KINDS[span[1]], "start": span[0], "end": span[2], "plain": span in shown}
    return {"found": [entry(span) for span in sorted(hidden.union(plain))], "unread_layers": sum(map(len, unread.values()))}


def scan_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets`` and ``unread_layers``.

    ``secrets`` lists kind, start and end (exclusive, in characters of the
    original text) in order of start, and whether the secret stands there in
    plain sight.  One found inside an encoded part spans what it was decoded
    from, for base64 the whole token with all its lines.  ``unread_layers``
    counts packed layers that are broken, or in which a part longer than
    ``MAX_LAYER_BYTES`` had to be cut where a secret may be.  A null text holds
    nothing.  Input columns with these two names are replaced.
    """
    ship_library(docs.sparkSession)

    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([find_secrets(value) for value in texts], columns=["found", "unread_layers"])

    found = F.pandas_udf(scan, "found array<struct<kind: string, start: int, end: int, plain: boolean>>, unread_layers int")
    kept = [F.col(f"`{c}`") for c in keep_columns(docs, ["secrets", "unread_layers"])]
    return (docs.select(*kept, found(F.coalesce(F.col(text), F.lit(""))).alias("__found"))
            .select(*kept, F.col("__found.found").alias("secrets"), "__found.unread_layers"))


def _listed(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: plain secrets by kind, a digest of their places, and all places."""
    plain = F.filter("secrets", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scan_secrets(documents(spark, data_dir)).select(
        "doc_id", *map(count, KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"), "unread_layers")
