"""Find credentials in texts, source code and configuration."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwatch.llm.textbytes import text_batches

#: Stands in a text in place of a finding.
MASK = "[secret]"
#: Kinds of findings, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
MIN_ASSIGNED = 12

#: Parts of names that say that a value is secret, with their weight; the weights of a name's parts are added.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "pass": 3, "secret": 3, "token": 3, "credential": 3, "credentials": 3, "apikey": 3,
    "auth": 2, "bearer": 2, "private": 2, "access": 1, "api": 1, "key": 2, "encryption": 1, "signing": 1, "client": 1, "salt": 2,
}
#: Values that stand for a secret without being one: such a word on its own or set apart by marks that random values don't use, and masked or shortened values.
PLACEHOLDER = re.compile(
    r"(?i)(?<![a-z0-9+/=])(?:change[_-]?(?:me|it)|example|placeholder|your|dummy|redacted|todo|none|null|true|false|undefined|x{3,})\d*(?![a-z0-9+/=])|\*\*\*|\.\.\."
)
#: Letters that no spoken word has: four consonants or vowels in a row, or no vowel at all.
_UNSPOKEN = re.compile(r"[^aeiouyà-öø-ÿ]{4}|[aeiouyà-öø-ÿ]{4}|^[^aeiouyà-öø-ÿ]*$")
_ONE_SOUND = re.compile("sch|[cpst]h|ck")
_LETTERS = re.compile(r"[^\W\d_]+")
#: Weight of the name and bits of the value from which a literal is reported.
MIN_NAME, MIN_BITS = 3, 28

# One token of source or configuration text: a comment, a quoted string, a name, a number-like word or a mark.
_TOKEN = re.compile(
    r"""(?P<string>"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|`(?:[^`\\\n]|\\.)*`)"""
    r"""|(?P<word>[A-Za-z0-9_$][^\s:=,;()\[\]{}"'`<>#]*(?:==?(?=\s*$))?)"""
    r"""|(?P<mark>:=|=>|==|!=|[:=+.,;(){}\[\]\n])""",
    re.M,
)
_SIGN = re.compile("[:=]")
_NAME = re.compile(r"[A-Za-z_$][\w$.-]*", re.A)
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_weight(name: str) -> int:
    """How strongly a variable or setting name says that its value is secret; a name for an id, file or count doesn't."""
    parts = [p.lower() for p in _PART.findall(name)]
    if not parts or parts[-1] in ("id", "name", "file", "path", "url", "count", "length", "size", "type", "field", "label", "expiry", "ttl"):
        return 0
    return sum(SENSITIVE.get(p, 0) for p in dict.fromkeys(parts))


def is_spoken(letters: str) -> bool:
    """Whether letters could be a word."""
    return not _UNSPOKEN.search(_ONE_SOUND.sub("k", letters.lower()))


def word_letters(value: str) -> int:
    """How many characters of a value belong to words, as in ``user_password`` or ``getAuthToken``."""
    n = 0
    for run in _LETTERS.findall(value):
        if run.islower() or run.isupper() or run.istitle():
            n += len(run) if len(run) <= 3 or is_spoken(run) else 0
        else:
            n += sum(len(part) for part in _PART.findall(run) if len(part) > 2 and is_spoken(part))
    return n


def value_bits(value: str) -> float:
    """Entropy of a value's characters times their number; 0 for placeholders. Without digits, the letters of words don't count."""
    if len(value) < 8 or PLACEHOLDER.search(value) or re.search(r"\s|\$\{|^\$|%\(|\{\{", value):
        return 0.0
    n = len(value)
    bits = -sum(c * log2(c / n) for c in Counter(value).values())
    return bits if re.search(r"\d", value) else bits * (1 - word_letters(value) / n)


def assignments(text: str) -> list[tuple[str, list[tuple[int, int]], list[str]]]:
    """Every assignment as its name, the places of the literals it gets (without quotes) and the other names it is made of.

    Reads ``name = "value"``, ``name: value``, ``"name": "value"``, ``name := value``
    and joined values (``"a" + "b" + other``) line by line.
    """
    found, end = [], -1
    while sign := _SIGN.search(text, end + 1):
        begin = text.rfind("\n", end + 1, sign.start()) + 1 or end + 1
        end = text.find("\n", sign.start())
        end = len(text) if end < 0 else end
        tokens = [(m.lastgroup, m[0], m.start(), m.end()) for m in _TOKEN.finditer(text, begin, end)]
        for i in range(1, len(tokens) - 1):
            kind, name = tokens[i - 1][:2]
            name = name[1:-1] if kind == "string" else name
            if tokens[i][1] not in (":", "=", ":=", "=>") or kind == "mark" or not _NAME.fullmatch(name):
                continue
            literals, names = [], []
            for at in range(i + 1, len(tokens), 2):
                kind, value, a, b = tokens[at]
                after = tokens[at + 1][1] if at + 1 < len(tokens) else ""
                if kind == "mark" or (kind == "word" and after in ("(", "[")):
                    break
                if kind == "string":
                    literals.append((a + 1, b - 1))
                else:
                    names.append(value)
                    if at == i + 1 and after not in ("+", "."):
                        literals.append((a, b))
                if after not in ("+", "."):
                    break
            found.append((name, literals, names))
    return found


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Places of the literals that reach a sensitive name, directly or through other names, and are random enough.

    The strings joined in one assignment are judged together.
    """
    by_name: dict[str, list] = {}
    for name, literals, names in assignments(text):
        by_name.setdefault(name, []).append((literals, names))
    todo = [name for name in by_name if name_weight(name) >= MIN_NAME]
    reached, found = set(todo), set()
    while todo:
        for literals, names in by_name[todo.pop()]:
            if value_bits("".join(text[a:b] for a, b in literals)) >= MIN_BITS:
                found.update((a, b) for a, b in literals if text[a:b] not in by_name)
            fresh = {n for n in names if n in by_name} - reached
            reached |= fresh
            todo += fresh
    return sorted(found)


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All findings of a text as ``(kind, start, end)`` in code points, end exclusive, by start and kind.

    ``assign`` is a sensitive word with a value of 12 or more characters,
    ``access`` an access key id, ``hex`` a run of 16 or more lower-case
    hexadecimal digits. ``literal`` is a value that reaches a sensitive name by
    assignment, if it is random enough and not inside another finding.
    """
    spans = []
    signs = ":" in text or "=" in text
    if signs:
        spans += [("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in _ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    if signs:
        base = _merged([(a, b) for _, a, b in spans])
        covered = lambda a, b: (at := bisect_right(base, a, key=lambda s: s[0])) and b <= base[at - 1][1]
        spans += [("literal", a, b) for a, b in sensitive_literals(text) if not covered(a, b)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _merged(spans: list[tuple[int, int]]) -> list[list[int]]:
    """Spans with overlapping ones joined, in order."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a < out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return out


def scan_secrets(docs: DataFrame, text: str = "text", mask: str | None = None) -> DataFrame:
    """Add ``secrets``, the findings of `find_secrets` as an array of ``(kind, start, end)``, to every document.

    Texts are scanned whole. Null and empty texts have an empty array. A column
    of that name is replaced. With a ``mask``, the texts come back redacted as by
    `redact`, from the same pass; the places are those in the texts as given.
    """
    docs = docs.drop("secrets")
    span = T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*docs.schema.fields, T.StructField("secrets", T.ArrayType(span))])
    arrow_span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    place = docs.columns.index(text)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, place):
            columns, texts = batch.columns, batch.column(place).to_pylist()
            found = [find_secrets(t or "") for t in texts]
            if mask is not None and any(found):
                columns[place] = pa.array([mask_spans(t, [s[1:] for s in spans], mask) if spans else t for t, spans in zip(texts, found)], columns[place].type)
            places = [[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(places, pa.list_(arrow_span))], names=schema.names)

    return docs.mapInArrow(run, schema)


def spans_text(spans: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def mask_spans(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    """The text with the places of ``spans``, sorted by start, replaced by ``mask``; overlapping ones are replaced once."""
    parts, at = [], 0
    for start, end in spans:
        if start >= at:
            parts += text[at:start], mask
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact(text: Column, spans: Column, mask: str = MASK) -> Column:
    """The text with every finding replaced by ``mask``; overlapping findings are replaced once. Null stays null."""

    @F.arrow_udf(T.StringType())
    def masked(texts: pa.Array, found: pa.Array) -> pa.Array:
        rows = zip(texts, found)
        return pa.array([mask_spans(t.as_py(), [(s["start"], s["end"]) for s in f.as_py()], mask) if t.is_valid and f.is_valid else t.as_py() for t, f in rows], pa.string())

    return masked(text, spans)
