"""Personal data replaced by keyed surrogates of the same type and format.

A surrogate is made by a keyed permutation of the strings that share the
entity's pattern: digits become digits, vowels vowels and consonants
consonants of the same script, case and punctuation stay. One value therefore
has the same surrogate in every document (coreference), and two values never
share one (distinctness), without a table of all entities: tasks need no
shuffle and no memory beyond a block of texts.

Classes that must not meet are kept apart by walking on in the permutation
until the result passes a collision check: numbers with a valid check digit stay valid
and the others invalid, and a permuted name is never one of the listed given
names, which are permuted among those of their own gender.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b
from ipaddress import AddressValueError, IPv6Address

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Letters and digits that may stand for each other.
ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäëïöü", "ñçßśšžřćčłğ",
    "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
_PLACE = {c: (a, i) for a in ALPHABETS for i, c in enumerate(a)}
# Common given names by gender.
FEMALE = ("Alice", "Anna", "Carmen", "Clara", "Elena", "Emma", "Eva", "Julia", "Laura", "Lucia", "Maria", "Marie",
          "Mary", "Nina", "Olga", "Paula", "Petra", "Sarah", "Sofia", "Susan")
MALE = ("Adam", "Carlos", "Daniel", "David", "Felix", "Hans", "Henry", "Jack", "James", "Jean", "John", "Juan",
        "Karl", "Louis", "Luis", "Martin", "Oscar", "Paul", "Peter", "Thomas")
HONORIFICS = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Herr", "Frau", "Monsieur", "Madame", "Mme", "Señor", "Señora", "Sr", "Sra")

_COARSE = re.compile(r"[0-9@]")
_CODED = re.compile(
    r"(?P<email>(?<![\w.+%-])[\w.+%-]++@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
    r"|(?P<ip>(?<![\w.])(?:\d{1,3}\.){3}\d{1,3}(?!\w|\.\d)"
    r"|(?<![\w:.])(?=[A-Fa-f:]*[0-9])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
    r"|(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,6})?)(?![\w:]))"
    r"|(?P<phone>(?<!\w)(?:\+1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
    r"|(?<!\w)(?:\+1[ .-]?)?\d{3}[ .-]\d{3}[ .-]\d{4}(?!\w)"
    r"|(?<!\w)\+\d{1,3}(?:[ .-]?\(?\d{2,4}\)?){2,4}(?!\w)"
    # National numbers as written in France, Germany and Spain.
    r"|(?<![\w+])(?<!\d[ .-])(?:0[1-9](?:[ .-]?\d{2}){4}|\(?0[1-9]\d{1,3}\)?[ /-]{1,3}\d{3,8}(?:[ -]\d{2,5}){0,2}"
    r"|[6-9]\d{2}(?:[ .-]\d{3}){2}|[6-9]\d{2}(?:[ .-]\d{2}){3})(?!\w|[ .-]\d))"
    r"|(?P<card>(?<!\w)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w))"
    r"|(?P<social>(?<!\w)\d{3}-\d{2}-\d{4}(?!\w))"
    r"|(?P<iban>(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w))"
    r"|(?P<secret>(?<!\w)(?=[a-z]*\d)(?:[0-9a-f]{32,}|[0-9A-F]{32,}|(?:sk|pk|ghp|AKIA)[-_A-Za-z0-9]{16,})(?!\w))")
_NAME = r"[^\W\d_][^\W\d_]+(?:[-'’][^\W\d_]+)*"
_NAMED = re.compile(rf"\b(?:{'|'.join(HONORIFICS)})\b\.? +(?P<first>{_NAME})(?: +(?P<last>{_NAME}))?")
_GIVEN = re.compile(rf"\b(?P<first>{'|'.join(FEMALE + MALE)}) +(?P<last>{_NAME})")


@lru_cache(maxsize=None)
def _row_of_letters(row: int) -> dict[str, tuple[str, int]]:
    """Places of the letters and digits outside ALPHABETS among 256 code points: by script and kind, lone ones together."""
    kinds: dict[tuple[str, ...], str] = {}
    for c in map(chr, range(row << 8, (row + 1) << 8)):
        if (c.isalpha() or c.isdecimal()) and c not in _PLACE and c.lower() == c:
            kind = unicodedata.category(c), unicodedata.name(c, "").split(" ")[0], str(len(c.upper()) == 1 and c.upper().lower() == c)
            kinds[kind] = kinds.get(kind, "") + c
    alphabets = [a for a in kinds.values() if len(a) > 1] + ["".join(a for a in kinds.values() if len(a) == 1)]
    return {c: (a, i) for a in alphabets for i, c in enumerate(a)}


def _place(c: str) -> tuple[str, int] | None:
    """The alphabet of a letter or digit and its place there; None for other characters."""
    c = c.lower()
    if len(c) != 1:
        return None
    return _PLACE.get(c) or (None if c.isascii() else _row_of_letters(ord(c) >> 8).get(c))


class Surrogates:
    """Replacements under one secret key."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()
        self.of = lru_cache(maxsize=1 << 16)(self._of)

    def _number(self, *parts: object) -> int:
        return int.from_bytes(blake2b("\x1f".join(map(str, parts)).encode(), key=self.key, digest_size=64).digest())

    def permuted(self, text: str, kind: str) -> str:
        """Another string of the same pattern; different strings stay different."""
        places = [_place(c) for c in text]
        moved = [i for i, p in enumerate(places) if p]
        pattern = "".join(places[i][0][0] if places[i] else c for i, c in enumerate(text.lower())) if moved else ""
        halves = [moved[::2], moved[1::2]]
        sizes, values = [1, 1], [0, 0]
        for h in (0, 1):
            for i in halves[h]:
                alphabet, at = places[i]
                values[h], sizes[h] = values[h] * len(alphabet) + at, sizes[h] * len(alphabet)
        # The next string in a keyed order of all strings of the pattern: never `text` itself.
        for r in range(ROUNDS):
            h = r % 2
            values[h] = (values[h] + self._number(kind, r, pattern, values[1 - h])) % sizes[h]
        carry, values[0] = divmod(values[0] + 1, sizes[0])
        values[1] = (values[1] + carry) % sizes[1]
        for r in reversed(range(ROUNDS)):
            h = r % 2
            values[h] = (values[h] - self._number(kind, r, pattern, values[1 - h])) % sizes[h]
        out = list(text)
        for h in (0, 1):
            for i in reversed(halves[h]):
                values[h], at = divmod(values[h], len(places[i][0]))
                new = places[i][0][at]
                out[i] = new.upper() if text[i] != text[i].lower() and len(new.upper()) == 1 else new
        return "".join(out)

    def walked(self, text: str, kind: str, allowed: Callable[[str], bool]) -> str:
        """The next permuted string that is allowed, as `text` itself is."""
        text = self.permuted(text, kind)
        while not allowed(text):
            text = self.permuted(text, kind)
        return text

    def name(self, name: str) -> str:
        for listed in (FEMALE, MALE):
            if name.capitalize() in listed:
                order = sorted(listed, key=lambda n: self._number("given", n))
                new = order[(order.index(name.capitalize()) + 1) % len(order)]
                return new.upper() if name.isupper() else new
        return self.walked(name, "name", lambda n: n.capitalize() not in FEMALE + MALE)

    def _of(self, kind: str, value: str) -> str:
        if kind == "name":
            return self.name(value)
        if kind == "email":
            local, domain = value.rsplit("@", 1)
            site, _, top = domain.rpartition(".")
            return f"{self.permuted(local, 'local')}@{self.permuted(site, 'site')}.{top}"
        if kind == "ip" and ":" in value:
            try:
                number = int(IPv6Address(value))
            except AddressValueError:
                return self.permuted(value, kind)
            # The first group tells the type of address and stays.
            return str(IPv6Address(number >> 112 << 112 | self._shifted(number % (1 << 112), 1 << 112, "ipv6")))
        if kind == "ip":
            octets = [int(o) for o in value.split(".")]
            if max(octets) > 255:
                return self.permuted(value, kind)
            return self._address(octets)
        digits = "".join(c for c in value if c.isdecimal())
        if kind == "phone":
            # The national number is permuted alone, so that it reads the same with and without a country code.
            code = _country_code(value, digits)
            number = digits[len(code):]
            return _refilled(value, code + self.walked(number, kind, lambda d: _first_digit_class(d) == _first_digit_class(number)))
        if kind == "card":
            valid = _has_check_digit(digits)
            return _refilled(value, self.walked(digits, kind, lambda d: _has_check_digit(d) == valid))
        if kind == "secret" and not set(value.lower()) - set("0123456789abcdef"):
            number = self._shifted(int(value, 16), 16 ** len(value), f"hex{len(value)}")
            new = f"{number:0{len(value)}x}"
            return new.upper() if value.upper() == value else new
        return self.permuted(value, kind)

    def _shifted(self, number: int, size: int, kind: str) -> int:
        """A keyed permutation of the numbers below `size`, a perfect square or twice one."""
        half = 1 << (size.bit_length() // 2)
        high, low = divmod(number, half)
        for r in range(ROUNDS // 2):
            high = (high + self._number(kind, r, "high", low)) % (size // half)
            low = (low + self._number(kind, r, "low", high)) % half
        return high * half + low

    def _address(self, octets: list[int]) -> str:
        usable = 1 <= octets[0] <= 223
        number = int.from_bytes(bytes(octets))
        while True:
            number = self._shifted(number, 1 << 32, "ip")
            if (1 <= number >> 24 <= 223) == usable:
                return ".".join(map(str, number.to_bytes(4)))

    def replace(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """The text with surrogates, and (kind, start, end) of each in it."""
        found: list[tuple[int, int, str]] = []
        if _COARSE.search(text):
            found = [(m.start(), m.end(), m.lastgroup) for m in _CODED.finditer(text)]
        names = {part for m in (*_NAMED.finditer(text), *_GIVEN.finditer(text))
                 if m.re is _NAMED or m["last"][0].isupper() for part in m.groups() if part and part[0].isupper()}
        if names:
            # A name once introduced with a title is the same person wherever it stands.
            again = re.compile(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(names, key=len, reverse=True)))})(?!\w)")
            taken = [(a, b) for a, b, _ in found]
            found += [(m.start(), m.end(), "name") for m in again.finditer(text)
                      if not any(a < m.end() and m.start() < b for a, b in taken)]
        out, spans, done, length = [], [], 0, 0
        for start, end, kind in sorted(found):
            new = self.of(kind, text[start:end])
            out += [text[done:start], new]
            length += start - done + len(new)
            spans.append((kind, length - len(new), length))
            done = end
        return ("".join([*out, text[done:]]), spans) if found else (text, [])


def _country_code(value: str, digits: str) -> str:
    """The digits before the national number: a country's code, or the 0 that stands for it."""
    if value.startswith("+"):
        return next((c for c in ("1", "33", "34", "49") if digits.startswith(c)), digits[:-10])
    return "0" if digits[0] == "0" and [len(part) for part in re.findall(r"\d+", value)] != [3, 3, 4] else ""


def _first_digit_class(digits: str) -> int:
    """0, 1 to 5 or 6 to 9: tells apart what kinds of number a first digit allows."""
    return (digits[:1] > "0") + (digits[:1] > "5")


def _refilled(value: str, digits: str) -> str:
    """`value` with its digits replaced in order."""
    left = iter(digits)
    return "".join(next(left) if c.isdecimal() else c for c in value)


def _has_check_digit(digits: str) -> bool:
    """Whether the last digit is the check digit of the others (Luhn's rule)."""
    doubled = [2 * int(c) for c in digits[-2::-2]]
    return (sum(int(c) for c in digits[-1::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _replaced(key: str, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        surrogates = Surrogates(key)
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            texts, spans = [], []
            for value in batch[text_col]:
                text, found = (None, []) if value.as_py() is None else surrogates.replace(value.as_py())
                texts.append(text)
                spans.append([dict(zip(("kind", "start", "end"), s)) for s in found])
            columns = [pa.array(texts, c.type) if name == text_col else c for name, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, kind)], [*batch.schema.names, SPANS])
    return run


SPANS = "surrogates"


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """The documents with personal data in `text_col` replaced, and one column more:
    `surrogates`, the kind and place of each replacement in the new text.

    A column of that name in the input is replaced. All rows and all other
    columns pass unchanged, repeated rows and NULL and empty texts included.
    """
    docs = docs.drop(SPANS).withColumn(text_col, F.col(text_col).cast("string"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(_replaced(key, text_col), f"{fields}, {SPANS} array<struct<kind:string,start:int,end:int>>")
