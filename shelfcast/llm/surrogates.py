"""Replacing personal data by surrogates that look and behave alike.

A surrogate comes from a keyed permutation: an identifier is read as a number
in the space of all identifiers of its form, and a small Feistel network under
a secret key maps that space onto itself, never a number onto itself. So the
same entity gets the same surrogate in every document, whatever else the
document holds, two entities never share one, and no table of replacements has
to be kept. Digits stay digits, letters keep their script, case and kind (vowel
or consonant), separators stay, and payment card numbers keep a valid check
digit. Addresses move to a top-level domain that is reserved for examples, where
no real one can be.

A name is recognised by its title. Each of its words has its own surrogate, which
takes its place wherever the document has that word again. Common first names
become others of the same gender; further words keep their last letter, which
often shows the gender in first names and surnames alike. Where a permuted word
would be a common first name, it is permuted again, as that surrogate belongs to
another name.

Numbers and names have no range that real ones can't be in. A surrogate may thus
be the number of somebody else; if that one is in the texts, it is replaced, too.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField

from shelfcast.llm.arrow import annotate, utf8

# Letters and digits that may take each other's place; capitals follow their small letters.
ALPHABETS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz",
    "áàâäéèêëíîïóôöúùûü", "çñ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
# Letters of scripts without capitals, as ranges; the first one is written without spaces.
UNCASED = ("一-龥ぁ-ゖァ-ヺ", "가-힣", "א-ת", "ء-غف-ي", "क-ह", "ก-ฮ", "ა-ჰ")
# First names by gender and script.
FIRST_NAMES = {
    ("f", "latin"): ("Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"),
    ("m", "latin"): ("Adam", "Daniel", "Felix", "Jonas", "Martin", "Oscar", "Paul", "Simon"),
    ("f", "cyrillic"): ("Анна", "Вера", "Елена", "Ирина", "Мария", "Нина", "Ольга", "Софья"),
    ("m", "cyrillic"): ("Антон", "Борис", "Глеб", "Иван", "Максим", "Олег", "Павел", "Юрий"),
}
_LISTED = {name: names for names in FIRST_NAMES.values() for name in names}
_LISTED |= {name.upper(): tuple(map(str.upper, names)) for name, names in _LISTED.items()}
TITLES = (
    "Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "госпожа",
    "Mr", "Herr", "Monsieur", "Señor", "господин",
)

# Small words inside names; they stay as they are.
PARTICLES = (
    "van", "von", "vom", "der", "den", "de", "del", "della", "di", "da", "dos", "du", "la", "le",
    "zu", "zur", "ten", "ter", "bin", "ibn", "al", "el",
)

# Words that start a sentence after an initial, as in "Mr B. He left".
_NO_NAMES = "He|She|It|They|We|The|But|And|In|Er|Sie|Es|Der|Die|Das|Il|Elle|Le|La|Él|Ella|El|Он|Она"
_CAPITAL = f"[{''.join(c for c in map(chr, range(0x41, 0x2000)) if c.isupper())}]"
_LETTER = r"(?:[^\W\d_]|[\u0300-\u036f])"
_INITIALS = rf"{_CAPITAL}\.(?:-?{_CAPITAL}\.)*"
_REST = rf"(?:[-'’](?!s\b){_LETTER}+)*"
_PARTICLE = rf"(?:(?:{'|'.join(PARTICLES)}) )*(?:[dDlL]['’]|[ae]l-)?"
_NEXT = rf"(?!(?:{'|'.join(TITLES)}|{_NO_NAMES})\b){_PARTICLE}(?:{_INITIALS}|{_CAPITAL}(?:{_LETTER}+|(?=['’]{_CAPITAL})){_REST})"
_MARKED = rf"[{''.join(UNCASED[1:])}\u0591-\u05c7\u064b-\u065f\u0900-\u0903\u093a-\u094f\u0e30-\u0e4e]+"
_NAME = (
    rf"{_PARTICLE}(?:{_INITIALS}|{_CAPITAL}{_LETTER}*{_REST})(?: {_NEXT}){{0,4}}"
    rf"|[{UNCASED[0]}]{{1,4}}(?:[ ·][{UNCASED[0]}]{{1,4}})?|{_MARKED}(?: {_MARKED})?"
)
# Phone numbers without a country code: three, three and four digits, or a leading zero.
# Dates such as 01-02-2024 have too few digits after the first separator.
_NATIONAL = (
    r"(?:1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ ./-])\d{3}[ .-]\d{4}"
    r"|(?:\(0\d{1,5}\) ?|0\d{2,5}(?: ?[/-] ?|[ .]))(?:\d{5,9}|\d{3,4}(?:[ .-]\d{2,5}){1,3})"
    r"|(?:\(0\d{1,5}\) ?|0\d{1,5}(?: ?[/-] ?|[ .]))\d{2}(?:[ .-]\d{2,3}){2,4}"
    r"|0\d \d{4} \d{4}"
)
_ENTITIES = re.compile(
    r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,})"
    r"|(?<![\w.])(?P<ip>(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3})(?!\.?\w)"
    r"|(?<![\w+])(?P<card>\d{4}(?P<gap>[ -]?)(?:\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7}|\d{6}(?P=gap)\d{4,5}))(?!\w)"
    r"|(?P<phone>(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
    rf"|(?<![\w+])(?<!\d[./-])(?:{_NATIONAL})(?!\w)(?![./-]\d))"
    rf"|\b(?P<title>{'|'.join(TITLES)})\.? (?P<name>{_NAME})",
)
_MAY_HOLD = re.compile(rb"@|\d[\d .()/-]{5}|" + "|".join(TITLES).encode()).search

TURNS = 8  # of the Feistel network


class Surrogates:
    """Keyed replacements, for one Python worker."""

    def __init__(self, key: bytes):
        self._key = hashlib.blake2b(key, digest_size=32).digest()
        uncased = [
            "".join(map(chr, range(ord(span[0]), ord(span[2]) + 1)))
            for ranges in UNCASED
            for span in re.findall(".-.", ranges)
        ]
        self._places = {c: (a, i) for a in (*ALPHABETS, *uncased) for i, c in enumerate(a)}
        self.replacement = lru_cache(1 << 14)(self._replacement)

    def _draw(self, domain: str, turn: int, value: int, size: int) -> int:
        text = f"{domain}:{turn}:{value}".encode()
        return int.from_bytes(hashlib.blake2b(text, key=self._key).digest()) % size

    def _turn(self, domain: str, turn: int, halves: list[int], spans: list[int], sign: int) -> None:
        side = turn % 2
        moved = halves[side] + sign * self._draw(domain, turn, halves[1 - side], spans[side])
        halves[side] = moved % spans[side]

    def permute(self, domain: str, digits: list[int], sizes: list[int]) -> list[int]:
        """A permutation of all numbers with these digit sizes that moves each of them.

        The number is scrambled, shifted by a secret distance and unscrambled.
        """
        halves, spans = [0, 0], [1, 1]
        for k, (digit, size) in enumerate(zip(digits, sizes)):
            halves[k % 2] = halves[k % 2] * size + digit
            spans[k % 2] *= size
        space = spans[0] * spans[1]
        if space == 1:
            return digits
        for turn in range(TURNS):
            self._turn(domain, turn, halves, spans, 1)
        shift = 1 + self._draw(domain, TURNS, 0, space - 1)
        halves = list(divmod((halves[0] * spans[1] + halves[1] + shift) % space, spans[1]))
        for turn in reversed(range(TURNS)):
            self._turn(domain, turn, halves, spans, -1)
        out = []
        for k in range(len(sizes) - 1, -1, -1):
            halves[k % 2], digit = divmod(halves[k % 2], sizes[k])
            out.append(digit)
        return out[::-1]

    def spelled(self, domain: str, text: str) -> str:
        """Permute letters and digits within their alphabets; the rest and the case stay."""
        spots = [(k, self._places[c.lower()]) for k, c in enumerate(text) if c.lower() in self._places]
        form = "".join(a[0] for _, (a, _) in spots)
        moved = self.permute(f"{domain}/{form}", [i for _, (_, i) in spots], [len(a) for _, (a, _) in spots])
        out = list(text)
        for (k, (alphabet, _)), i in zip(spots, moved):
            new = alphabet[i]
            out[k] = new.upper() if text[k].isupper() and len(new.upper()) == 1 else new
        return "".join(out)

    def _replacement(self, kind: str, value: str) -> str:
        if kind == "email":
            local, _, host = value.partition("@")
            host, dot, top = host.rpartition(".")
            return f"{self.spelled(kind, local)}@{self.spelled('host', host)}{dot}{top}.example"
        if kind == "ip":
            return ".".join(map(str, self.permute(kind, list(map(int, value.split("."))), [256] * 4)))
        if kind == "name":
            return "".join(map(self.word, _PIECES.split(value)))
        digits = [c for c in value if c.isdigit()]
        if kind == "card":
            new = digits[0] + self.spelled(kind, "".join(digits[1:-1]))
            valid = _check_digit("".join(digits[:-1])) == int(digits[-1])
            offset = 0 if valid else int(digits[-1]) - _check_digit("".join(digits[:-1]))
            new += str((_check_digit(new) + offset) % 10)
        else:  # a phone keeps its country or area code
            code = len(re.match(r"\+?\(?(\d+)", value)[1])
            if code > 5 or value[0] == "+" and code > 3:  # written without separators
                code = 1 if value[1] in "17" else 2
            new = "".join(digits[:code]) + self.spelled(kind, "".join(digits[code:]))
        following = iter(new)
        return "".join(next(following) if c.isdigit() else c for c in value)

    def word(self, word: str) -> str:
        """The surrogate of one word of a name; separators and small words stay."""
        if word in PARTICLES:
            return word
        names = _LISTED.get(word)
        if names:
            place = self.permute(f"first/{names[0].lower()}", [names.index(word)], [len(names)])
            return names[place[0]]
        cased = word[-1:].lower() != word[-1:].upper()
        end = len(word) - (cased and len(word) > 3)
        new = self.spelled("name", word[:end]) + word[end:]
        while new in _LISTED:
            new = self.spelled("name", new[:end]) + new[end:]
        return new

    def rewrite(self, text: str) -> tuple[str, list[str]]:
        """The text with surrogates, and the kinds of entities found, in order."""
        spans, names = [], set()
        for m in _ENTITIES.finditer(text):
            kind = next(k for k in ("email", "ip", "card", "phone", "name") if m[k] is not None)
            spans.append((*m.span(kind), kind, self.replacement(kind, m[kind])))
            if kind == "name":
                names.add(m[kind])
        if names:
            spans = sorted(spans + self._mentions(text, names, spans))
        parts, end = [], 0
        for start, stop, _, new in spans:
            parts += [text[end:start], new]
            end = stop
        return "".join(parts) + text[end:], [kind for _, _, kind, _ in spans]

    def _mentions(self, text: str, names: set[str], spans: list[tuple]) -> list[tuple]:
        """Where names or their words stand between ``spans``, with their surrogates.

        The text is cut into words once and each is looked up, so the time does
        not depend on the number of names.
        """
        known = set()
        for name in names:
            pieces = _PIECES.split(name)
            for k in range(0, len(pieces), 2):
                if pieces[k].endswith("."):  # initials count only before the words they belong to
                    known.add("".join(pieces[k:]))
                elif len(pieces[k]) > 1 and pieces[k] not in PARTICLES:
                    known.add(pieces[k])
        known |= {word.upper() for word in known if len(word) > 2}
        found = []
        starts = [0] + [span[1] for span in spans]
        ends = [span[0] for span in spans] + [len(text)]
        for a, b in zip(starts, ends):
            for start, stop in _known_words(text, a, b, known):
                if found and found[-1][1] + 1 == start and _PIECES.match(text, start - 1):
                    start = found.pop()[0]  # words of one name
                found.append((start, stop))
        return [(a, b, "name", self.replacement("name", text[a:b])) for a, b in found]


_PIECES = re.compile("([ ·-])")
_LETTERS = r"[\w\u0300-\u036f\u0591-\u05c7\u064b-\u065f\u0900-\u0903\u093a-\u094f\u0e30-\u0e4e]"
_WORDS = re.compile(
    rf"(?P<unspaced>[{UNCASED[0]}]+)"
    rf"|(?P<initials>(?:(?<!\w){_CAPITAL}\.[ -]?)*)"
    rf"(?P<word>(?:(?![{UNCASED[0]}]){_LETTERS})+(?:['’](?!s\b){_LETTERS}+)*)"
)
LONGEST_UNSPACED = 4  # characters of a name in a script without spaces


def _known_words(text: str, start: int, end: int, known: set[str]):
    """Spans of known words from ``start`` to ``end``, the longest at each place."""
    for m in _WORDS.finditer(text, start, end):
        if m["unspaced"]:
            at = m.start()
            while at < m.end():
                lengths = range(min(LONGEST_UNSPACED, m.end() - at), 0, -1)
                length = next((n for n in lengths if text[at : at + n] in known), 0)
                if length:
                    yield at, at + length
                at += length or 1
            continue
        initials = [m.start() + i.start() for i in re.finditer(_CAPITAL, m["initials"])]
        first = next((at for at in initials if text[at : m.end()] in known), m.start("word"))
        if first < m.start("word") or m["word"] in known:
            yield first, m.end()
        else:  # a short word may stand before an apostrophe, as in "d'Anna"
            at = m.start("word")
            for part in re.split("['’]", m["word"]):
                if part in known:
                    yield at, at + len(part)
                at += len(part) + 1


def _check_digit(digits: str) -> int:
    doubled = [int(c) * (2 if k % 2 == 0 else 1) for k, c in enumerate(reversed(digits))]
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def replace_personal_data(df: DataFrame, key: str) -> DataFrame:
    """Rewrite ``text`` with surrogates and add ``entities``, the kinds replaced.

    Texts without personal data, NULL included, stay as they are and have an
    empty list. Rows are rewritten one by one; only the key decides about the
    surrogates, so repeated rows stay equal. ``entities`` replaces a column of
    that name.
    """
    columns = [c for c in df.columns if c.lower() != "entities"]

    def make():
        surrogates = Surrogates(key.encode())

        def compute(texts: pa.Array) -> list[pa.Array]:
            known = texts.is_valid().to_pylist()
            rows = [
                surrogates.rewrite(raw.decode()) if _MAY_HOLD(raw) else (raw.decode(), [])
                for raw in utf8(texts)
            ]
            return [
                pa.array([row[0] if k else None for row, k in zip(rows, known)], pa.string()),
                pa.array([row[1] for row in rows], pa.list_(pa.string())),
            ]

        return compute

    fields = [StructField("text", StringType()), StructField("entities", ArrayType(StringType()))]
    return annotate(df, "text", make, fields).select(*columns, "entities")
