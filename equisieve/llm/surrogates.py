"""Replace personal data and secrets in texts by keyed stand-ins of the same kind and form.

Every stand-in comes from a keyed permutation of all strings of the original's shape: digits
become digits, vowels vowels, consonants consonants of the same script, and case and
punctuation stay. A permutation never maps two originals to one stand-in nor an original to
itself, so different people stay different and one person keeps one stand-in in all documents,
without a table of who became whom. Where only some strings of a shape are valid (card
numbers with a right check digit, addresses of public networks, names outside the lists), the
permutation is repeated until it meets a valid one, which keeps both properties.
"""

from __future__ import annotations

import hashlib
import re
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equisieve.llm.arrow_text import text_slices

DIGITS = "0123456789"
# Letters that replace one another: vowels and consonants of each script, plain and accented apart.
LETTER_CLASSES = (
    DIGITS, "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
HEX = "0123456789abcdef"

# Common given names by script and gender; a name is replaced by another of its list.
GIVEN_NAMES = (
    "james john robert michael william david richard joseph thomas charles daniel matthew anthony mark paul steven andrew peter "
    "hans karl jean pierre carlos luis",
    "mary patricia jennifer linda elizabeth barbara susan jessica sarah karen nancy lisa margaret sandra ashley emily anna julia "
    "greta heidi marie claire carmen lucia",
    "александр дмитрий сергей андрей алексей иван михаил николай",
    "анна мария елена ольга наталья татьяна ирина светлана",
    "γιώργος γιάννης κώστας δημήτρης νίκος παναγιώτης",
    "μαρία ελένη κατερίνα βασιλική σοφία αγγελική",
)
CAPITAL = "A-ZÀ-ÖØ-ÞА-ЯΑ-ΩΆ-Ώ"
NAME_WORD = rf"[{CAPITAL}][^\W\d_]+(?:[-'’][{CAPITAL}][^\W\d_]+)?"

WITH_DIGITS = re.compile(
    r"(?P<key>\bAKIA[0-9A-Z]{16}\b)"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<hex>\b(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,128}\b)"
    r"|(?P<ip>(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d))"
    r"|(?P<card>(?<![\w-])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-]))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w]))"
)
EMAIL = re.compile(r"(?P<email>[^\W_][\w.+-]*@[^\W_](?:[\w-]*[^\W_])?(?:\.[^\W_](?:[\w-]*[^\W_])?)+)")
SECRET = re.compile(r"(?i)\b(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s*[=:]\s*[\"']?(?P<secret>[^\s\"',;]{4,})")
TITLE = r"(?i:mr|mrs|ms|miss|dr|prof|herr|frau|monsieur|madame|señor|señora)\b"
# A capitalised word that is no title itself, with the title and initials before it.
NAME = re.compile(rf"(?P<title>\b{TITLE}\.? (?:[{CAPITAL}]\. ?)*)?(?<![^\W\d_])(?!{TITLE})(?P<word>{NAME_WORD})")
# What may stand between two words of one name.
NAME_GAP = re.compile(rf" (?:[{CAPITAL}]\.? ?)*")
NAME_HINT = re.compile(rf"[^\W\d_]\.? {NAME_WORD}")


def check_digit_right(digits: str) -> bool:
    """Whether a card number passes the check that doubles every second digit from the right."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def iban_right(text: str) -> bool:
    """Whether an account number leaves 1 when divided by 97, letters counted from A = 10."""
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


class Surrogates:
    """Stand-ins under one secret key."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode()).digest()
        self.lists = [names.split() for names in GIVEN_NAMES]
        self.list_of = {name: i for i, names in enumerate(self.lists) for name in names}
        self.of = lru_cache(maxsize=100_000)(self._of)

    def _next(self, value: int, size: int, tweak: str) -> int:
        """The successor of ``value`` on one keyed cycle through all numbers below ``size``."""
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        mask = (1 << half) - 1

        def scramble(number: int, rounds: tuple[int, ...]) -> int:
            left, right = number >> half, number & mask
            if rounds[0]:
                left, right = right, left
            for turn in rounds:
                told = f"{tweak}|{size}|{turn}|{right}".encode()
                left, right = right, left ^ int.from_bytes(hashlib.blake2b(told, key=self.key, digest_size=32).digest()) & mask
            return left << half | right if not rounds[0] else right << half | left

        def within(number: int, rounds: tuple[int, ...]) -> int:
            number = scramble(number, rounds)
            while number >= size:
                number = scramble(number, rounds)
            return number

        place = within(value, (0, 1, 2, 3))
        return within((place + 1) % size, (3, 2, 1, 0))

    def permuted(self, text: str, tweak: str, classes: tuple[str, ...] = LETTER_CLASSES, valid: Callable[[str], bool] = lambda _: True) -> str:
        """Another valid string of the same shape; characters outside ``classes`` stay."""
        lower = [c.lower() if len(c.lower()) == 1 else c for c in text]
        slots = [next((letters for letters in classes if c in letters), None) for c in lower]
        size, value = 1, 0
        for letter, letters in zip(lower, slots):
            if letters:
                size, value = size * len(letters), value * len(letters) + letters.index(letter)
        if size == 1:
            return text
        shape = f"{tweak}|{''.join(letter if not letters else chr(classes.index(letters)) for letter, letters in zip(lower, slots))}"
        while True:
            value = rest = self._next(value, size, shape)
            found = []
            for letter, letters in zip(reversed(lower), reversed(slots)):
                if letters:
                    rest, index = divmod(rest, len(letters))
                    letter = letters[index]
                found.append(letter)
            made = "".join(reversed(found))
            if valid(made):
                return "".join(m.upper() if o != low else m for m, o, low in zip(made, text, lower))

    def _of(self, kind: str, text: str) -> str:
        """The stand-in of one entity."""
        if kind == "email":
            local, _, domain = text.rpartition("@")
            labels = domain.split(".")
            kept = 2 if labels[-2:-1] and labels[-2].lower() == "example" else 1
            changed = [self.permuted(label, "domain") for label in labels[:-kept]]
            return f"{self.permuted(local, 'email')}@{'.'.join(changed + labels[-kept:])}"
        if kind == "ip":
            value = int.from_bytes(bytes(map(int, text.split("."))))
            private = lambda v: v >> 24 in (0, 10, 127) or v >> 28 >= 14 or v >> 20 == 0xAC1 or v >> 16 == 0xC0A8
            inside = private(value)
            while private(value := self._next(value, 1 << 32, "ip")) != inside:
                pass
            return ".".join(map(str, value.to_bytes(4)))
        if kind in ("card", "ssn", "phone"):
            start = re.match(r"\+\d{1,3}(?=\D)|\+\d", text) if kind == "phone" else None
            head, digits = text[: start.end()] if start else "", [c for c in text[start.end() if start else 0 :] if c.isdigit()]
            right = check_digit_right("".join(digits))
            valid = (lambda made: made[0] in "3456" and check_digit_right(made) == right) if kind == "card" else (lambda _: True)
            made = iter(self.permuted("".join(digits), f"{kind}|{head}", (DIGITS,), valid))
            return head + "".join(next(made) if c.isdigit() else c for c in text[len(head) :])
        if kind == "iban":
            plain = text.replace(" ", "")
            right = iban_right(plain)
            made = iter(self.permuted(plain[2:], f"iban|{plain[:2]}", (DIGITS, "abcdefghijklmnopqrstuvwxyz"), lambda m: iban_right(plain[:2] + m.upper()) == right))
            return text[:2] + "".join(c if c == " " else next(made) for c in text[2:])
        if kind == "key":
            return text[:4] + self.permuted(text[4:].lower(), "key", (DIGITS + "abcdefghijklmnopqrstuvwxyz",)).upper()
        if kind == "hex" or kind == "secret" and set(text) <= set(HEX):
            return self.permuted(text, "hex", (HEX,))
        if kind in ("given", "surname"):
            at = self.list_of.get(text.lower())
            if at is None:
                return self.permuted(text, "name", LETTER_CLASSES, lambda made: made not in self.list_of)
            names = self.lists[at]
            made = names[self._next(names.index(text.lower()), len(names), f"given|{at}")]
            return made.upper() if text.isupper() else made.capitalize()
        return self.permuted(text, kind)

    def _names(self, text: str) -> list[tuple[int, int, str]]:
        """Spans of names: the capitalised words from a title or a listed given name on."""
        names: list[tuple[bool, list[re.Match]]] = []
        end, inside = -1, False
        for found in NAME.finditer(text):
            listed = any(part in self.list_of for part in re.split("[-'’]", found["word"].lower()))
            if inside and not found["title"] and NAME_GAP.fullmatch(text, end, found.start("word")):
                names[-1][1].append(found)
            elif inside := bool(found["title"] or listed):
                names.append((bool(found["title"]), [found]))
            end = found.end()
        # A given name alone tells nobody.
        words = [word for titled, name in names if titled or len(name) > 1 for word in name]
        spans = [(*word.span("word"), "given" if word["word"].lower() in self.list_of else "surname") for word in words]
        surnames = {word["word"] for word in words}
        if surnames:
            # Later mentions by one of the names alone belong to the same person.
            again = re.compile(rf"(?<![\w@.])(?:{'|'.join(map(re.escape, sorted(surnames, key=len, reverse=True)))})(?!\w)")
            spans += [(m.start(), m.end(), "given" if m[0].lower() in self.list_of else "surname") for m in again.finditer(text)]
        return spans

    def replace(self, text: str) -> tuple[str, list[dict]]:
        """The text with stand-ins, and where they stand in it."""
        spans = []
        if "@" in text:
            spans += [(*m.span("email"), "email") for m in EMAIL.finditer(text)]
        if "=" in text or ":" in text:
            spans += [(*m.span("secret"), "secret") for m in SECRET.finditer(text)]
        if re.search(r"\d", text):
            spans += [(*m.span(), m.lastgroup) for m in WITH_DIGITS.finditer(text)]
        if NAME_HINT.search(text):
            spans += self._names(text)
        if not spans:
            return text, []
        parts, replaced, at, size = [], [], 0, 0
        for start, end, kind in sorted(spans, key=lambda s: (s[0], -s[1])):
            if start < at:
                continue
            made = self.of(kind, text[start:end])
            parts += [text[at:start], made]
            size += start - at
            replaced.append({"kind": kind, "start": size, "surrogate": made})
            size, at = size + len(made), end
        return "".join([*parts, text[at:]]), replaced


@lru_cache(maxsize=2)
def _surrogates(key: str) -> Surrogates:
    return Surrogates(key)


REPLACED = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("surrogate", T.StringType()),
]))


# Spark hides settings with this ending in its logs.
KEY_SETTING = "spark.equisieve.surrogates.secret"


def session_key(spark: SparkSession) -> str:
    """The secret that the session names in ``spark.equisieve.surrogates.secret``.

    Without the setting it is random, so that nobody can trace stand-ins back, and other runs give
    other stand-ins. Set it where several runs must agree.
    """
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str, text_column: str = "text", replaced_as: str = "replaced", keep: list[str] | None = None) -> DataFrame:
    """All rows of ``docs`` with personal data and secrets in the text replaced.

    Found are e-mail and IPv4 addresses, phone, card, social-security and account numbers,
    access keys, long hexadecimal keys, passwords after their label, and names after a title or
    beginning with a common given name. ``key`` is the secret that fixes every stand-in; the same
    key gives the same stand-ins in every run. ``replaced`` lists kind, start and stand-in in the
    new text. ``keep`` names the columns to return beside it, all by default. A null text stays null.
    """
    kept = [c for c in (keep or docs.columns) if c not in (text_column, replaced_as)]
    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField(text_column, T.StringType()), T.StructField(replaced_as, REPLACED)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("surrogate", pa.string())]))

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stand_ins = _surrogates(key)
        for part in text_slices(batches, text_column):
            done = [(None, []) if text is None else stand_ins.replace(text) for text in part.column(text_column).to_pylist()]
            texts, replaced = pa.array([d[0] for d in done], pa.string()), pa.array([d[1] for d in done], kind)
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], texts, replaced], schema.names)

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_column)).mapInArrow(rewritten, schema)
