"""Personal data detection that sees through disguises and reports source offsets.

Plain e-mail addresses, IP addresses, payment cards and phone numbers are found
in the text as it is. A second look runs over a normalised copy, in which
look-alike letters, full-width characters, spelled digits and written-out "at"
and "dot" are replaced; every character of the copy remembers which source
characters it stands for, so a hit there is reported at its source offsets.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_right

from pyspark.sql import DataFrame

from papertrail.llm.texts import annotate, reaches

KINDS = ("email", "ip", "card", "phone")
LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The look back comes second, so that the search can skip to the next digit.
IP = re.compile(r"([0-9](?<![0-9]{2})[0-9]*+)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like the Latin ones below them.
LOOKALIKES = (
    "аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅαοινκΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdhqwABEKMHOPCTXIJSaoivkABEZHIKMNOPTYX",
)
SAME = dict(zip(*LOOKALIKES, strict=True)) | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)}
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9", "plus": "+"}
SPELLED = "|".join(DIGITS)
# Within an address, fewer spelled digits in a row are words.
ADDRESS_DIGITS = 7

# Outer white space is taken from its first character on, so a long run is read once.
DISGUISE = re.compile(
    rf"(?P<same>[{re.escape(''.join(SAME))}])"
    r"|(?P<at>(?<!\s)\s*+[\[({<]\s*(?:at|AT|At|@)\s*[\])}>]\s*)"
    r"|(?P<dot>(?<!\s)\s*+[\[({<]\s*(?:dot|DOT|Dot|\.)\s*[\])}>]\s*)"
    # Bare words count only as a whole address: name at host dot domain.
    r"|(?P<bare>(?<=[A-Za-z0-9])\s+(?:at|AT)\s+(?=[A-Za-z0-9-]+(?:\s+(?:dot|DOT)\s+[A-Za-z0-9-]+)+))"
    r"|(?P<stop>(?<=[A-Za-z0-9])\s+(?:dot|DOT)\s+(?=[A-Za-z0-9]))"
    # A sign before numerals belongs to them: plus 44.
    rf"|(?P<digits>(?i:\b(?:{SPELLED})(?:[\s,-]+(?:{SPELLED}))*\b(?:(?<=plus)\s+(?=[0-9]))?))"
)
# What is left of a text when all but its digits, or all but the first bytes of look-alikes, is deleted.
NO_DIGITS = bytes(c for c in range(256) if not 48 <= c <= 57)
NO_LOOKALIKES = bytes(set(range(256)) - {c.encode()[0] for c in SAME})
LETTERS_ONLY = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 32 for c in range(256))
SPELLED_WORDS = [f" {w} ".encode() for w in DIGITS]
BRACKETED = re.compile(rb"[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]", re.IGNORECASE)


def may_be_disguised(text: bytes, digits: int) -> bool:
    """Cheap signs without which no disguise is present in a text with so many numerals."""
    if text.translate(None, NO_LOOKALIKES) or BRACKETED.search(text):
        return True
    letters = b" " + text.translate(LETTERS_ONLY) + b" "
    # Neighbours share a space, so at least every second word of a spelled number is counted.
    spelled = sum(map(letters.count, SPELLED_WORDS))
    return b" dot " in letters or spelled > 0 and 2 * spelled + digits >= 4


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of payment cards."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def emails(text: str) -> list[tuple[str, int, int]]:
    """E-mail addresses, found from each ``@`` outwards."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL))
        free = at + 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            out.append(("email", start, m.end()))
            free = m.end()
        at = text.find("@", free)
    return out


def numbers(text: str, digits: int) -> list[tuple[str, int, int]]:
    """IP addresses, cards and phone numbers in a text with so many digits: kind, start and end in characters."""
    out = []
    if digits >= 4:
        out += [("ip", *m.span()) for m in IP.finditer(text) if all(_byte(g) for g in m.groups())]
    for m in CARD.finditer(text) if digits >= 12 else ():
        number = re.sub("[ -]", "", m[0])
        if 12 <= len(number) <= 19 and luhn(number):
            out.append(("card", *m.span()))
    if digits >= 9 and "+" in text:
        out += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c in string.digits for c in m[0]) <= 15]
    return out


def _byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    return len(digits := digits.lstrip("0")) < 4 and int(digits or 0) <= 255


def normalised(text: str, spelled: int) -> tuple[str, list[int], list[int]]:
    """The text without disguises, and the source start and end of each of its characters.

    Spelled digits are replaced where at least ``spelled`` of them stand in a row.
    """
    out, starts, ends, done = [], [], [], 0

    def copy(piece: str, start: int, end: int, each: bool) -> None:
        out.append(piece)
        starts.extend(range(start, end) if each else [start] * len(piece))
        ends.extend(range(start + 1, end + 1) if each else [end] * len(piece))

    for m in DISGUISE.finditer(text):
        row = re.finditer(SPELLED, m[0], re.IGNORECASE) if m.lastgroup == "digits" else ()
        if row and len(row := list(row)) < spelled:
            continue
        copy(text[done : m.start()], done, m.start(), True)
        if row:
            for word in row:
                copy(DIGITS[word[0].lower()], m.start() + word.start(), m.start() + word.end(), False)
        else:
            piece = SAME[m[0]] if m.lastgroup == "same" else "@" if m.lastgroup in ("at", "bare") else "."
            copy(piece, *m.span(), False)
        done = m.end()
    copy(text[done:], done, len(text), True)
    return "".join(out), starts, ends


def find(text: bytes | None) -> tuple[list[dict], list[dict]]:
    """Plain identifiers, and disguised ones that reach beyond each of them."""
    text = text or b""
    source = text.decode()
    digits = len(text.translate(None, NO_DIGITS))
    found = emails(source) + numbers(source, digits)
    hidden = []
    if may_be_disguised(text, digits):
        taken, reach = reaches((start, end) for _, start, end in found)
        # Short rows of spelled digits count in numbers only: "one two@example.org" is the address of two.
        address, number = normalised(source, ADDRESS_DIGITS), normalised(source, 1)
        hits = [(address, hit) for hit in emails(address[0])] + [(number, hit) for hit in numbers(number[0], len(number[0]))]
        for (_, starts, ends), (kind, start, end) in hits:
            span = starts[start], ends[end - 1]
            # A plain identifier may be only a fragment of a disguised one.
            before = bisect_right(taken, span[0])
            if not before or reach[before - 1] < span[1]:
                hidden.append((kind, *span))

    def order(spans):
        rows = sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
        return [dict(zip(("kind", "start", "end"), s, strict=True)) for s in rows]

    return order(found), order(hidden)


def find_personal_data(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add ``plain_spans`` and ``hidden_spans`` to every document.

    A span has a kind (email, ip, card or phone) and its start and end in
    characters of the text, the end exclusive; spans are in order of start,
    then kind. Null and empty texts have none. Existing columns of these names
    are replaced.
    """
    span = "array<struct<kind: string, start: long, end: long>>"
    return annotate(docs, "text", f"plain_spans {span}, hidden_spans {span}",
                    lambda texts: list(zip(*map(find, texts), strict=True)) if texts else ((), ()), keep_text)
