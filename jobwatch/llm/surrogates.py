"""Replacing personal data by surrogates that read alike.

Detected entities get a replacement drawn from a keyed hash: digits for
digits, letters for letters of the same script, names for names of the same
gender. It is drawn for what the entity is, whatever its format or case, and
then written like the original. So the same number or name keeps one identity
in every text, and references still match.

Surrogates of all different entities are compared across the corpus; where
two agree, or one equals a real entity, another is drawn, longer after a few
attempts. So different entities stay different, however many share a format.
"""

from __future__ import annotations

import hmac
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobwatch.llm.batches import materialize, slices, spare_name

#: Titles before names, and the gender they tell. English, German, French, Spanish, Russian.
TITLES = {
    "Mr": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Dr": "", "Prof": "",
    "Herr": "m", "Frau": "f", "Monsieur": "m", "Madame": "f", "Mme": "f", "Mlle": "f",
    "Señor": "m", "Señora": "f", "Sr": "m", "Sra": "f", "Don": "m", "Doña": "f",
    "господин": "m", "госпожа": "f", "Господин": "m", "Госпожа": "f",
}

#: Common first names by script and gender, for finding names, their gender, and surrogates.
FIRST_NAMES = {
    ("latin", "m"): (
        "Ahmed Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Diego Edward Felix Fernando Francisco "
        "George Hans Hiroshi James Javier Jean John Jonas Joseph Joshua Juan Kenneth Kevin Klaus Louis Luis Lukas Mark Martin Matthew Michael "
        "Miguel Mohammed Nicolas Oliver Pablo Patrick Paul Peter Philippe Pierre Rajesh Richard Robert Stefan Steven Thomas William Wolfgang"
    ).split(),
    ("latin", "f"): (
        "Alice Amanda Angela Anna Barbara Camille Carmen Catherine Charlotte Christine Clara Claire Deborah Elena Elizabeth Emily Emma Fatima "
        "Hannah Helen Isabel Jennifer Jessica Julia Karen Katharina Kimberly Laura Linda Lisa Lucia Margaret Maria Marie Martina Mary Michelle "
        "Monika Nancy Nathalie Olivia Patricia Petra Priya Rosa Sabine Sandra Sarah Sofia Sophie Stephanie Susan Ursula Valentina Wei Yuki"
    ).split(),
    ("cyrillic", "m"): "Алексей Андрей Дмитрий Иван Михаил Николай Олег Павел Пётр Сергей".split(),
    ("cyrillic", "f"): "Анна Вера Елена Ирина Мария Наталья Нина Ольга Светлана Татьяна".split(),
}
GENDERS = {name: gender for (_, gender), names in FIRST_NAMES.items() for name in names}
#: Syllables that make family names.
SYLLABLES = {"latin": "bar den fal gor hal ken lin mar nor pel ros sen tal ver wil".split(), "cyrillic": "бар ден фал гор кол лин мар нов пел рос сен тал вер".split()}
#: Letters replaced within one class: vowels and consonants aren't told apart.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"]
PLACE = {c: a for a in ALPHABETS for c in a}

_NAME = r"[^\W\d_a-zа-я][^\W\d_]+(?:[-'][^\W\d_]+)*"
#: What is detected, tried in this order at each place. The group named v is replaced, the rest kept.
KINDS = {
    # After a colon a plain word counts only in quotes: "Password: required" holds no secret.
    "secret": r"(?i:password|passwd|pwd|token|secret|api[_-]?key)[\"']?\s?(?:=\s?[\"']?|:\s?[\"']|:\s?(?=[\w+/.~-]*\d))(?P<v>[\w+/.~-]{8,})",
    "key": r"\b(?P<v>(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-[A-Za-z0-9_-]{20,})\b",
    "email": r"(?<![\w.+-])(?P<v>[\w.+-]{1,64}@(?:[\w-]{1,63}\.)+[^\W\d_]{2,24})\b",
    "iban": r"\b(?P<v>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)\b",
    "address": r"(?<![\d.])(?P<v>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\d.]*\d)",
    "card": r"(?<![\d-])(?P<v>\d{4}([ -]?)\d{4}\2\d{4}\2\d{1,7})(?![\d-]*\d)",
    "social": r"(?<![\d-])(?P<v>\d{3}-\d{2}-\d{4})(?![\d-]*\d)",
    # One-digit groups count in numbers of seven or more digits, but not a lone digit after the last space.
    "phone": r"(?<![\w+])(?P<v>\+(?=[1-9](?:[ .()-]{0,3}\d){6})\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{1,4}){1,5}(?<! \d)|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}-\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
}
PATTERNS = {kind: re.compile(pattern) for kind, pattern in KINDS.items()}
#: A cheap first look: a text without any of these characters or words has no entity but names.
HINT = re.compile(r"\d{3}|\+\d|@|\d\.\d|AKIA|ASIA|gh[pousr]_|sk-|(?i:password|passwd|pwd|token|secret|key)")
NAMED = re.compile(rf"\b(?P<title>{'|'.join(sorted(TITLES, key=len, reverse=True))})\.? (?P<first>{_NAME})(?: (?P<last>{_NAME}))?")
_CAPITAL = f"[{''.join(c for c in map(chr, range(0x530)) if c.isupper())}]"
_WORD = rf"{_CAPITAL}[^\W\d_]+(?:[-'][^\W\d_]+)*"
_GIVEN = rf"(?:{'|'.join(GENDERS)})(?:-{_WORD})?"
#: Known first names and a capitalised word. Begins with the names, as the search then skips to their first letters.
UNTITLED = re.compile(rf"(?P<given>{_GIVEN}(?: {_GIVEN})*)(?: {_CAPITAL}\.)* (?P<last>{_WORD})")

SPANS = "array<struct<start:int,end:int,kind:string,value:string>>"
Span = tuple[int, int, str, str]


def _script(name: str) -> str:
    return "cyrillic" if "Ѐ" <= name[0] <= "ӿ" else "latin"


def _names(text: str) -> Iterator[Span]:
    """Names after a title or begun by a known first name, and the same names wherever else they stand in the text."""
    known: dict[str, str] = {}
    for m in NAMED.finditer(text):
        first, last, gender = m["first"], m["last"], TITLES[m["title"]]
        if last is None and first not in GENDERS:  # a title and a family name
            known.setdefault(first, "family")
            continue
        known[first] = f"first-{GENDERS.get(first.capitalize()) or gender or 'm'}"
        if last:
            known.setdefault(last, "family")
    for m in UNTITLED.finditer(text):
        if m.start() and (text[m.start() - 1].isalnum() or text[m.start() - 1] == "_"):  # the end of another word
            continue
        for first in m["given"].split():
            known[first] = f"first-{GENDERS[first.split('-')[0]]}"
        known.setdefault(m["last"], "family")
    if known:
        for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(known, key=len, reverse=True)))})\b", text):
            yield m.start(), m.end(), known[m[0]], m[0]


def find_entities(text: str) -> list[Span]:
    """Start, end, kind and value of the personal data in ``text``, without overlaps, in order."""
    found: list[Span] = []
    if HINT.search(text):
        for kind, pattern in PATTERNS.items():
            found += [(m.start("v"), m.end("v"), kind, m["v"]) for m in pattern.finditer(text)]
    order = {kind: k for k, kind in enumerate(KINDS)}
    found += _names(text)
    kept: list[Span] = []
    taken: set[int] = set()
    for span in sorted(found, key=lambda s: (order.get(s[2], len(order)), s[0])):
        if not taken.intersection(range(span[0], span[1])):
            kept.append(span)
            taken.update(range(span[0], span[1]))
    return sorted(kept)


def _digits(key: bytes, *parts: object) -> Iterator[int]:
    """An endless run of numbers below 2**16 from a keyed hash."""
    block = 0
    while True:
        data = hmac.digest(key, "\0".join(map(str, (*parts, block))).encode(), "sha256")
        yield from (data[k] << 8 | data[k + 1] for k in range(0, 32, 2))
        block += 1


#: Kinds whose separators don't matter.
NUMBERS = {"phone", "card", "iban", "social"}
#: Calling codes of countries: one, two or three digits.
COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|")
#: Attempts before surrogates grow longer.
PATIENCE = 2


@cache
def _alike(c: str) -> str:
    """What ``c`` may become: its class in ALPHABETS, otherwise nearby characters of its script and case; others stay."""
    if c in PLACE or not c.isalnum():
        return PLACE.get(c, c)
    near = map(chr, range(ord(c) & ~31, (ord(c) | 31) + 1))
    # Letters that change when their case does and back, like ß, would get lost.
    return "".join(x for x in near if unicodedata.category(x) == unicodedata.category(c) and x in (x.upper().lower(), x.lower().upper())) or c


def identity(kind: str, value: str) -> str:
    """What ``value`` is, whatever its separators, case and script of digits: equal for the same number, address or name."""
    if kind in NUMBERS or kind == "address":
        value = "".join(str(int(c)) if c.isdecimal() else c for c in value)
    if kind in NUMBERS:
        return re.sub(r"[^0-9A-Za-z+]", "", value).upper()
    return value if kind in ("secret", "key") else value.lower()


def _kept_part(kind: str, name: str) -> int:
    """How many first characters stay: the country of a phone or account, the marker of a key."""
    if kind == "phone":
        return COUNTRY.match(name).end()
    if kind == "key":
        return 4 if name[0] in "Ags" else 0
    return 4 if kind == "iban" else 0


def _luhn(digits: str) -> int:
    """What a card number's last digit must be, given those before it."""
    doubled = (int(c) * (2 - k % 2) for k, c in enumerate(reversed(digits)))
    return -sum(d // 10 + d % 10 for d in doubled) % 10


def _account_check(account: str) -> str:
    """The two check digits of an international account number whose own are left out of account."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account[4:] + account[:2] + '00')) % 97:02}"


def surrogate(key: bytes, kind: str, name: str, attempt: int = 0) -> str:
    """The identity that stands for the identity ``name``: the same for the same key, kind, name and attempt."""
    draw = _digits(key, kind, name, attempt)
    longer = max(0, attempt - PATIENCE)
    if kind.startswith("first-") or kind == "family":
        syllables = SYLLABLES[_script(name)]
        if kind == "family":
            return "".join(syllables[next(draw) % len(syllables)] for _ in range(3 + attempt))
        names = FIRST_NAMES[_script(name), kind[-1]]
        # There are more names than first names: later attempts join two, then add syllables.
        made = "-".join(names[next(draw) % len(names)] for _ in range(min(attempt, 1) + 1)).lower()
        return made + "".join(syllables[next(draw) % len(syllables)] for _ in range(attempt - 1))
    if kind == "address":
        if longer:  # addresses of version 6 for documentation don't run out
            return "2001:db8:" + ":".join(f"{next(draw):x}" for _ in range(6))
        return ".".join(str(1 + next(draw) % 254) for _ in range(4))
    kept, end = _kept_part(kind, name), name.rindex(".") if kind == "email" else len(name)
    made = "".join(_alike(c)[next(draw) % len(_alike(c))] if c.isalnum() else c for c in name[kept:end])
    more = "".join((ALPHABETS[0] if kind in NUMBERS else ALPHABETS[1])[next(draw) % 10] for _ in range(longer))
    made = name[:kept] + (made + more if kind in NUMBERS else more + made) + name[end:]
    if kind == "card" and name[-1] == str(_luhn(name[:-1])):
        made = made[:-1] + str(_luhn(made[:-1]))
    if kind == "iban":
        made = made[:2] + _account_check(made) + made[4:]
    return made


def written_like(kind: str, value: str, made: str) -> str:
    """The identity ``made`` with the separators, case and digits of ``value``."""
    if kind.startswith("first-") or kind == "family":
        return made.upper() if value.isupper() else made.title()
    if kind in NUMBERS:
        zero = next(ord(c) - int(c) for c in value if c.isdecimal())
        left = iter(made.translate({ord("0") + k: zero + k for k in range(10)}))
        dressed = "".join((next(left).lower() if c.islower() else next(left)) if c.isalnum() or c == "+" else c for c in value)
        return dressed + "".join(left)
    if kind == "email":
        longer = len(made) - len(value)
        return made[:longer] + "".join(m.upper() if v.isupper() else m for v, m in zip(value, made[longer:], strict=True))
    return made


def _entities(docs: DataFrame) -> DataFrame:
    """doc_id, kind and name (the identity) of the different entities of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", 4_000_000):
            ids = batch.column("doc_id").to_pylist()
            rows = [(i, *e) for i, t in zip(ids, texts, strict=True) for e in {(kind, identity(kind, value)) for _, _, kind, value in find_entities(t)}]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.string(), pa.string()))], ["doc_id", "kind", "name"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, kind string, name string")


def redrawn(entities: DataFrame, key: bytes) -> DataFrame:
    """Entities (kind, name) whose first surrogates collide, and the ``attempt`` that doesn't.

    A surrogate is taken if a real entity of its kind or an earlier surrogate
    equals it; of several entities that draw it at once the first by name has
    it. Only the others draw again, and as later surrogates are longer, they
    soon find free ones.
    """

    @F.arrow_udf("string")
    def drawn(kind: pa.Array, name: pa.Array, attempt: pa.Array) -> pa.Array:
        return pa.array([surrogate(key, *x) for x in zip(kind.to_pylist(), name.to_pylist(), attempt.to_pylist(), strict=True)])

    left = materialize(entities.select("kind", "name").distinct(), "entities")
    taken = left.select("kind", F.col("name").alias("made"))
    settled, attempt = left.select("kind", "name", F.lit(0).alias("attempt")).limit(0), 0
    while not left.isEmpty():
        made = materialize(left.withColumn("made", drawn("kind", "name", F.lit(attempt))), "surrogates")
        first = made.groupBy("kind", "made").agg(F.min("name").alias("name")).join(taken, ["kind", "made"], "left_anti")
        free = materialize(first, "surrogates")
        left = materialize(made.join(free, ["kind", "name"], "left_anti").select("kind", "name"), "entities")
        taken = taken.union(free.select("kind", "made"))
        if attempt:
            settled = settled.union(free.select("kind", "name", F.lit(attempt).alias("attempt")))
        attempt += 1
    return settled


def replace_personal_data(docs: DataFrame, key: str, into: str = "entities") -> DataFrame:
    """``docs`` with surrogates in ``text``, and in the column ``into`` where what kind was replaced in the old text.

    ``key`` makes the surrogates: with another key they differ. All rows and
    columns are kept, but for one named ``into``. Null texts stay
    null; texts without personal data, the empty one included, stay as they
    are, and an empty table stays empty. Repeated rows and null ids are
    treated alike.
    """
    secret = key.encode()
    found = materialize(_entities(docs), "personal-data")
    again = redrawn(found, secret)
    extra, made = spare_name(docs, "redrawn"), spare_name(docs, "made")
    changes = F.collect_set(F.struct("kind", "name", "attempt")).alias(extra)
    special = materialize(found.join(again, ["kind", "name"]).groupBy(F.col("doc_id").alias("_id")).agg(changes), "redrawn")
    joined = docs.join(special, docs["doc_id"].eqNullSafe(special["_id"]), "left").select(*(docs[c] for c in docs.columns), extra)
    result = "struct<text:string,entities:array<struct<start:int,end:int,kind:string>>>"

    @F.arrow_udf(result)
    def replaced(texts: pa.Array, redrawn: pa.Array) -> pa.Array:
        rows = []
        for text, special in zip(texts.to_pylist(), redrawn.to_pylist(), strict=True):
            attempts = {(x["kind"], x["name"]): x["attempt"] for x in special or []}
            parts, spans, at = [], find_entities(text or ""), 0
            for start, end, kind, value in spans:
                name = identity(kind, value)
                parts += [text[at:start], written_like(kind, value, surrogate(secret, kind, name, attempts.get((kind, name), 0)))]
                at = end
            rows.append({"text": None if text is None else "".join([*parts, text[at:]]), "entities": [dict(zip(("start", "end", "kind"), s, strict=False)) for s in spans]})
        return pa.array(rows, pa.struct([("text", pa.string()), ("entities", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])))]))

    changed = joined.withColumn(made, replaced("text", extra))
    columns = [F.col(f"{made}.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != into]
    return changed.select(*columns, F.col(f"{made}.entities").alias(into))
