"""Replace personal data in texts by made-up data of the same kind.

Found are e-mail addresses, phone, card, account and social security numbers, IP addresses,
credentials, and names that follow a form of address or begin with a common given name. Each is replaced by a surrogate that a secret key determines, so an entity has
the same surrogate wherever it occurs and in whatever notation, and nobody without the key can
recompute it. Surrogates keep the kind and notation: digits, separators and letter case, a phone
number's country, check digits of cards and accounts, a name's script and, for given names, its gender.

All entities of a table are compared before any text changes: if two share a surrogate, or one's
surrogate is another's real value, all but one of them get new ones until none clash. Few ever do,
and only texts that hold such entities are told about them.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterator
from hashlib import blake2b
from ipaddress import IPv6Address

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogwatch.llm.store import stored
from smogwatch.llm.words import slices

#: Forms of address and the gender of the given name that follows, if they tell it.
TITLES = {
    "Mr": "m", "Mister": "m", "Mrs": "f", "Ms": "f", "Miss": "f", "Herr": "m", "Herrn": "m", "Frau": "f",
    "Monsieur": "m", "Madame": "f", "Mme": "f", "Mlle": "f", "Señor": "m", "Señora": "f", "Señorita": "f",
    "Dr": "", "Doctor": "", "Prof": "", "Professor": "", "Doktor": "", "Docteur": "", "Doctora": "f",
    "господин": "m", "Господин": "m", "госпожа": "f", "Госпожа": "f",
}
#: Common given names by gender. With a family name after them they count without a form of address.
GIVEN_NAMES = {name: gender for gender, names in {
    "m": "Alexander Andreas Andrew Antonio Carlos Charles Christian Christopher Daniel David Edward Fernando Francisco "
         "François Frank Friedrich George Hans Heinrich Henri Jacques James Javier Jean Johannes John Jorge José Joseph "
         "Juan Jürgen Karl Kevin Klaus Luis Manuel Mark Martin Matthew Michael Miguel Nicolas Patrick Paul Pedro Peter "
         "Philippe Pierre Richard Robert Stefan Steven Thomas Walter William Wolfgang "
         "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    "f": "Alice Amanda Andrea Angela Anna Anne Barbara Brigitte Carmen Catherine Christine Claudia Cristina Deborah "
         "Elena Elisabeth Elizabeth Emily Emma Françoise Gabriele Hannah Helen Ingrid Isabelle Jennifer Jessica Julia "
         "Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika Nathalie Nicole Olivia Patricia "
         "Pilar Rachel Rosa Sabine Sandra Sarah Sophie Stephanie Susan Susanne Ursula "
         "Анна Елена Екатерина Ирина Мария Наталья Ольга Светлана Татьяна"}.items() for name in names.split()}
#: Syllables and endings that surrogate names are made of, by script.
SYLLABLES = {
    "latin": "ba be bi bo da de di do fa fe ga go ha he ka ke ki ko la le li lo ma me mi mo na ne ni no "
             "pa pe ra re ri ro sa se ta te ti to va ve vi vo",
    "cyrillic": "ба бе бо ва ве ви да де ди до га го ка ки ко ла ле ли ло ма ме ми мо на не ни но па по "
                "ра ре ри ро са се си та те ти то",
}
ENDINGS = {
    ("latin", "m"): "n r s k", ("latin", "f"): "na ra sa la", ("latin", "family"): "ner son mann dez ret",
    ("cyrillic", "m"): "н р м т", ("cyrillic", "f"): "на ра ля ся", ("cyrillic", "family"): "енко чук ян ский",
}

NAME = r"[^\W\d_a-zа-яß-ÿ][^\W\d_]+(?:-[^\W\d_]+)?"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: Phone numbers without a country's code. Ten bare digits without a leading 0 could be any number and don't count.
NATIONAL = "|".join([
    r"(?:1[ .-])?[2-9]\d\d[ .-]\d{3}[ .-]\d{4}",
    r"0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8,9})",
    r"(?:\(0\d{2,4}\) ?|0[1-9]\d{1,3}[ /-])(?:\d{6,8}|\d{2,5}(?:[ -]\d{2,5}){1,3})",
    r"8[ -]?(?:\(\d{3}\)|\d{3})[ -]?\d{3}[ -]\d\d[ -]\d\d",
    r"[679]\d\d(?: \d\d){3}", r"(?<!\d[ .,])[679]\d\d \d{3} \d{3}(?![ .,]\d)",
])
#: Countries' phone codes of two digits. Those that begin with 1 or 7 have one digit, all others three.
PHONE_CODES = ("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
               "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98").split()
#: How keys of well-known services begin, and what follows.
SERVICE_KEYS = (r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{20,}|glpat-[\w-]{20,}"
                r"|xox[abprs]-[\w-]{10,}|AIza[\w-]{35}|sk-[\w-]{20,}")
HEX = "[0-9A-Fa-f]{1,4}"
IP6 = "|".join([
    rf"(?:{HEX}:){{6}}(?:{HEX}:{HEX}|(?:{OCTET}\.){{3}}{OCTET})",
    rf"(?:{HEX}(?::{HEX}){{0,6}})?::(?:(?:{HEX}:){{0,5}}(?:{OCTET}\.){{3}}{OCTET}|{HEX}(?::{HEX}){{0,6}})",
    rf"{HEX}(?::{HEX}){{1,6}}::",
])
PATTERN = re.compile("|".join([
    r"(?P<email>[A-Za-z0-9][\w.%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})",
    rf"(?P<key>\b(?:{SERVICE_KEYS})(?![\w-]))",
    r"(?P<iban>\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)",
    r"(?P<ssn>(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-]))",
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\s*[=:]\s*(?P<quote>[\"'])?"
    r"(?P<secret>(?(quote)(?:(?!(?P=quote))[^\r\n]){8,}(?=(?P=quote))|\S{8,}))",
    r"(?P<phone>(?<![\w+])(?:(?:\+1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]?\d{4}|\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}"
    r"|\+[2-9]\d{0,2}[ -]?(?:\(\d{1,4}\)|\d{1,4})(?:[ -]?\d{2,4}){2,4}"
    rf"|{NATIONAL})(?!\d))",
    rf"(?P<ip6>(?<![\w:])(?=[A-Fa-f:]*\d)(?:{IP6})(?![\w:]))",
    rf"(?P<ip>(?<![\d.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?\d))",
    r"(?P<card>(?<![\d.])(?:\d{13,19}|(?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d))",
    rf"\b(?P<title>{'|'.join(TITLES)})\.? (?P<name>{NAME}(?: {NAME})?)",
    rf"\b(?P<full>{NAME} {NAME})\b",
]))
#: In a sentence, an ordinary word may follow these and a colon.
ORDINARY = re.compile(r"(?i:secret|token): [^\W\d_]+")
#: A text without any of these holds nothing to replace: whatever PATTERN finds has one of them.
HINT = "|".join([
    r"@|\p{Nd}{3}|\p{Nd}\.\p{Nd}|\+[2-9]|\p{Nd}[ -]\p{Nd}{2}[ -]|:[0-9A-Fa-f]{0,4}:|AKIA|ASIA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|AIza|sk-",
    "(?i:password|passwd|secret|token|api_?key)", *(rf"{t}\.? " for t in TITLES), *(f"{n} " for n in GIVEN_NAMES)])


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """Whether an international account number has the right check digits."""
    return len(account) >= 15 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def own_digits(phone: str) -> str:
    """A phone number without its country's code and the digit dialled before area codes, so that it is the
    same in national and international notation."""
    digits = re.sub(r"\D", "", phone)
    if phone.startswith("+"):
        digits = digits[1 if digits[0] in "17" else 2 if digits[:2] in PHONE_CODES else 3:]
    elif len(digits) == 11 and digits[0] in "18":
        digits = digits[1:]
    return digits.removeprefix("0")


def same_address(value: str) -> str:
    """One notation for all of an IPv6 address."""
    try:
        return str(IPv6Address(value))
    except ValueError:  # one group too many
        return value.lower()


def script_of(word: str) -> str:
    return "cyrillic" if "Ѐ" <= word[0] <= "ӿ" else "latin"


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each entity; values of one entity are equal in all notations.

    Names found after a form of address also count where they stand alone in the same text.
    """
    found, names, after = [], {}, 0
    while m := PATTERN.search(text, after):
        kind, after = m.lastgroup, m.end()
        if kind in ("name", "full"):
            parts = m[kind].split(" ")
            if kind == "full" and parts[0] not in GIVEN_NAMES:
                after = m.start() + len(parts[0])
                continue
            gender = kind == "name" and TITLES[m["title"]] or GIVEN_NAMES.get(parts[0], "f" if parts[0][-1] == "a" else "m")
            at = m.start(kind)
            for i, part in enumerate(parts):
                role = names.setdefault(part, gender if i < len(parts) - 1 else "family")
                found.append((at, at + len(part), role, part.lower()))
                at += len(part) + 1
            continue
        value = m[kind]
        if kind == "iban":  # words in capitals may follow it
            while value and not passes_mod97(value.replace(" ", "")):
                value = value.rpartition(" ")[0]
            after = m.start() + (len(value) or 4)
            if value:
                found.append((m.start(), after, kind, value.replace(" ", "")))
            continue
        if kind == "phone":
            value = own_digits(value)
        if kind in ("card", "ssn"):
            value = re.sub(r"\D", "", value)
            if kind == "card" and not passes_luhn(value):
                continue
        if kind == "secret":  # marks around it belong to the sentence
            if ORDINARY.fullmatch(m[0]) and re.match(r" [^\W\d_]", text[m.end():m.end() + 2]):
                continue
            value = value.strip("\"'.,;)]}>")
            start = text.index(value, m.start(kind))
            if value:
                found.append((start, start + len(value), kind, value))
            continue
        if kind == "ip6":
            value = same_address(value)
        found.append((*m.span(kind), kind, value.lower() if kind == "email" else value))
    if names:
        taken = {start for start, *_ in found}
        again = re.compile(rf"\b(?:{'|'.join(map(re.escape, names))})\b")
        spans = [(a, b) for a, b, *_ in found]
        for m in again.finditer(text):
            if m.start() not in taken and not any(a < m.end() and m.start() < b for a, b in spans):
                found.append((*m.span(), names[m[0]], m[0].lower()))
        found.sort()
    return found


class Draw:
    """Numbers that the key, the entity and the attempt determine."""

    def __init__(self, key: bytes, *parts: object):
        self.key, self.seed, self.turn, self.bits = key, "\0".join(map(str, parts)).encode(), 0, 0
        self.left = 1

    def below(self, n: int) -> int:
        if self.left < n << 32:
            digest = blake2b(self.seed + self.turn.to_bytes(4, "big"), key=self.key, digest_size=64)
            self.bits, self.left, self.turn = int.from_bytes(digest.digest(), "big"), 1 << 512, self.turn + 1
        self.bits, value = divmod(self.bits, n)
        self.left //= n
        return value

    def pick(self, choices: str) -> str:
        return choices[self.below(len(choices))]

    def alike(self, text: str) -> str:
        """Other letters and digits in the places of those of `text`; hexadecimal stays so."""
        small = "abcdef" if re.fullmatch(r"[0-9a-f]+", text) else "abcdefghijklmnopqrstuvwxyz"
        kinds = (("0123456789", str.isdigit), (small, str.islower), (small.upper(), str.isupper))
        return "".join(next((self.pick(c) for c, fits in kinds if fits(x)), x) for x in text)


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """The made-up value for an entity. Later attempts also grow longer where the kind allows."""
    draw = Draw(key, kind, value, attempt)
    more = "x" * (attempt // 4)
    if kind == "email":
        name, _, domain = value.partition("@")
        host = Draw(key, "domain", domain)
        return f"{draw.alike(name + more)}@{host.alike('xxxxxx')}.example.org"
    if kind == "phone":  # no area code begins with 0, in any country
        return "0" + draw.alike(value[1:])
    if kind == "ssn":  # such groups are never given out after a 9
        return "9" + draw.alike(value[1:3]) + draw.pick("01234") + draw.alike(value[4:])
    if kind == "iban":
        body = draw.alike(value[4:])
        return next(new for n in range(2, 99) if passes_mod97(new := f"{value[:2]}{n:02}{body}"))
    if kind == "card":
        body = value[0] + draw.alike(value[1:-1])
        return next(body + d for d in "0123456789" if passes_luhn(body + d))
    if kind == "ip":  # addresses from 240 on are reserved
        return ".".join(str(n) for n in (240 + draw.below(15), *(draw.below(256) for _ in range(3))))
    if kind == "ip6":  # a range for examples
        return "2001:db8:" + ":".join(f"{1 + draw.below(65535):x}" for _ in range(6))
    if kind == "key":
        return value[:4] + draw.alike(value[4:])
    if kind == "secret":
        return draw.alike(value + more)
    script = script_of(value)
    syllables = SYLLABLES[script].split()
    body = "".join(syllables[draw.below(len(syllables))] for _ in range(3 + attempt // 4))
    endings = ENDINGS[script, kind].split()
    return body + endings[draw.below(len(endings))]


def in_notation(kind: str, original: str, value: str) -> str:
    """Write a surrogate the way the original was written."""
    if kind in ("phone", "card", "ssn", "iban"):
        places = [i for i, c in enumerate(original) if (c.isalnum() if kind == "iban" else c.isdigit())]
        new = list(original)
        for i, c in zip(places[-len(value):], value):  # what stands before a phone number's own digits stays
            new[i] = c
        return "".join(new)
    if kind in ("m", "f", "family"):
        return value.upper() if original.isupper() else value.capitalize()
    return value.upper() if kind in ("email", "ip6") and original.isupper() else value


def replaced(text: str, key: bytes, attempts: dict[str, int]) -> tuple[str, int]:
    """The text with surrogates, and how many entities it had."""
    out, at, found = [], 0, entities(text)
    for start, end, kind, value in found:
        new = surrogate(key, kind, value, attempts.get(f"{kind}:{value}", 0))
        out += [text[at:start], in_notation(kind, text[start:end], new)]
        at = end
    return "".join([*out, text[at:]]), len(found)


def hinted(column: pa.Array) -> list[bool]:
    return pc.fill_null(pc.match_substring_regex(column, HINT), False).to_pylist()


def found_entities(documents: DataFrame) -> DataFrame:
    """(doc_id, entity) for the different entities of each text; an entity is `kind:value`."""
    schema = T.StructType([documents.schema["doc_id"], T.StructField("entity", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                part = part.filter(pa.array(hinted(part.column("text"))))
                rows = [(doc_id, entity) for doc_id, text in zip(*(c.to_pylist() for c in part.columns))
                        for entity in sorted({f"{kind}:{value}" for *_, kind, value in entities(text)})]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[i] for r in rows], part.schema.types[0] if i == 0 else pa.string())
                     for i in (0, 1)], schema.names)

    return documents.select("doc_id", "text").mapInArrow(run, schema)


def distinct_surrogates(values: DataFrame, key: bytes) -> DataFrame:
    """(entity, attempt) for all entities whose first surrogate clashed; attempt counts from 1.

    values: different entities. Of those that share a surrogate, the least keeps it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for entity, attempt in zip(*(c.to_pylist() for c in batch.columns)):
                kind, _, value = entity.partition(":")
                made.append(f"{kind}:{surrogate(key, kind, value, attempt)}")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())],
                                             ["entity", "attempt", "made"])

    now = values.select("entity", F.lit(0).alias("attempt"))
    while True:
        now = stored(now.mapInArrow(run, "entity string, attempt int, made string"), "surrogates")
        first = now.groupBy("made").agg(F.min("entity").alias("keeper"), F.count("*").alias("n"))
        clashing = first.where("n > 1").join(now, "made").where("entity <> keeper").select("entity").unionAll(
            now.join(values.select(F.col("entity").alias("made")), "made", "left_semi").select("entity")).distinct()
        clashing = stored(clashing, "clashing")
        if clashing.isEmpty():
            return now.where("attempt > 0").select("entity", "attempt")
        now = now.join(clashing.withColumn("again", F.lit(1)), "entity", "left").select(
            "entity", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"))


def replace_personal_data(documents: DataFrame, key: str) -> DataFrame:
    """Give every text surrogates for its personal data.

    documents: doc_id and text; other columns return as they are (none may be called `n_entities`
    or `attempts`). key: the secret that determines all surrogates, 64 bytes at most. Adds
    n_entities. Texts without personal data, null and empty ones return unchanged with 0, rows
    with equal or null doc_id are treated alike.
    """
    secret = key.encode()
    occurrences = stored(found_entities(documents), "entities")
    again = distinct_surrogates(stored(occurrences.select("entity").distinct(), "different-entities"), secret)
    # A row for each text with such an entity; as a stored table its size is known to the join.
    told = stored(occurrences.join(again, "entity").distinct().groupBy("doc_id").agg(
        F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("attempts")), "attempts")
    names = documents.columns
    schema = T.StructType([*documents.schema, T.StructField("n_entities", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text = part.column("text")
                hints = hinted(text)
                counts = [0] * len(part)
                if any(hints):
                    texts, attempts = text.to_pylist(), part.column("attempts").to_pylist()
                    for i, hint in enumerate(hints):
                        if hint:
                            texts[i], counts[i] = replaced(texts[i], secret, dict(attempts[i] or ()))
                    text = pa.array(texts, text.type)
                yield pa.RecordBatch.from_arrays(
                    [text if c == "text" else part.column(c) for c in names] + [pa.array(counts, pa.int64())],
                    schema.names)

    return documents.alias("d").join(told.alias("t"), F.col("d.doc_id").eqNullSafe(F.col("t.doc_id")), "left").select(
        *(F.col(f"d.`{c}`") for c in names), "attempts").mapInArrow(run, schema)


#: Setting of a session that holds the key; Spark hides the values of settings with such names.
KEY_SETTING = "spark.smogwatch.surrogates.secret"


def session_key(spark: SparkSession) -> str:
    """The session's key. Without one each call draws a new key, which nobody can use again."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def private_texts(documents: DataFrame, key: str) -> DataFrame:
    """doc_id, text with surrogates, and n_entities of a whole table."""
    return replace_personal_data(documents.select("doc_id", "text"), key)
