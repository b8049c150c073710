"""Personal data and credentials in whole texts.

Four kinds have exact formats and always count: e-mail addresses, network
addresses, payment card numbers and international phone numbers.  Looser
generators propose further spans, which may overlap: spelled-out addresses,
phone numbers without a country code, account numbers, keys and passwords.
Boosted trees judge each proposal by its format and by the words around it, and
a threshold for each kind, calibrated to few false alarms, selects what counts.
"""

import hashlib
import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import BoostedTrees

#: Kinds with exact formats, in the order in which equal starts are listed.
EXACT_KINDS = ("email", "ip", "card", "phone")
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A number run is never entered in its middle, so long ones are read once.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

NAME, LABEL = "[a-z0-9._%+-]{1,64}", "[a-z0-9-]{2,63}"
AT, DOT = r"(?:@| ?[\[({] ?at ?[\])}] ?)", r"(?:\.| ?[\[({] ?dot ?[\])}] ?| dot )"
#: What may be personal, by kind: far more than is.
GENERATORS = {
    "email": re.compile(rf"(?i)(?<![a-z0-9._%+-]){NAME}(?:{AT}{LABEL}(?:{DOT}{LABEL}){{1,5}}| at {LABEL}(?: dot {LABEL}){{1,5}})"),
    "ip": re.compile(r"(?<![0-9A-Za-z:.])[0-9A-Fa-f]{1,4}(?::{1,2}[0-9A-Fa-f]{1,4}){2,7}(?![0-9A-Za-z:])"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ .-]?[0-9]){11,18}(?![0-9])"),
    "phone": re.compile(r"(?<![\w.+])(?:\+|00)?(?:\([0-9]{1,5}\)|[0-9]{1,5})(?:[ ./()-]{1,2}[0-9]{2,5}){1,5}(?!\w)"),
    "account": re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![0-9A-Za-z])"),
    "national_id": re.compile(r"(?<![\w.-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])"),
    "secret": re.compile(r"(?<![0-9A-Za-z_+/-])(?=[A-Za-z_+/-]*[0-9])[0-9A-Za-z_+/-]{12,}"),
}
#: A name for a credential; the first ones hardly ever stand before anything else.
PASSWORD, CREDENTIAL = "passw(?:or[dt]|d)|passphrase|passcode|pwd|kennwort|contraseña|mot de passe", "secret|token|credentials?|api[ _-]?key|(?:access|private)[ _-]?key"
#: Any value that is given to such a name, in quotes or up to the next blank or named value.
NAMED_SECRET = re.compile(
    rf"""(?i)(?:(?P<password>{PASSWORD})|{CREDENTIAL})["'`]?\s*(?P<sign>[=:])\s*["'`]?"""
    r"""(?P<value>(?<=")[^"\s][^"\n]{0,199}(?=")|(?<=')[^'\s][^'\n]{0,199}(?=')|[^\s"'`](?:(?![&;,]\w+=)\S)*(?<![.,;:"'`)\]}>]))"""
)
#: What stands in place of a credential or speaks of it.
PLACEHOLDERS = "required optional invalid missing forgotten expired changed reset wrong none null nil true false undefined empty string str int yes redacted hidden masked changeme example your".split()
KINDS = (*EXACT_KINDS, *(kind for kind in GENERATORS if kind not in EXACT_KINDS))
#: Words before a value that say what it is.
CUES = {
    "email": ("mail", "contact", "write", "reach", "address"),
    "ip": ("ip", "host", "server", "address", "client", "from"),
    "card": ("card", "visa", "credit", "debit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "cell", "fax", "whatsapp", "reach", "dial"),
    "account": ("iban", "account", "bank", "transfer"),
    "national_id": ("ssn", "social", "security", "insurance", "id"),
    "secret": ("key", "token", "secret", "password", "passwd", "pwd", "auth", "credential", "akia"),
}
#: Words before a number that say that it is nobody's.
HARMLESS = ("version", "order", "isbn", "issn", "page", "total", "price", "invoice", "item", "sha", "commit", "checksum", "section", "chapter", "figure", "build", "from", "between", "score")
WORD = re.compile(r"[a-z]+")
#: Common last parts of mail domains.
ENDINGS = ("com", "org", "net", "edu", "gov", "io", "de", "fr", "es", "uk")


def digits_of(text: str) -> str:
    return NOT_DIGIT.sub("", text)


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, one after the other; reads every character a bounded number of times."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def exact_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """(start, end) of every value in one of the four exact formats, by kind."""
    found = {kind: [] for kind in EXACT_KINDS}
    found["email"] = list(emails(text))
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found["ip"].append(match.span())
    for kind, pattern, least, most in (("card", CARD, 14, 19), ("phone", PHONE, 10, 15)):
        for match in pattern.finditer(text):
            digits = digits_of(match[0])
            if least <= len(digits) <= most and (kind == "phone" or passes_luhn(digits)):
                found[kind].append(match.span())
    return found


def proposals(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all that may be personal; spans may overlap."""
    found = [(kind, *match.span()) for kind, pattern in GENERATORS.items() for match in pattern.finditer(text)]
    return list(dict.fromkeys(found + [("secret", *match.span("value")) for match in NAMED_SECRET.finditer(text)]))


def _naming(text: str, start: int, end: int) -> tuple[int, int]:
    """How surely a name before the span announces a credential, and by which sign: 0 if none does."""
    for match in NAMED_SECRET.finditer(text, max(0, start - 30), end):
        if match.start("value") == start:
            return 2 if match["password"] else 1, 1 + (match["sign"] == "=")
    return 0, 0


def _account_check(value: str) -> bool:
    """The check digits of international bank account numbers."""
    moved = value[4:] + value[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def features_of(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a proposed span, as numbers."""
    value = text[start:end]
    bare = "".join(c for c in value if c.isalnum())
    digits, groups = digits_of(value), [len(g) for g in re.findall("[0-9]+", value)] or [0]
    before = WORD.findall(text[max(0, start - 40) : start].lower())[-4:]
    counts = Counter(bare)
    spread = -sum(n / len(bare) * math.log2(n / len(bare)) for n in counts.values()) if bare else 0.0
    near = lambda cues: max((i + 1 for i, word in enumerate(before) if any(word.startswith(c) for c in cues)), default=0) + 4 - len(before)
    edge = lambda c: 0 if not c or c.isspace() else 1 if c in "\"'`<>(),;!?" else 2 if c in "=:" else 3
    switches = sum(a.isdigit() != b.isdigit() for a, b in zip(bare, bare[1:], strict=False))
    return [
        *(kind == k for k in KINDS),
        len(value), len(digits), len(digits) / len(value), len(groups), groups[0], groups[-1], max(groups),
        spread, switches, sum(c.isupper() for c in bare) / (len(bare) or 1), value.startswith("+"), "@" in value,
        value.count("-"), value.count(" "), value.count("."), value.count(":"), value.count("/"),
        12 <= len(digits) <= 19 and passes_luhn(digits),
        kind == "account" and _account_check(bare),
        value.count("[") + value.count("("), re.split("[^a-z]+", value.lower())[-1] in ENDINGS,
        value.startswith("AKIA"),
        *(_naming(text, start, end) if kind == "secret" else (0, 0)),
        value.isalpha(), value.lower() in COMMON, value[0] in "<${%*[(", len(set(value)),
        near(CUES[kind]), near(HARMLESS), edge(text[start - 1 : start]), edge(text[end : end + 1]),
    ]


FILLER = "the of and to in is that for it was on are with as his they be at one have this from or had by but not what all were we when your can said there use an each which she do how their if will up other about out many then them these so some her would make like him into time has look two more write go see no way could people my than first been its who now".split()

COMMON = {*FILLER, *PLACEHOLDERS}


def made_up_examples(seed: int, rounds: int = 300) -> Iterator[tuple[str, str, int, int, bool]]:
    """(text, kind, start, end, personal) of proposals in invented sentences, for training; none is a real person's.

    Every round writes each kind in several formats, with and without a word
    that names it, and the numbers and names that are mistaken for it.
    """
    draw = random.Random(seed)
    number = lambda n: "".join(draw.choices("0123456789", k=n))
    word = lambda: draw.choice(FILLER)
    letters = lambda n, of: "".join(draw.choices(of, k=n))

    def card() -> str:
        body = draw.choice("3456") + number(draw.choice((13, 14, 14, 14)))
        whole = next(body + d for d in "0123456789" if passes_luhn(body + d))
        return draw.choice((whole, " ".join(re.findall("....|.+", whole)), "-".join(re.findall("....|.+", whole))))

    def account() -> str:
        country, body = letters(2, "ABDEFGILNPST"), number(draw.choice((12, 16, 18)))
        check = next(f"{n:02d}" for n in range(2, 99) if _account_check(f"{country}{n:02d}{body}"))
        whole = country + check + body
        return draw.choice((whole, " ".join(re.findall("....|.+", whole))))

    base64, hexadecimal = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "0123456789abcdef"
    personal = {
        "email": lambda: f"{word()}{draw.choice(('.', '_', ''))}{word()}{draw.choice((' at ', ' [at] ', '(at)', ' (at) ', '@'))}{word()}{word()}{draw.choice((' dot ', ' dot ', ' (dot) '))}{draw.choice(ENDINGS)}",
        "ip": lambda: ":".join(letters(4, hexadecimal) for _ in range(8)),
        "card": card,
        "phone": lambda: draw.choice((f"{number(3)}-{number(3)}-{number(4)}", f"({number(3)}) {number(3)}-{number(4)}", f"+{number(2)} {number(3)} {number(6)}"[:16], f"{number(3)}.{number(3)}.{number(4)}", f"0{number(3)} {number(3)} {number(4)}")),
        "account": account,
        "national_id": lambda: f"{number(3)}-{number(2)}-{number(4)}",
    }
    secrets = (
        lambda: ("", "AKIA" + letters(16, "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")),
        lambda: (draw.choice(("password=", "pwd: ", "passwd=", "password = ")), letters(draw.randint(12, 24), draw.choice((base64, hexadecimal)))),
        lambda: (draw.choice(('token = "', "api_key=", "secret: ", 'key: "', "auth token ")), letters(draw.choice((20, 32, 40)), draw.choice((base64, hexadecimal)))),
    )
    signs = ("=", "=", " = ", ': "', ": ", ": ", ":")
    strong, weak = ("password", "Password", "pwd", "passwd", "db_password", "passphrase"), ("secret", "token", "api_key", "credentials")
    joined = lambda: word() + word() + draw.choice(("", word()))
    chosen = (
        joined,
        lambda: joined() + number(draw.randint(1, 4)),
        lambda: joined().capitalize() + draw.choice("!@#$%&*?_.-") + joined() + number(draw.randint(0, 3)),
        lambda: letters(draw.randint(6, 14), base64 + "!@#$%&*?_-") + number(1),
        lambda: number(draw.randint(4, 8)),
    )
    secrets += (
        *(lambda make=make: (draw.choice(strong) + draw.choice(signs), make()) for make in chosen),
        *(lambda make=make: (draw.choice(weak) + draw.choice(("=", " = ", '="')), make()) for make in chosen),
    )
    year = lambda: str(draw.randint(1900, 2030))
    harmless = (
        lambda: f"{year()}-{draw.randint(10, 12)}-{draw.randint(10, 28)}",
        lambda: f"{draw.randint(10, 28)}.{draw.randint(10, 12)}.{year()}",
        lambda: f"{draw.randint(10, 28)}/{draw.randint(10, 12)}/{year()}",
        lambda: f"{year()}-{year()}",
        lambda: f"{number(2)}:{number(2)}:{number(2)}",
        lambda: f"{year()}-{draw.randint(10, 12)}-{draw.randint(10, 28)} {number(2)}:{number(2)}:{number(2)}",
        lambda: f"{draw.randint(1, 28)}.{draw.randint(1, 12)}.{year()} {number(2)}.{number(2)}",
        lambda: f"{draw.randint(1, 999)} {number(3)} {number(3)}",
        lambda: f"version {number(1)}.{number(2)}.{number(3)}",
        lambda: f"isbn 978-{number(1)}-{number(4)}-{number(4)}-{number(1)}",
        lambda: f"order {number(draw.choice((8, 12, 16)))}",
        lambda: f"invoice {number(4)}-{number(4)}",
        lambda: f"{number(16)[:15]}",
        lambda: f"{word()} at {word()} dot {word()}ing",
        lambda: f"{word()} (at {word()}). {word()}",
        lambda: f"commit {letters(40, hexadecimal)}",
        lambda: f"sha256 {letters(64, hexadecimal)}",
        lambda: f"{word()}-{word()}-{word()}-{year()}",
        lambda: f"{word()}/{word()}/{word()}_{number(2)}",
        lambda: f"{word()}{word()}{word()}{number(1)}",
        lambda: f"{letters(2, 'ABCDEFGH')}{number(2)} {letters(4, 'ABCDEFGH')} {number(4)}",
        *2 * (lambda: (draw.choice(strong + weak) + draw.choice(signs), draw.choice((word(), draw.choice(PLACEHOLDERS)))),),
        lambda: (draw.choice(weak) + ": ", joined()),
        lambda: (draw.choice(strong + weak) + draw.choice(signs), draw.choice((f"<{joined()}>", f"${{{joined()}}}", f"${joined().upper()}", f"%({word()})s", "*" * draw.randint(3, 12), f"[{word()}]"))),
    )
    for _ in range(rounds):
        for kind, make in [*personal.items(), *(("secret", make) for make in secrets), *((None, make) for make in harmless)]:
            value = make()
            cue, value = value if isinstance(value, tuple) else ("", value)
            if kind and kind != "secret" and draw.random() < 0.5:
                cue = draw.choice(CUES[kind]) + draw.choice((" ", ": ", " is "))
            lead, tail = (" ".join(word() for _ in range(draw.randint(0, 6))) for _ in range(2))
            text = f"{lead} {cue}"
            begin, text = len(text), f"{text}{value}{draw.choice((' ', '. ', ', ', chr(34)))}{tail}"
            for found, start, end in proposals(text):
                if start < begin + len(value) and end > begin:
                    yield text, found, start, end, kind == found and start <= begin + 1 and end >= begin + len(value) - 1


class SplitTrees:
    """Trees for credentials and trees for all other kinds, so that neither learn at the others' cost."""

    def fit(self, features: np.ndarray, labels: np.ndarray) -> "SplitTrees":
        secret = self._secret(features)
        self.parts = [BoostedTrees().fit(features[rows], labels[rows]) for rows in (~secret, secret)]
        return self

    def scores(self, features: np.ndarray) -> np.ndarray:
        scores, secret = np.zeros(len(features)), self._secret(features)
        for trees, rows in zip(self.parts, (~secret, secret), strict=True):
            if rows.any():
                scores[rows] = trees.scores(features[rows])
        return scores

    @staticmethod
    def _secret(features: np.ndarray) -> np.ndarray:
        return features[:, KINDS.index("secret")] == 1


class SpanJudge:
    """Decides which proposed spans are personal, by boosted trees and a threshold for each kind."""

    def __init__(self, seed: int = 11, precision: float = 0.99):
        train, calibrate = (self._table(made_up_examples(seed + i)) for i in range(2))
        self.trees = SplitTrees().fit(*train[:2])
        scores = self.trees.scores(calibrate[0])
        self.thresholds = {kind: self._threshold(scores[calibrate[2] == kind], calibrate[1][calibrate[2] == kind], precision) for kind in GENERATORS}

    @staticmethod
    def _table(examples: Iterable[tuple]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = list(examples)
        return np.array([features_of(*row[:4]) for row in rows], float), np.array([row[4] for row in rows], float), np.array([row[1] for row in rows])

    @staticmethod
    def _threshold(scores: np.ndarray, labels: np.ndarray, precision: float) -> float:
        """The least score, 0.5 at least, from which on so many selected spans are right."""
        order = np.argsort(-scores, kind="stable")
        right = labels[order].cumsum() / np.arange(1, len(order) + 1)
        good = scores[order][right >= precision]
        return max(0.5, good.min()) if len(good) else 1.1

    def select(self, text: str, exact: dict[str, list[tuple[int, int]]]) -> list[tuple[int, str, int]]:
        """(start, kind, end) of the proposals that count; none touches an exact span or a surer one."""
        taken = sorted(span for spans in exact.values() for span in spans)
        starts, ends = (np.array([span[i] for span in taken], int) for i in (0, 1))
        reach = np.maximum.accumulate(ends) if taken else ends
        free = []
        for kind, start, end in proposals(text):
            at = np.searchsorted(starts, end)
            if not at or reach[at - 1] <= start:
                free.append((kind, start, end))
        if not free:
            return []
        scores = self.trees.scores(np.array([features_of(text, *span) for span in free], float))
        sure = sorted((-score, start, end, kind) for score, (kind, start, end) in zip(scores, free, strict=True) if score >= self.thresholds[kind])
        return [(start, kind, end) for start, end, kind in _apart(sure)]


def _apart(ranked: list[tuple[float, int, int, str]]) -> Iterator[tuple[int, int, str]]:
    """Of spans in order of rank, those that overlap no earlier one; each is compared with its neighbours only."""
    import bisect

    kept: list[tuple[int, int]] = []
    for _, start, end, kind in ranked:
        at = bisect.bisect(kept, (start, end))
        if (not at or kept[at - 1][1] <= start) and (at == len(kept) or kept[at][0] >= end):
            kept.insert(at, (start, end))
            yield start, end, kind


@cache
def span_judge() -> SpanJudge:
    return SpanJudge()


def _listed(spans: Iterable[tuple[int, str, int]]) -> str:
    """kind:start:end of each span by start, then kind."""
    ordered = sorted(spans, key=lambda span: (span[0], KINDS.index(span[1]), span[2]))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in ordered)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Where each row of ``docs`` (doc_id, text) holds personal data or credentials.

    Returns doc_id, the numbers of exact e-mail addresses, network addresses,
    cards and phone numbers, ``base_sha256`` of the list of those spans, and
    ``spans``, all of them with those that the trees select.  A list reads
    ``kind:start:end`` by start, in characters, joined by commas.  A null text
    counts as empty.  Repeated rows give a row each.
    """
    judge = span_judge()

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                exact = exact_spans(text)
                base = [(start, kind, end) for kind, spans in exact.items() for start, end in spans]
                digest = hashlib.sha256(_listed(base).encode()).hexdigest()
                rows.append((*(len(exact[kind]) for kind in EXACT_KINDS), digest, _listed(base + judge.select(text, exact))))
            yield pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return docs.select("doc_id", find(F.coalesce("text", F.lit(""))).alias("found")).select("doc_id", "found.*")
