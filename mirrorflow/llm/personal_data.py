"""Personal data found by weakly supervised labelers.

Strict patterns give the base spans: emails, IPv4 addresses, card numbers that
pass the Luhn check and international phone numbers. Looser candidates (other
digit groups, pairs of capitalised words) need more than a pattern. Three labelers
vote for or against every span, base ones included, or abstain: its form, a
gazetteer and its context.
Expectation-maximisation over the corpus-wide vote counts estimates how
reliable each labeler is, without any labelled text. Its posteriors then train
a logistic classifier over the span's features, which decides on the loose
candidates. Base spans always stay.
"""

from __future__ import annotations

import itertools
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mirrorflow.llm.memory import released
from mirrorflow.session import write_and_read

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number", "name")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![\w.+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}(?![\w-])")

# Common first names of the four languages the contexts below cover, without accents.
FIRST_NAMES = frozenset(
    "Alexander Alice Amelie Ana Andrea Andreas Andrew Anna Anne Anthony Antoine Antonio Barbara Brian Camille Carlos Carmen "
    "Catherine Charles Christian Christine Claire Claudia Daniel David Diego Dieter Elena Elizabeth Emily Emma Fernando "
    "Francisco Francois Frank George Hans Heinrich Helga Ines Isabel Jacques James Javier Jean Jennifer Jessica Johannes "
    "John Jorge Jose Joseph Juan Julia Julien Jurgen Karen Karl Kevin Klaus Laura Linda Lisa Louis Lucia Luis Manuel Marc "
    "Maria Marie Mark Markus Martin Mary Matthew Michael Michel Miguel Monica Monika Nancy Nicolas Pablo Patricia Paul Pedro "
    "Peter Petra Philippe Pierre Rafael Richard Robert Sabine Sandra Sarah Sofia Sophie Stefan Stephen Steven Susan Thomas "
    "Ursula Werner William Wolfgang".split()
)
# Capitalised words that are not part of a name: titles, sentence openings, dates, places and institutions.
NOT_NAMES = frozenset(
    "Mr Mrs Ms Dr Prof Herr Herrn Frau Monsieur Madame Mme Senor Senora Don Dona Dear Hello Liebe Lieber Cher Chere Querido "
    "Querida Contact Call Mail Name The This That These Those And But For From With When Where What Who Our Your His Her "
    "Their Its Der Die Das Und Ein Eine Les Des Une Est Los Las Una Del Que Por Para Monday Tuesday Wednesday Thursday Friday "
    "Saturday Sunday January February March April June July August September October November December New North South East "
    "West United States Kingdom San Santa Saint City Street Road Avenue University College School Institute Company License "
    "Public General Creative Commons Foundation Bank River Lake Park House".split()
)
_UPPER = "".join(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) == "Lu")
_WORD = rf"[{_UPPER}](?:['’][{_UPPER}])?[^\W\d_]+(?:-[{_UPPER}][^\W\d_]+)*"
_NAMES = re.compile(rf"(?<!\w){_WORD}(?:\x20{_WORD})+(?!\w)")
_SURNAME = re.compile(r"(?:son|sen|mann|ller|dez|nez|guez|cia|ski|sky|eau|stein|ova)$")
NAME_CUE = re.compile(
    r"(?i)\b(?:mr|mrs|ms|dr|prof|herrn?|frau|monsieur|madame|mme|señora?|don|doña|dear|liebe|lieber|cher|chère|querid[oa]|"
    r"name|name is|contact|call|signed|author|ich heiße|je m'appelle|me llamo)[.:,]?\s*$"
)
# Words before a span that speak for or against personal data.
CUES_FOR = re.compile(
    r"(?i)\b(?:e-?mail|mail|contact|call|phone|tel|fax|mobile|card|visa|pay|kontakt|telefon|karte|appelez|carte|"
    r"llame|tarjeta|correo|mr|mrs|ms|herr|frau|name|from|by|ip)\b"
)
CUES_AGAINST = re.compile(r"(?i)\b(?:version|isbn|issn|order|total|page|id|sum|serial|token|build|street|saint|prize)\b")
MAIL_ENDINGS = (".com", ".org", ".net", ".edu", ".de", ".fr", ".es")
CARD_PREFIXES = ("4", "5", "34", "37", "6011")
CONTEXT = 40


def _luhn(digits: str) -> bool:
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping emails, each '@' looked at once."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            yield start, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points of all strictly valid spans, by kind, then start."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", m.start(), m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append(("card", m.start(), m.end()))
    found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _plain(word: str) -> str:
    """The word without accents."""
    return word if word.isascii() else "".join(c for c in unicodedata.normalize("NFD", word) if not unicodedata.combining(c))


def _listed(word: str) -> bool:
    return word.partition("-")[0] in FIRST_NAMES


def _names(text: str) -> Iterator[tuple[int, int]]:
    """All pairs of capitalised words; in a longer row, a listed first name begins a pair and titles begin none."""
    for m in _NAMES.finditer(text):
        words = [(w.start() + m.start(), w.end() + m.start(), _plain(w[0])) for w in re.finditer(r"[^\x20]+", m[0])]
        k = 0
        while k + 1 < len(words):
            if words[k][2] in NOT_NAMES or (k + 2 < len(words) and _listed(words[k + 1][2]) and not _listed(words[k][2])):
                k += 1
            else:
                yield words[k][0], words[k + 1][1]
                k += 2


def _name_votes(text: str, start: int, end: int) -> str:
    first, last = map(_plain, text[start:end].split(" "))
    odd = first == last or min(len(first), len(last)) < 3 or last.isupper()
    form = "0" if odd else "1" if _SURNAME.search(last) else "-"
    listed = "0" if last in NOT_NAMES else "1" if _listed(first) else "-"
    before = text[max(0, start - CONTEXT) : start]
    context = "1" if NAME_CUE.search(before) else "0" if CUES_AGAINST.search(before) else "-"
    return f"name:{form}{listed}{context}"


def _loose_spans(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    found = [("number", m.start(), m.end()) for m in _NUMBER.finditer(text)] + [("name", a, b) for a, b in _names(text)]
    return [s for s in found if all(s[2] <= a or b <= s[1] for _, a, b in taken)]


def _votes(text: str, kind: str, start: int, end: int) -> str:
    """One character per labeler (form, gazetteer, context): 1 for, 0 against, - abstains."""
    if kind == "name":
        return _name_votes(text, start, end)
    span = text[start:end]
    digits = _digits(span)
    form = "1" if kind != "number" or (not span.isdigit() and len(digits) <= 15) else "0"
    listed = {
        "email": "1" if span.lower().endswith(MAIL_ENDINGS) else "-",
        "ip": "0" if span.startswith(("0.", "127.")) else "-",
        "card": "1" if digits.startswith(CARD_PREFIXES) else "0",
        "phone": "-" if digits.startswith("0") else "1",
        "number": "1" if digits.startswith("0") and len(digits) <= 12 else "-",  # a national phone number
    }[kind]
    before = text[max(0, start - CONTEXT) : start]
    context = "0" if CUES_AGAINST.search(before) else "1" if CUES_FOR.search(before) else "-"
    return f"{kind}:{form}{listed}{context}"


def _all_spans(text: str) -> tuple[list[tuple[str, int, int, bool, str]], list[str]]:
    """Base spans and candidates with a vote for them, each with its votes; then the votes of all other candidates."""
    base = base_spans(text)
    loose = [(*s, False, _votes(text, *s)) for s in _loose_spans(text, base)]
    found = [(*s, True, _votes(text, *s)) for s in base] + [s for s in loose if "1" in s[4]]
    return found, [s[4] for s in loose if "1" not in s[4]]


_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("base", pa.bool_()), ("votes", pa.string())])
)
_FOUND = "_spans array<struct<kind:string,start:long,end:long,base:boolean,votes:string>>, _others array<string>"


def candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with two more columns, `_spans` and `_others`, after a search of every whole text.

    `_spans` has the candidates (kind, start, end, base, votes) that may be personal data,
    `_others` the votes of those that no labeler votes for. They are never reported, but
    count when the labelers' reliabilities are estimated. Columns of these names are replaced.
    """
    rows = docs.drop("_spans", "_others")

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                found = [_all_spans(t or "") for t in part[text_col].to_pylist()]
                columns = [*part.columns, pa.array([f for f, _ in found], _SPANS), pa.array([o for _, o in found], pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "_spans", "_others"])

    return rows.mapInArrow(released(run), StructType([*rows.schema.fields, *StructType.fromDDL(_FOUND).fields]))


def _reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior that each vote pattern marks personal data, by expectation-maximisation.

    `votes` has one row per pattern and one column per labeler: 1, 0, or -1 for abstaining,
    which says something too: most labelers have an opinion on personal data more often than
    on other text. A prior worth a fifth of the spans and 20 more says how labelers usually vote; without
    it, one labeler that rarely disagrees could turn the classes round.
    """
    usual = {1: {1: 0.5, 0: 0.1, -1: 0.4}, 0: {1: 0.04, 0: 0.26, -1: 0.7}}
    prior = 0.2 * counts.sum() + 20
    posterior = np.where((votes == 1).sum(axis=1) > (votes == 0).sum(axis=1), 0.9, 0.1)
    for _ in range(rounds):
        logs = np.zeros((2, len(votes)))
        for k, weight in ((1, counts * posterior), (0, counts * (1 - posterior))):
            logs[k] = np.log((weight.sum() + prior / 2) / (counts.sum() + prior))
            for vote, share in usual[k].items():
                says = (((votes == vote) * weight[:, None]).sum(axis=0) + prior * share) / (weight.sum() + prior)
                logs[k] += ((votes == vote) * np.log(says)).sum(axis=1)
        posterior = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))
    return posterior


def accepted_patterns(found: DataFrame, threshold: float = 0.5) -> list[str]:
    """The kind-and-vote patterns that the trained span classifier accepts.

    `found` comes from `candidates`. Only counts by pattern reach the driver:
    at most 27 for each kind, whatever the size of the corpus.
    """
    every = F.concat(F.col("_spans.votes"), F.col("_others"))
    rows = found.select(F.explode(every).alias("votes")).groupBy("votes").count().collect()
    seen = {r["votes"]: r["count"] for r in rows}
    patterns = [f"{k}:{''.join(v)}" for k, v in itertools.product(KINDS, itertools.product("10-", repeat=3))]
    votes = np.array([[{"1": 1, "0": 0, "-": -1}[v] for v in p.rpartition(":")[2]] for p in patterns])
    counts = np.array([seen.get(p, 0) for p in patterns], float)
    # Capitalised pairs are mostly no names; estimated together, they would drown the other kinds.
    names = np.array([p.startswith("name") for p in patterns])
    target = np.zeros(len(patterns))
    for own in (names, ~names):
        target[own] = _reliabilities(votes[own], counts[own])
    features = np.concatenate(
        [
            np.ones((len(patterns), 1)),
            np.array([[p.startswith(k) for k in KINDS] for p in patterns], float),
            *[(votes == v).astype(float) for v in (0, 1)],
        ],
        axis=1,
    )
    # by the logarithm of the count, so that frequent patterns don't decide for rare ones
    weights, share = np.zeros(features.shape[1]), np.log1p(counts) / max(np.log1p(counts).sum(), 1)
    for _ in range(500):
        p = 1 / (1 + np.exp(-features @ weights))
        weights -= 2.0 * (features.T @ (share * (p - target)) + 1e-4 * weights)
    score = 1 / (1 + np.exp(-features @ weights))
    return [p for p, s, n in zip(patterns, score, counts) if n and s >= threshold]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and spans (kind, start, end, base) of every row.

    Offsets are code points, ends exclusive. Spans are ordered by kind as in
    KINDS, then start. Null and empty texts have none. Rows that repeat an id
    are reported one by one. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("_text"))
    found = write_and_read(candidates(rows, "_text").drop("_text"), "span_candidates")
    return found.select(id_col, F.transform(_accepted(found), lambda s: s.dropFields("votes")).alias("spans"))


def _accepted(found: DataFrame) -> Column:
    """The spans that count as personal data in a stored table of candidates."""
    accepted = F.array(*[F.lit(p) for p in accepted_patterns(found)]).cast("array<string>")
    return F.filter("_spans", lambda s: s["base"] | F.array_contains(accepted, s["votes"]))


def _clean(text: str, spans: list[dict]) -> str:
    out, done = [], 0
    for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if s["start"] >= done:
            out += [text[done : s["start"]], f"<{s['kind']}>"]
        done = max(done, s["end"])
    return "".join([*out, text[done:]])


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with all their columns, personal data in the text replaced by its kind, as in <email>.

    Overlapping spans are replaced as one, under the kind of the first. A null
    text stays null. Every text is searched once and stored with its candidates.
    """
    found = write_and_read(candidates(docs, text_col), "span_candidates")
    marked = found.withColumn("_spans", _accepted(found)).drop("_others")

    def run(batches):
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                at = part.schema.get_field_index(text_col)
                texts = [_clean(t, s) if s else t for t, s in zip(part[text_col].to_pylist(), part["_spans"].to_pylist())]
                changed = part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))
                yield changed.drop_columns(["_spans"])

    return marked.mapInArrow(released(run), marked.drop("_spans").schema)
