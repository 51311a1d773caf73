"""Personal data in texts: patterns propose, checksums confirm, context adjusts the score.

Regular expressions propose spans; card numbers must pass Luhn's check and bank
account numbers the remainder by 97; words close to a span raise its score.
Everything is SQL expressions over one row at a time, so nothing moves between
machines.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import whole_text

CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.2
BLOCK = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn's check: every second digit from the right counts double, less nine if over nine."""

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + worth(i)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """The check of international account numbers: country and check digits last, letters as 10 to 35, remainder 1."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substring(moved, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), add) == 1


#: Lengths of international account numbers and the countries that use them.
ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FK|FO|GL|NL|SD",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE",
    31: "MT|SC",
    32: "LC",
    33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four, as long as their country has them; of other countries, as long as they go on."""

    def groups(length: int) -> str:
        rest = rf"\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else ""
        return rf"[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{length // 4 - 1}}}{rest}"

    known = "|".join(f"(?:{countries}){groups(length)}" for length, countries in ACCOUNT_LENGTHS.items())
    other = rf"(?!{'|'.join(ACCOUNT_LENGTHS.values())})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{known}|{other})(?![A-Za-z0-9])"


def _card(least: int, most: int) -> Callable[[Column], Column]:
    return lambda m: F.length(_digits(m)).between(least, most) & passes_luhn(_digits(m))


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a cheap pattern without which a text cannot hold any. Matches
    below ``report_from`` after the bonus for ``context`` words are dropped.
    """

    name: str
    pattern: str
    needs: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    report_from: float = 0.0


#: A run starts where the character before is not of its class, or where the last match ended (\G); the possessive
#: quantifiers only rule out retries that cannot succeed. Both keep the search linear in the text.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda m: F.lit(True),
        0.8,
        "mail|contact|write|schreib|correo|courriel",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"[0-9]\.[0-9]",
        lambda m: m.rlike(r"^(?:(?:^|\.)0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2}))+$"),
        0.6,
        "address|host|server|client|login|adresse",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _card(16, 19), 0.7, "card|visa|credit|debit|karte|carte|tarjeta"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda m: F.length(_digits(m)).between(8, 15),
        0.6,
        "phone|tel|call|mobile|fax|anruf|llam",
    ),
    Kind(
        "iban",
        _account_pattern(),
        "[A-Z]{2}[0-9]{2}",
        lambda m: F.length(F.replace(m, F.lit(" "))).between(15, 34) & passes_mod_97(F.replace(m, F.lit(" "))),
        0.9,
        "iban|account|bank|konto|compte|cuenta",
    ),
    # Shorter card numbers pass Luhn by chance too often to be reported without a word for them nearby.
    Kind(
        "short_card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9]",
        _card(13, 15),
        0.4,
        "card|visa|credit|debit|karte|carte|tarjeta",
        report_from=0.5,
    ),
)
#: The kinds that stay whatever their score.
BASE_KINDS = ("email", "ip", "card", "phone")


def running_totals(steps: Column) -> Column:
    """Totals up to and including each number of an array.

    Arrays cannot be appended to in place, so totals are built within blocks of
    256 numbers and then over the blocks, which keeps long arrays cheap.
    """

    def within(numbers: Column, start: Column) -> Column:
        return F.aggregate(numbers, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(steps, F.greatest(b, F.lit(0)) * BLOCK + 1, F.lit(BLOCK)),
    )
    sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), lambda total, x: total + x))
    starts = F.slice(within(sums, F.lit(0)), F.lit(1), F.size(sums))
    return F.flatten(F.zip_with(blocks, starts, lambda b, start: F.slice(within(b, start), F.lit(2), F.size(b))))


def _surroundings(gaps: Column, matches: Column, place: Column) -> Column:
    """The 40 characters before and after a match, other matches included, in lower case.

    They are put together from the closest pieces, so that a long text with many
    matches is not searched from its start for each. A match has two characters at
    least, which bounds the number of pieces.
    """
    room = F.lit(CONTEXT_CHARS)
    steps = F.sequence(F.lit(1), F.lit(CONTEXT_CHARS // 2))

    def back(near: Column, step: Column) -> Column:
        at = place - step
        more = F.concat(F.right(F.get(gaps, at - 1), room), F.get(matches, at - 1), near)
        return F.when((F.length(near) >= room) | (at < 1), near).otherwise(F.right(more, room))

    def ahead(near: Column, step: Column) -> Column:
        at = place + step
        more = F.concat(near, F.get(matches, at - 1), F.left(F.get(gaps, at), room))
        return F.when((F.length(near) >= room) | (at > F.size(matches)), near).otherwise(F.left(more, room))

    before = F.aggregate(steps, F.right(F.get(gaps, place - 1), room), back)
    after = F.aggregate(steps, F.left(F.get(gaps, place), room), ahead)
    return F.lower(F.concat_ws("\n", before, after))


def _findings(kind: Kind, gaps: Column, matches: Column) -> Column:
    """Confirmed spans of one kind, from the text between matches and the matches themselves."""
    before = F.slice(gaps, F.lit(1), F.size(matches))
    ends = running_totals(F.zip_with(before, matches, lambda g, m: F.length(g) + F.length(m)))
    places = F.sequence(F.lit(1), F.size(matches))
    parts = F.arrays_zip(matches.alias("match"), places.alias("place"), ends.alias("end"))
    confirmed = F.filter(parts, lambda p: kind.confirm(p["match"]))

    def finding(p: Column) -> Column:
        near = _surroundings(gaps, matches, p["place"]).rlike(kind.context)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            (p["end"] - F.length(p["match"])).alias("start"),
            p["end"].alias("end"),
            (F.lit(kind.score) + F.when(near, CONTEXT_BONUS).otherwise(0.0)).alias("score"),
        )

    return F.filter(F.transform(confirmed, finding), lambda f: f["score"] >= kind.report_from)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find personal data in every whole text: ``doc_id`` and ``findings``.

    A finding has ``kind``, ``start`` and ``end`` in characters (end exclusive) and
    ``score``; findings are in the order of KINDS, then of the text. Matches of one
    kind do not overlap, those of different kinds may. NULL and empty texts have none.
    """
    patterns = {}
    for kind in KINDS:
        patterns.setdefault(kind.pattern, (f"p{len(patterns)}", kind.needs))
    split = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("content"))
    columns = ["doc_id"]
    for pattern, (name, needs) in patterns.items():
        may = F.col("content").rlike(needs)
        columns.append(F.when(may, F.split("content", pattern, -1)).alias(f"{name}_gaps"))
        columns.append(F.when(may, F.regexp_extract_all("content", F.lit(pattern), F.lit(0))).alias(f"{name}_matches"))
    split = split.select(*columns)
    found = []
    for kind in KINDS:
        name = patterns[kind.pattern][0]
        matches = F.col(f"{name}_matches")
        found.append(F.when(F.size(matches) > 0, _findings(kind, F.col(f"{name}_gaps"), matches)))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return split.select("doc_id", F.concat(*[F.coalesce(f, none) for f in found]).alias("findings"))
