"""Text cleaning and labelling as built-in expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens import config

# Control, format, surrogate, private-use and unassigned characters, and space,
# line and paragraph separators, except the ASCII space.
UNPRINTABLE_PATTERN = r"[\p{C}\p{Z}&&[^ ]]"
# Characters that have case (upper, lower or title case).
CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
CASE_RUNS_PATTERN = rf"([{CASED}]+|[^{CASED}]+)"
EDGE_SPACE_PATTERN = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_unprintable(text: Column) -> Column:
    return F.regexp_replace(text, UNPRINTABLE_PATTERN, "")


def firmware_normalize(firmware: Column) -> Column:
    """Firmware text holding no Unicode letter (or NULL) becomes 'Indefinido'."""
    return F.when(firmware.rlike(r"\p{L}"), firmware).otherwise(F.lit(config.UNDEFINED))


def portfolio_extract(note: Column) -> Column:
    """First portfolio token found in the lower-cased note, capitalised; else 'Vazio'."""
    lowered = F.lower(note)
    out = F.lit(config.EMPTY_NOTE)
    for token in reversed(config.PORTFOLIO_TOKENS):
        out = F.when(lowered.contains(token), F.lit(token.capitalize())).otherwise(out)
    return out


def title_case(text: Column) -> Column:
    """Title case as in Python's ``str.title``.

    A cased character is upper-cased when it starts the text or follows an
    uncased character; other cased characters are lower-cased. Unlike
    ``initcap``, hyphens, digits and punctuation start a new word.
    """
    runs = F.regexp_extract_all(text, F.lit(CASE_RUNS_PATTERN), 1)
    cased_start = rf"^[{CASED}]"

    def fix(run: Column) -> Column:
        head = F.initcap(F.substring(run, 1, 1))
        tail = F.lower(F.substring(run, 2, 1 << 30))
        return F.when(run.rlike(cased_start), F.concat(head, tail)).otherwise(run)

    return F.array_join(F.transform(runs, fix), "")


def portfolio_note_clean(note: Column) -> Column:
    """The note without portfolio tokens and commas, stripped and title-cased.

    NULL, empty or nothing left gives 'Vazio'. Inner runs of spaces survive.
    """
    cleaned = F.lower(note)
    for token in config.PORTFOLIO_TOKENS:
        cleaned = F.replace(cleaned, F.lit(token), F.lit(""))
    cleaned = F.replace(cleaned, F.lit(","), F.lit(""))
    cleaned = F.regexp_replace(cleaned, EDGE_SPACE_PATTERN, "")
    return F.when(cleaned.isNull() | (cleaned == ""), F.lit(config.EMPTY_NOTE)).otherwise(
        title_case(cleaned)
    )


def qr_code(activator_id: Column, length: int = 6) -> Column:
    """Last ``length`` characters of the activator id; shorter ids stay whole."""
    return F.right(activator_id, F.lit(length))


def position_link(position_id: Column, url_template: str) -> Column:
    """The template with every '{position_id}' replaced by the id's decimal digits."""
    parts = url_template.split("{position_id}")
    pieces: list[Column] = [F.lit(parts[0])]
    for part in parts[1:]:
        pieces.append(position_id.cast("string"))
        pieces.append(F.lit(part))
    return F.concat(*pieces)
