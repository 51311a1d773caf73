"""Text functions agree with plain Python on generated strings."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions import text

# Letters with and without case, accents (composed and decomposed), digits,
# punctuation, separators and control or format characters.
ALPHABET = list("aAzZçÇãÃéÉíóôúüÜñßǆǅǄ0129 ,.-'/_:;!?\t\n\r\x0b\x0c") + [
    "́", " ", " ", "​", " ", "­", "\x00", "\x1f", "\x7f", "٠", "Ω", "ω", "日",
]
NOTE_WORDS = ["carteira", "carteira 1", "carteira 2", "carteira 3", "CARTEIRA", "Carteira 10", ",", " ", "sul", "são-paulo", "3m"]

strings = st.text(alphabet=st.sampled_from(ALPHABET), max_size=24)
notes = st.lists(st.one_of(st.sampled_from(NOTE_WORDS), strings), max_size=6).map("".join)


def run(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


def python_note(note):
    if not note:
        return "Vazio"
    lowered = note.lower()
    for token in ("carteira 1", "carteira 2", "carteira 3", "carteira"):
        lowered = lowered.replace(token, "")
    lowered = lowered.replace(",", "")
    # Unicode White_Space, as the note's edges are trimmed.
    white = "\t\n\x0b\x0c\r \x85\xa0                　"
    lowered = lowered.strip(white)
    return lowered.title() if lowered else "Vazio"


def python_portfolio(note):
    if note is None:
        return "Vazio"
    lowered = note.lower()
    for token in ("carteira 1", "carteira 2", "carteira 3", "carteira"):
        if token in lowered:
            return token.capitalize()
    return "Vazio"


def python_unprintable_free(value):
    return "".join(c for c in value if c.isprintable())


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(notes, min_size=1, max_size=40))
def test_note_cleaning_matches_python(spark, values):
    assert run(spark, values, text.portfolio_note_clean) == [python_note(v) for v in values]
    assert run(spark, values, text.portfolio_extract) == [python_portfolio(v) for v in values]


@SETTINGS
@given(st.lists(strings, min_size=1, max_size=40))
def test_title_case_matches_python(spark, values):
    # 'ß' title-cases to 'Ss' in Python's full case mapping; single-letter
    # mapping keeps it, so it is left out of this comparison.
    values = [v.replace("ß", "s") for v in values]
    assert run(spark, values, text.title_case) == [v.title() for v in values]


@SETTINGS
@given(st.lists(strings, min_size=1, max_size=40))
def test_strip_unprintable_and_firmware_match_python(spark, values):
    assert run(spark, values, text.strip_unprintable) == [python_unprintable_free(v) for v in values]
    expected = [v if any(c.isalpha() for c in v) else "Indefinido" for v in values]
    assert run(spark, values, text.firmware_normalize) == expected
