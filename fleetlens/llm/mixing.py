"""Mix documents so that each domain gets its target share of the tokens.

Few documents say which domain they belong to, so membership is soft. A table
classifier, fitted on labelled documents, sorts texts into kinds by their look and
by telltale words, and gives each kind a probability per domain.
Projected-gradient least squares then finds how often to use each kind: never
less than zero times, and so that the expected tokens of each domain meet the
targets. All of it is SQL expressions; the fit works on totals per kind, of which
there are at most 64 for each domain and 64 more.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.corpus import place_of, whole_text
from fleetlens.session import staged

STEPS = 1000
PRIOR_DOCUMENTS = 2.0
SIGNS = 40
LEAST_SHOWN = 5


def text_tokens(text: Column) -> Column:
    """Number of words between spaces, the token count used for the shares."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("bigint")


def with_kind(docs: DataFrame, text_col: str, signs: list[list[str]]) -> DataFrame:
    """The documents with a column ``_kind``, the kind of their text as a small number.

    Three shares in four steps each: marks per character (junk and tables have
    many), capitals per character (shouting) and distinct words per word
    (repetition). Then the domain of which the text has the most telltale words.
    """
    text = whole_text(text_col)
    length = F.greatest(F.length(text), F.lit(1))

    def step(value: Column) -> Column:
        return F.least(F.floor(value), F.lit(3)).cast("int")

    marks = step(F.regexp_count(text, F.lit(r"[!-/:-@\[-`{-~]")) / length * 20)
    capitals = step(F.regexp_count(text, F.lit(r"\p{Lu}")) / length * 10)
    words = F.split(F.lower(text), " ")
    distinct = step(F.size("_words") / F.col("_n") * 4)
    telling = F.array_intersect("_words", _texts(sorted({w for s in signs for w in s})))
    told = F.array(*[F.size(F.array_intersect("_telling", _texts(s))) for s in signs])
    most = F.array_max("_told")
    domain = F.when(most > 0, F.array_position("_told", most)).otherwise(0).cast("int")
    # Column by column, so that what several parts need is worked out once.
    return (
        docs.withColumn("_all", words)
        .withColumns({"_n": F.size("_all"), "_words": F.array_distinct("_all")})
        .withColumns({"_look": marks * 16 + capitals * 4 + distinct, "_telling": telling})
        .withColumn("_told", told)
        .withColumn("_kind", F.coalesce(domain * 64 + F.col("_look"), F.lit(0)))
        .drop("_all", "_n", "_words", "_look", "_telling", "_told")
    )


def _texts(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def domain_signs(
    docs: DataFrame, labelled: DataFrame, domains: list[str], id_col: str, text_col: str, fit_documents: int
) -> list[list[str]]:
    """Up to 40 telltale words per domain, from about ``fit_documents`` labelled documents chosen by a hash of the id.

    A word is telltale if at least half of the documents that have it are in the
    domain and that is twice the domain's own share; the most frequent come first.
    """
    share = min(1.0, fit_documents / max(1, labelled.count()))
    chosen = labelled.where(place_of(F.col("doc_id"), F.lit("fit")) < share).select(F.col("doc_id").alias("_labelled"), "domain")
    shown = docs.select(F.col(id_col).alias("_id"), F.lower(whole_text(text_col)).alias("_text"))
    shown = shown.join(F.broadcast(chosen), F.col("_id") == F.col("_labelled"))  # about fit_documents rows
    counts = [F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)]
    words = shown.select("domain", F.explode(F.array_distinct(F.split("_text", " "))).alias("word"))
    totals = shown.agg(F.count(F.lit(1)), *counts).first()
    found = staged(words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), *counts).where(F.col("n") >= LEAST_SHOWN))
    signs = []
    for i in range(len(domains)):
        telling = F.col(f"n{i}") / F.col("n") >= max(0.5, 2 * totals[i + 1] / max(1, totals[0]))
        best = found.where(telling).orderBy(F.desc(f"n{i}"), "word").limit(SIGNS)
        signs.append([r["word"] for r in best.collect()])
    return signs


def _posteriors(kinds: DataFrame, labelled: DataFrame, domains: list[str]) -> tuple[DataFrame, list[int]]:
    """Probability of each domain per kind of text, and the number of labelled documents per domain."""
    shown = kinds.join(labelled.select(F.col("doc_id").alias("_labelled"), "domain"), F.col("doc_id") == F.col("_labelled"))
    counts = staged(
        shown.groupBy("kind").agg(*[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)])
    )
    seen = [x or 0 for x in counts.agg(*[F.sum(f"n{i}") for i in range(len(domains))]).first()]
    prior = _prior(seen)
    total = sum((F.col(f"n{i}") for i in range(len(domains))), F.lit(PRIOR_DOCUMENTS))
    shares = F.array(*[(F.col(f"n{i}") + PRIOR_DOCUMENTS * p) / total for i, p in enumerate(prior)])
    return counts.select("kind", shares.alias("posterior")), seen


def _prior(seen: list[int]) -> list[float]:
    return [(x + 1) / (sum(seen) + len(seen)) for x in seen]


def fit_rates(kinds: DataFrame, labelled: DataFrame, targets: Mapping[str, float]) -> DataFrame:
    """How often to use each kind of text: ``kind``, ``posterior`` and ``rate``, a row per kind.

    ``kinds`` has ``doc_id``, ``kind`` and ``tokens`` per document, ``labelled`` a
    ``doc_id`` and its ``domain``. Each step moves the rates against the gradient
    of the squared gaps between expected and target shares, and cuts them off at
    zero. A gap counts relative to the share that its domain has unmixed, so that
    rare domains meet their targets as closely and as soon as common ones.
    All rates start at one, which keeps them near it where many would do. A domain
    without labelled documents cannot be told from the others and has no gap.
    """
    domains, weight = list(targets), sum(targets.values())
    posteriors, seen = _posteriors(kinds, labelled, domains)
    shares = F.array(*[F.lit(p) for p in _prior(seen)])
    totals = kinds.groupBy("kind").agg(F.sum("tokens").cast("double").alias("tokens"))
    totals = totals.join(F.broadcast(posteriors), "kind", "left")  # a row per kind
    listed = totals.select("kind", "tokens", F.coalesce("posterior", shares).alias("posterior")).agg(
        F.sort_array(F.collect_list(F.struct("kind", "tokens", "posterior"))).alias("parts"),
        F.greatest(F.sum("tokens"), F.lit(1.0)).alias("total"),
    )
    wanted = ", ".join(f"{targets[d] / weight!r}D" for d in domains)
    known = ", ".join(f"{float(n > 0)}D" for n in seen)
    unmixed = f"""transform(array({known}), (known, k) ->
        aggregate(parts, 0D, (a, p) -> a + known * p.tokens / total * p.posterior[k]))"""
    share = "aggregate(zip_with(rates, parts, (r, p) -> r * p.tokens / total * p.posterior[k]), 0D, (a, x) -> a + x)"
    gaps = f"transform(array({wanted}), (target, k) -> if(unmixed[k] > 0, ({share} - target) / unmixed[k], 0D))"
    slope = "aggregate(zip_with(p.posterior, gap, (a, b) -> a * b), 0D, (a, x) -> a + x)"
    moved = f"zip_with(rates, parts, (r, p) -> greatest(0D, r - {slope}))"
    fitted = F.expr(
        f"aggregate(sequence(1, {STEPS}), transform(parts, p -> 1D), (rates, i) -> transform(array({gaps}), gap -> {moved})[0])"
    )
    rates = listed.withColumn("unmixed", F.expr(unmixed)).withColumn("rates", fitted)
    return rates.select(F.inline(F.arrays_zip("parts", "rates"))).select(
        F.col("parts.kind").alias("kind"), F.col("parts.posterior").alias("posterior"), F.col("rates").alias("rate")
    )


def document_kinds(docs: DataFrame, signs: list[list[str]], id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``kind`` and ``tokens`` of each document, read once and kept."""
    rows = docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
    kinds = with_kind(rows, "text", signs)
    return staged(kinds.select("doc_id", F.col("_kind").alias("kind"), text_tokens(F.col("text")).alias("tokens")))


def _copies(rate: Column, key: Column) -> Column:
    """Whole uses of a document: the rate, its fraction decided by a hash of the id."""
    chance = place_of(key, F.lit("mix"))
    return (F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")).cast("int")


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    fit_documents: int = 20_000,
) -> DataFrame:
    """How often to use each document so that the domains' expected tokens meet ``targets``.

    Returns one row per document: ``doc_id``, ``tokens``, ``domains`` (domain to
    probability), ``rate`` and ``copies`` (whole uses). NULL texts count as empty
    and have no tokens. Without labelled documents every domain is as likely for
    every document. Targets are shares; they need not add up to one.
    """
    labelled = labelled.select("doc_id", "domain").distinct()
    signs = domain_signs(docs, labelled, list(targets), id_col, text_col, fit_documents)
    kinds = document_kinds(docs, signs, id_col, text_col)
    rates = staged(fit_rates(kinds, labelled, targets))
    names = F.array(*[F.lit(d) for d in targets])
    return kinds.join(F.broadcast(rates), "kind").select(  # a row per kind
        "doc_id",
        "tokens",
        F.map_from_arrays(names, "posterior").alias("domains"),
        "rate",
        _copies(F.col("rate"), F.col("doc_id")).alias("copies"),
    )


def mixed_documents(
    docs: DataFrame,
    labelled: DataFrame,
    targets: Mapping[str, float],
    id_col: str = "doc_id",
    text_col: str = "text",
    fit_documents: int = 20_000,
) -> DataFrame:
    """The documents, each as many times as its rate says, with their columns unchanged.

    NULL texts count as empty; repeated rows are used as often as their id says each.
    """
    labelled = labelled.select("doc_id", "domain").distinct()
    signs = domain_signs(docs, labelled, list(targets), id_col, text_col, fit_documents)
    rates = staged(fit_rates(document_kinds(docs, signs, id_col, text_col), labelled, targets))
    copies = F.array_repeat(F.lit(0), _copies(F.col("rate"), F.col("doc_id")))
    # The row travels as one value, so its column names never meet those used here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    small = F.broadcast(rates.select(F.col("kind").alias("_kind"), "rate"))  # a row per kind
    return with_kind(rows, "text", signs).join(small, "_kind").select("row", F.explode(copies)).select("row.*")
