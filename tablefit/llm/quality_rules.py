"""Quality rules whose cutoffs are certified on labelled documents.

For every stratum and statistic, cutoffs are tried from lenient to strict. A
cutoff holds if an exact binomial test on the documents labelled good shows
that it rejects no more than a stated share of them; the first failure ends
the series. Within a series no correction is needed; the test level is divided
by the number of series. A stratum with too few labels gets no rule, so bands
of text length are joined with a neighbour until each has enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.session import cut_lineage

_WHITE = r"[\x20\x09-\x0D]+"
_REPEAT_WINDOW = 5

# Statistics with the cutoffs tried, from lenient to strict; a larger value is worse.
CUTOFFS = {
    "symbols_per_word": [3.0, 2.0, 1.0, 0.5, 0.25],
    "duplicate_line_share": [0.9, 0.7, 0.5, 0.3],
    "repeated_word_share": [0.18, 0.15, 0.1],
    "chars_per_word": [20.0, 15.0, 12.0, 10.0],
}
BANDS = ("short", "medium", "long")
# Largest share of good documents that one rule may reject, and the chance that any certificate is wrong.
RISK, DOUBT = 0.005, 0.05


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: str) -> Column:
    """Words inside windows of five words that occur at least twice."""

    def joined(step: int):
        return lambda g: F.transform(g, lambda x, i: F.xxhash64(x, F.get(g, i + step)))

    grams = _let(_let(F.transform(words, lambda w: F.xxhash64(w)), joined(1)), joined(2))
    grams = _let(grams, lambda g: F.transform(g, lambda x, i: F.xxhash64(x, F.get(words, i + 4))))
    grams = F.slice(grams, 1, F.greatest(F.lit(0), F.size(words) - (_REPEAT_WINDOW - 1)))

    def places(g: Column) -> Column:
        ordered = F.sort_array(F.transform(g, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        twice = _let(ordered, lambda s: F.filter(s, lambda e, j: _same(e, F.get(s, j - 1)) | _same(e, F.get(s, j + 1))))
        return F.sort_array(F.transform(twice, lambda e: e["i"]))

    def covered(p: Column) -> Column:
        reach = F.transform(p, lambda at, i: F.least(F.lit(_REPEAT_WINDOW), F.coalesce(F.get(p, i + 1) - at, F.lit(_REPEAT_WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

    return _let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(_let(places(g), covered)))


def _same(a: Column, b: Column) -> Column:
    return F.coalesce(a["x"] == b["x"], F.lit(False))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines; zeros for null."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    parts = documents.select(
        "doc_id",
        F.array_remove(F.split(text, _WHITE), "").alias("words"),
        (F.size(F.split(text, r"[#*$%&|<>]")) - 1).alias("n_symbols"),
        _let(F.coalesce(lines, F.array().cast("array<string>")), lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("own"))).alias("lines"),
    )
    return parts.select(
        "doc_id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.col("n_symbols").cast("bigint"),
        (F.col("lines.n") - F.col("lines.own")).cast("bigint").alias("n_dup_lines"),
        _repeated_words("words").cast("bigint").alias("n_repeat_words"),
        F.col("lines.n").cast("bigint").alias("n_lines"),
    )


def _binomial_tail(good: Column, rejected: Column, share: float) -> Column:
    """log P(X <= rejected) for X ~ Binomial(good, share); 0 where more than the share was rejected."""
    start = good * math.log1p(-share)
    odds = math.log(share) - math.log1p(-share)

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((good - i + 1) / i) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("bigint"), rejected)).otherwise(F.array().cast("array<bigint>"))
    tail = F.aggregate(steps, F.struct(start.alias("term"), start.alias("total")), add, lambda s: s["total"])
    return F.when(rejected >= good * share, 0.0).otherwise(tail)


def certified_cutoffs(good: DataFrame, risk: float = RISK, doubt: float = DOUBT) -> DataFrame:
    """The strictest certified cutoff per stratum and statistic: (stratum, name, cutoff).

    ``good`` has a row per document labelled good: stratum and the statistics of CUTOFFS.
    """
    tried = F.array(*(F.struct(F.lit(n).alias("name"), F.lit(c).alias("cutoff"), (F.col(n) > c).cast("bigint").alias("out")) for n, cs in CUTOFFS.items() for c in cs))
    counts = good.select("stratum", F.explode(tried).alias("t")).groupBy("stratum", "t.name", "t.cutoff")
    counts = counts.agg(F.count("*").alias("good"), F.sum("t.out").alias("rejected"))
    series = F.greatest(F.lit(1), F.size(F.collect_set("stratum").over(Window.partitionBy(F.lit(0))))) * len(CUTOFFS)
    holds = counts.select("*", (_binomial_tail(F.col("good"), F.col("rejected"), risk) <= F.log(F.lit(doubt) / series)).alias("holds"))
    so_far = Window.partitionBy("stratum", "name").orderBy(F.desc("cutoff"))
    return holds.select("*", F.min("holds").over(so_far).alias("all_hold")).where("all_hold").groupBy("stratum", "name").agg(F.min("cutoff").alias("cutoff"))


def joined_bands(good: dict[str, int], risk: float = RISK, doubt: float = DOUBT) -> dict[str, str]:
    """The stratum of every band of text length, given how many documents labelled good each has.

    While a band has too few for any cutoff to hold, the smallest is joined with its smaller neighbour.
    """
    groups = [([band], good.get(band, 0)) for band in BANDS]
    while len(groups) > 1:
        least = math.log(doubt / (len(groups) * len(CUTOFFS))) / math.log1p(-risk)
        at = min(range(len(groups)), key=lambda k: groups[k][1])
        if groups[at][1] >= least:
            break
        other = min((k for k in (at - 1, at + 1) if 0 <= k < len(groups)), key=lambda k: groups[k][1])
        low, high = sorted((at, other))
        groups[low : high + 1] = [(groups[low][0] + groups[high][0], groups[low][1] + groups[high][1])]
    return {band: "+".join(bands) for bands, _ in groups for band in bands}


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge ``documents`` (doc_id, text) by base rules and by cutoffs certified on ``labels`` (doc_id, quality 1: good).

    Returns a row per row of ``documents``: doc_id, the statistics,
    base_failed (fewer than 10 words, or more than a fifth of them repeated),
    and kept. Strata are bands of text length, joined where labels are few. Without labels only the base
    rules apply. Null texts have no words and fail. More columns are ignored.
    """
    words = F.greatest("n_words", F.lit(1))
    found = text_statistics(documents).select(
        "*",
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_line_share"),
        (F.col("n_repeat_words") / words).alias("repeated_word_share"),
        (F.col("word_chars") / words).alias("chars_per_word"),
        F.expr("CASE WHEN n_words < 100 THEN 'short' WHEN n_words < 1000 THEN 'medium' ELSE 'long' END").alias("stratum"),
        F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words").alias("base_failed"),
    )
    found = cut_lineage(found)
    good = labels.where("quality = 1").select("doc_id").distinct()
    good = cut_lineage(found.where("NOT base_failed").join(good, "doc_id", "left_semi").select("stratum", *CUTOFFS))
    strata = joined_bands({r["stratum"]: r["count"] for r in good.groupBy("stratum").count().collect()})
    stratum = F.create_map(*(F.lit(x) for pair in strata.items() for x in pair))[F.col("stratum")]
    good, found = good.withColumn("stratum", stratum), found.withColumn("stratum", stratum)
    cutoffs = certified_cutoffs(good)
    cutoffs = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("name", "cutoff"))).alias("cutoffs"))
    judged = found.join(F.broadcast(cutoffs), "stratum", "left")  # a row per stratum
    over = [F.coalesce(F.col(name) > F.col("cutoffs")[name], F.lit(False)) for name in CUTOFFS]
    rejected = over[0] | over[1] | over[2] | over[3]
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept")
    )
