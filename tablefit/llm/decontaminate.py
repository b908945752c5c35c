"""Benchmark passages in documents, found by winnowed fingerprints and confirmed word by word.

Of every run of words as long as a benchmark window, the smallest hash among
its k-grams is the fingerprint. Equal runs have equal fingerprints, so every
shared run of that length is found. Documents that share a fingerprint with
the benchmark are searched again, now comparing whole windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablefit.llm.common import small_side
from tablefit.session import cut_lineage

_SEPARATORS = "".join(map(chr, (*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))))
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def content_words(text: str) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case; none for null."""
    plain = F.translate(text, _CAPITALS + _SEPARATORS, _CAPITALS.lower() + " " * len(_SEPARATORS))
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def fingerprints(words: str, length: int) -> Column:
    """For each run of ``length`` words, in order, the smallest hash among its k-grams; none for shorter texts.

    k-gram hashes and minima over a run are built by doubling: each step
    combines an entry with the one as far ahead as entries already reach.
    """
    k = 1 << max(0, (length // 2).bit_length() - 1)
    marks, reach = f"transform({words}, word -> xxhash64(word))", 1

    def combined(marks: str, function: str, step: int) -> str:  # the outer transform names the array, so it is made once
        return f"transform(array({marks}), m -> transform(m, (x, i) -> {function}(x, get(m, i + {step}))))[0]"

    while reach < k:
        marks, reach = combined(marks, "xxhash64", reach), 2 * reach
    reach, grams = 1, length - k + 1
    while reach < grams:
        step = min(reach, grams - reach)
        marks, reach = combined(marks, "least", step), reach + step
    return F.slice(F.expr(marks), 1, F.greatest(F.lit(0), F.size(words) - (length - 1)))


def _window_text(words: str, start: Column, length: int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _covered(runs: str) -> Column:
    """Number of words inside any of the runs (first, last + 1)."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("end"))

    def add(state: Column, run: Column) -> Column:
        more = F.greatest(F.lit(0), run["to"] - F.greatest(run["at"], state["end"]))
        return F.struct((state["n"] + more).alias("n"), F.greatest(state["end"], run["to"]).alias("end"))

    return F.aggregate(F.array_sort(runs), start, add, lambda state: state["n"])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Which benchmark items (item_id, text) occur in each document (doc_id, text), and how many words they cover.

    An item occurs if ``window`` consecutive words of it do; an item of fewer
    words must occur whole, and one without words never does. Returns a row
    per row of ``documents``: doc_id, n_words, n_hit (words inside any
    occurrence), items (the item ids as sorted distinct strings) and
    contaminated. More columns are ignored. Null texts have no words. Rows
    of one doc_id share the hits of all of them; without a doc_id a row has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), content_words("text").alias("words"))
    items = cut_lineage(items.where("size(words) > 0 AND item IS NOT NULL"))
    lengths = [r[0] for r in items.select(F.least(F.size("words"), F.lit(window)).alias("n")).distinct().collect()]
    documents = documents.select("doc_id", "text")
    marks = [F.array_distinct(fingerprints("words", n)).alias(f"marks_{n}") for n in lengths]
    marked = documents.select("doc_id", content_words("text").alias("words"))
    marked = cut_lineage(marked.select("doc_id", F.size("words").cast("bigint").alias("n_words"), *marks))

    found = None
    for length in lengths:
        own = items.where(F.least(F.size("words"), F.lit(window)) == length)
        own = own.select("item", "words", F.posexplode(fingerprints("words", length)).alias("at", "mark"))
        own = own.select("mark", "item", _window_text("words", F.col("at") + 1, length).alias("passage")).distinct()
        own = cut_lineage(own.groupBy("mark", "passage").agg(F.collect_set("item").alias("items")))
        known = small_side(own.select("mark").distinct())
        near = marked.select("doc_id", F.explode(f"marks_{length}").alias("mark")).join(known, "mark", "left_semi")
        near = small_side(cut_lineage(near.select("doc_id").distinct()))
        runs = documents.join(near, "doc_id", "left_semi").select("doc_id", content_words("text").alias("words"))
        runs = runs.select("doc_id", "words", F.posexplode(fingerprints("words", length)).alias("at", "mark")).join(known, "mark", "left_semi")
        runs = runs.select("doc_id", "at", "mark", _window_text("words", F.col("at") + 1, length).alias("passage")).join(own, ["mark", "passage"])
        runs = runs.select("doc_id", F.col("at").cast("bigint"), (F.col("at") + length).cast("bigint").alias("to"), "items")
        found = runs if found is None else found.unionByName(runs)

    if found is None:
        hits = documents.sparkSession.createDataFrame([], "hit_id bigint, n_hit bigint, items array<string>")
    else:
        hits = found.groupBy(F.col("doc_id").alias("hit_id")).agg(
            F.collect_set(F.struct("at", "to")).alias("runs"), F.collect_set("items").alias("items")
        )
        hits = hits.select("hit_id", _covered("runs").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return marked.join(hits, marked["doc_id"] == hits["hit_id"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
