"""The trie of conversations that start alike, where a conversation may borrow its first turns from another one.

A sequence of turns has a polynomial hash, and the hash of two sequences in a
row follows from the hashes of both. So the hash of every prefix of a rebuilt
conversation is put together from the borrowed head's and the own turns' running
hashes; no rebuilt text is ever made. Prefixes with one hash form a node.
Each carries a reference to its last turn's content and its parent's hash. If
these agree within every node, all its members are equal turn by turn;
otherwise the trie is built again with another base.

Totals over subtrees need no walk through the tree: every node is credited to
its smallest member at its depth, sums run along that conversation from its
end, and a node adds up what its members hold from its depth on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablefit.llm.common import running_sums
from tablefit.operators.ordering import rank_within
from tablefit.session import cut_lineage

# Two primes whose residues make one 62-bit hash, and the bases tried.
MODULI = (2**31 - 1, 2**31 - 19)
BASES = (1_000_003, 48_271, 69_621)
# Conversations of a node are listed in runs of ids that span so many numbers.
ID_SPAN = 4096

_ENDS = "depth bigint, hash bigint, ends_sha256 string"


def _power(base: int, exponent: Column, modulus: int) -> Column:
    """``base`` to a non-negative power, modulo ``modulus``."""
    squares = F.array(*(F.struct(F.lit(1 << i).alias("bit"), F.lit(pow(base, 1 << i, modulus)).alias("square")) for i in range(40)))
    used = F.filter(squares, lambda s: exponent.bitwiseAND(s["bit"]) != 0)
    return F.aggregate(used, F.lit(1).cast("bigint"), lambda product, s: product * s["square"] % modulus)


def _numbered_turns(conversations: DataFrame) -> DataFrame:
    """A short row per turn: conv_id, position from 1, the references x and y to its content, and chars."""
    turns = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    content = (F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit(7), "text", "role").alias("y"), F.length("text").cast("bigint").alias("chars"))
    tied = turns.groupBy(F.col("conv_id").alias("tied_in"), F.col("turn").alias("tied_at")).count().where("count > 1")
    ordered = turns.join(tied, F.expr("conv_id = tied_in AND turn <=> tied_at"), "left").select(
        "conv_id", "turn", *content, F.when(F.col("count") > 1, F.struct("role", "text")).alias("among_tied")
    )
    return rank_within(ordered, ["conv_id"], [F.asc_nulls_first("turn"), "among_tied", "x", "y"], "position").drop("turn", "among_tied")


def _rebuilt_prefixes(turns: DataFrame, base: Column, head: Column, multiplier: int) -> DataFrame:
    """Every non-empty prefix of every rebuilt conversation: conv_id, depth, hash, parent, x, y, chars, is_last."""
    raised = [_power(multiplier, F.col("position") - 1, m) for m in MODULI]
    terms = [(F.pmod(F.col(c), F.lit(m)) * r % m).alias(f"t{i}") for i, (c, m, r) in enumerate(zip("xy", MODULI, raised))]
    terms = turns.select("*", *terms).withColumns({"s0": F.col("t0"), "s1": F.col("t1")})
    sums = cut_lineage(running_sums(terms, "conv_id", "position", ["s0", "s1"]))

    sizes = sums.groupBy("conv_id").agg(F.max("position").alias("own"))
    lengths = sizes.select("conv_id", "own", base.alias("base"), head.cast("bigint").alias("head"))
    lengths = lengths.join(sizes.selectExpr("conv_id AS base", "own AS lent"), "base", "left").withColumn("lent", F.least(F.coalesce("lent", F.lit(0)), "head"))

    def ends_at(key: str, position: str, name: str) -> DataFrame:
        return sums.select(F.col("conv_id").alias(key), F.col("position").alias(position), F.struct("s0", "s1").alias(name))

    # Hashes of the borrowed head, and of the own turns that it stands in for.
    plans = lengths.withColumn("passed", F.least("own", "head"))
    plans = plans.join(ends_at("base", "lent", "at_head"), ["base", "lent"], "left").join(ends_at("conv_id", "passed", "at_own"), ["conv_id", "passed"], "left")
    plans = cut_lineage(plans)

    borrowed = plans.where("lent > 0").select("conv_id", "base", "lent", (F.col("own") <= F.col("head")).alias("all"))
    borrowed = borrowed.join(sums.withColumnRenamed("conv_id", "base"), "base").where("position <= lent")
    borrowed = borrowed.select(
        "conv_id", F.col("position").alias("depth"), "s0", "s1", "t0", "t1", "x", "y", "chars", (F.col("all") & (F.col("position") == F.col("lent"))).alias("is_last")
    )
    own = sums.join(plans.where("own > head"), "conv_id").where("position > head")
    moved = []
    for i, m in enumerate(MODULI):
        back = _power(pow(multiplier, -1, m), F.col("head") - F.col("lent"), m)
        zero = F.lit(0).cast("bigint")
        suffix = F.pmod(F.col(f"s{i}") - F.coalesce(F.col(f"at_own.s{i}"), zero), F.lit(m)) * back % m
        moved += [(suffix + F.coalesce(F.col(f"at_head.s{i}"), zero)).alias(f"s{i}"), (F.col(f"t{i}") * back % m).alias(f"t{i}")]
    own = own.select("conv_id", (F.col("position") - F.col("head") + F.col("lent")).alias("depth"), *moved, "x", "y", "chars", (F.col("position") == F.col("own")).alias("is_last"))

    def packed(a: Column, b: Column) -> Column:
        return F.pmod(a, F.lit(MODULI[0])) * 2**31 + F.pmod(b, F.lit(MODULI[1]))

    found = borrowed.unionByName(own).select(
        "conv_id", "depth", packed(F.col("s0"), F.col("s1")).alias("hash"), packed(F.col("s0") - F.col("t0"), F.col("s1") - F.col("t1")).alias("parent"), "x", "y", "chars", "is_last"
    )
    empty = plans.selectExpr("conv_id", "0L AS depth", "0L AS hash", "CAST(NULL AS BIGINT) AS parent", "0L AS x", "0L AS y", "0L AS chars", "lent = 0 AND own <= head AS is_last")
    return cut_lineage(found.unionByName(empty))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the listed ids of each node, whose parts arrive one after another."""
    node, digest, done = None, None, []

    def rows() -> pa.RecordBatch:
        columns = list(zip(*done)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], ["depth", "hash", "ends_sha256"])

    for batch in batches:
        for depth, key, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (depth, key) != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (depth, key), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield rows()
        done.clear()
    if node is not None:
        done.append((*node, digest.hexdigest()))
        yield rows()


def _ends(prefixes: DataFrame) -> DataFrame:
    """The digest of the ids of all conversations that end at a node, for nodes that have any.

    Ids are joined in runs first. A digest reads its text in order, so one task
    goes through the runs of a node, one at a time.
    """
    runs = prefixes.where("is_last").groupBy("depth", "hash", F.floor(F.col("conv_id") / ID_SPAN).alias("run"))
    runs = runs.agg(F.array_join(F.sort_array(F.collect_set("conv_id")).cast("array<string>"), ",").alias("ids"))
    runs = runs.repartition("depth", "hash").sortWithinPartitions("depth", "hash", "run")
    return runs.select("depth", "hash", "ids").mapInArrow(_digests, _ENDS)


def prefix_trie(conversations: DataFrame, base: Column, head: Column) -> DataFrame:
    """The trie of all ``conversations`` (conv_id, turn, role, text; more columns are ignored) after rebuilding them.

    A conversation becomes the first ``head`` turns of conversation ``base``
    (all if it has fewer, none if it doesn't exist), then its own turns after
    its first ``head``. Both are columns over conv_id. Turns go by turn, null
    first, then by role and text; null roles and texts are empty, and rows
    without conv_id are left out.

    Returns a row per distinct beginning, the empty one included: conv_id (its
    smallest member), depth, parent_conv_id (the parent's conv_id), n_convs
    (members), n_children, n_leaves (childless nodes in its subtree),
    saved_tokens (over its subtree, the characters of each node's last text
    times its members but one) and ends_sha256 (of the ids of the conversations
    that end there, ascending and joined by commas). No conversations give no row.
    """
    turns = cut_lineage(_numbered_turns(conversations))
    for multiplier in BASES:
        prefixes = _rebuilt_prefixes(turns, base, head, multiplier)
        shared = [f(c).alias(f"{name}_{c}") for c in ("x", "y", "parent") for name, f in (("low", F.min), ("high", F.max))]
        nodes = cut_lineage(prefixes.groupBy("depth", "hash").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"), *shared))
        if not nodes.where("low_x <> high_x OR low_y <> high_y OR low_parent <> high_parent").head(1):
            break
    else:
        raise RuntimeError("different conversations keep sharing a hash")

    nodes = nodes.withColumnRenamed("low_parent", "parent")
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("hash")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, ["depth", "hash"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = cut_lineage(nodes.select("depth", "hash", "parent", "conv_id", "n_convs", "n_children", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")))

    credited = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), F.col("saved").alias("saved_tokens"))
    credited = prefixes.select("conv_id", "depth", "hash").join(credited, ["conv_id", "depth"], "left").fillna(0, ["n_leaves", "saved_tokens"])
    credited = running_sums(credited.withColumn("from_end", -F.col("depth")), "conv_id", "from_end", ["n_leaves", "saved_tokens"])
    totals = credited.groupBy("depth", "hash").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("hash").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, ["depth", "hash"]).join(_ends(prefixes), ["depth", "hash"], "left").join(parents, ["depth", "parent"], "left")
    none = F.lit(hashlib.sha256(b"").hexdigest())
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")
    )
