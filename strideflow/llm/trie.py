"""Prefix trie over conversations that branch off from one another.

A chat log often stores a branched conversation as the turns after the fork. Its
whole text would be the first turns of another conversation and its own turns
from there on. Here those texts are never put together: every turn is hashed
once, the running products of the hashes are kept for each stored conversation,
and the product of a rebuilt prefix follows from two of them. Hashes are
polynomials modulo several primes, so that a run of turns is a pair (count, sum)
and runs are joined by ``(n, s) * (m, t) = (n + m, s + base**n * t)``.

Equal products make a trie node. Each node refers to a stored turn that spells
it; that all members of a node refer to equal turns is checked by the SHA-256
digests of these turns. As parents are nodes too, this makes whole prefixes
equal. Should a check fail, the hashes are taken anew with another seed.
"""

from __future__ import annotations

import hashlib
import random
from collections.abc import Iterator
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strideflow.llm.tables import written
from strideflow.operators.sequence import running_sum

PRIMES = (2147483647, 2147483629, 2147483587)  # the largest below 2**31: products fit a long
SUMS = [f"s{k}" for k in range(len(PRIMES))]
NODE = ["depth", *SUMS]
DIGIT_BITS, DIGITS = 5, 7  # exponents are read in digits of five bits, up to 2**35 turns
BUCKET_TURNS = 4096  # turns of one conversation in a task, about
LIST_BITS = 12  # ids whose higher bits agree are listed together


class Products:
    """Arithmetic on turn hashes with bases drawn from a seed."""

    def __init__(self, seed: int):
        drawn = random.Random(seed)
        self.seed = seed
        self.bases = [drawn.randrange(1 << 20, p - 1) for p in PRIMES]

    def _power(self, k: int, exponent: Column, inverse: bool = False) -> Column:
        p = PRIMES[k]
        base = pow(self.bases[k], -1, p) if inverse else self.bases[k]
        factors = []
        for digit in range(DIGITS):
            table = ", ".join(f"{pow(base, d << digit * DIGIT_BITS, p)}L" for d in range(1 << DIGIT_BITS))
            place = F.shiftright(exponent.cast("long"), digit * DIGIT_BITS).bitwiseAND((1 << DIGIT_BITS) - 1)
            factors.append(F.get(F.expr(f"array({table})"), place.cast("int")))
        return reduce(lambda a, b: F.pmod(a * b, F.lit(p)), factors)

    def moved(self, k: int, value: Column, by: Column, back: bool = False) -> Column:
        """``value`` after ``by`` further turns in front, or with ``back`` after taking them away."""
        return F.pmod(value * self._power(k, by, back), F.lit(PRIMES[k]))

    def turn(self, k: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(self.seed), F.lit(k), "digest_a", "digest_b"), F.lit(PRIMES[k]))


def _plus(k: int, *values: Column) -> Column:
    return F.pmod(reduce(lambda a, b: a + b, values), F.lit(PRIMES[k]))


def _turns(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    part = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.substring(text, 1, 64).alias("opening"),
        part(1).alias("digest_a"), part(16).alias("digest_b"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.coalesce(F.floor(F.col("turn") / BUCKET_TURNS), F.lit(-(1 << 62))).alias("bucket"))


def running_products(turns: DataFrame, products: Products) -> DataFrame:
    """Every stored turn with its place in the conversation, from 1, and the
    product of the turns up to it: conv_id, place, s0.., digest_a, digest_b, n_bytes.

    A long conversation is taken in buckets of turns, whose products are then joined.
    """
    order = Window.partitionBy("conv_id", "bucket").orderBy("turn", "role", "opening", "digest_a", "digest_b")
    sofar = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = _turns(turns).withColumn("place", F.row_number().over(order).cast("long"))
    for k, s in enumerate(SUMS):
        local = local.withColumn(s, products.moved(k, products.turn(k), F.col("place")))
    local = local.select("conv_id", "bucket", "place", "digest_a", "digest_b", "n_bytes",
                         *(_plus(k, F.sum(s).over(sofar)).alias(s) for k, s in enumerate(SUMS)))
    whole = local.groupBy("conv_id", "bucket").agg(
        F.max("place").alias("n"), *(F.max_by(s, "place").alias(s) for s in SUMS))
    earlier = Window.partitionBy("conv_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = whole.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    whole = whole.select("conv_id", "bucket", "before", *(
        _plus(k, F.coalesce(F.sum(products.moved(k, F.col(s), F.col("before"))).over(earlier), F.lit(0))).alias(f"before_{s}")
        for k, s in enumerate(SUMS))).where("before > 0")
    joined = local.join(whole, ["conv_id", "bucket"], "left")
    before = F.coalesce("before", F.lit(0))
    return joined.select(
        "conv_id", (before + F.col("place")).alias("place"),
        *(_plus(k, F.coalesce(f"before_{s}", F.lit(0)), products.moved(k, F.col(s), before)).alias(s) for k, s in enumerate(SUMS)),
        "digest_a", "digest_b", "n_bytes")


def _splices(stored: DataFrame, branches: DataFrame) -> DataFrame:
    """How each stored conversation is rebuilt: conv_id, base_id, head (turns asked
    for), taken (turns that the base has of them), length (turns in the end), and
    the products of both parts up to the fork."""
    lengths = stored.groupBy("conv_id").agg(F.max("place").alias("own"))
    asked = branches.where("conv_id is not null").groupBy("conv_id").agg(F.min(F.struct("base_id", "head")).alias("b"))
    bases = lengths.select(F.col("conv_id").alias("base_id"), F.col("own").alias("base_length"))
    plan = (lengths.join(asked, "conv_id", "left")
            .select("conv_id", "own", F.coalesce("b.base_id", "conv_id").cast("long").alias("base_id"),
                    F.greatest(F.coalesce("b.head", F.lit(0)), F.lit(0)).cast("long").alias("head"))
            .join(bases, "base_id", "left")
            .withColumn("taken", F.least("head", F.coalesce("base_length", F.lit(0))))
            .withColumn("length", F.col("taken") + F.greatest(F.col("own") - F.col("head"), F.lit(0)))
            .withColumn("left_out", F.least("head", "own")))
    for prefix, conv, place in (("base", "base_id", "taken"), ("own", "conv_id", "left_out")):
        fork = stored.select(F.col("conv_id").alias(conv), F.col("place").alias(place),
                             *(F.col(s).alias(f"{prefix}_{s}") for s in SUMS))
        plan = plan.join(fork, [conv, place], "left")
    sums = [f"{prefix}_{s}" for prefix in ("base", "own") for s in SUMS]
    return plan.select("conv_id", "base_id", "head", "taken", "length", *(F.coalesce(s, F.lit(0)).alias(s) for s in sums))


def _rebuilt_prefixes(stored: DataFrame, splices: DataFrame, products: Products) -> DataFrame:
    """One row per rebuilt conversation and depth, the empty prefix included."""
    turn = ["digest_a", "digest_b", "n_bytes"]
    ends = (F.col("depth") == F.col("length")).alias("ends")
    zero = F.lit(0).cast("long")
    roots = splices.select("conv_id", zero.alias("depth"), *(zero.alias(s) for s in SUMS), *(zero.alias(c) for c in turn), "length")
    heads = stored.withColumnRenamed("conv_id", "base_id").join(
        splices.where("taken > 0").select("conv_id", "base_id", "taken", "length"), "base_id").where("place <= taken").select(
        "conv_id", F.col("place").alias("depth"), *SUMS, *turn, "length")
    skipped = F.col("head") - F.col("taken")
    tails = stored.join(splices, "conv_id").where("place > head").select(
        "conv_id", (F.col("place") - skipped).alias("depth"),
        *(_plus(k, F.col(f"base_{s}"), products.moved(k, F.pmod(F.col(s) - F.col(f"own_{s}"), F.lit(PRIMES[k])), skipped, back=True)).alias(s)
          for k, s in enumerate(SUMS)), *turn, "length")
    return roots.unionByName(heads).unionByName(tails).select("conv_id", *NODE, *turn, ends)


def _nodes(turns: DataFrame, branches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, Products]:
    for seed in count():
        products = Products(seed)
        stored = written(running_products(turns, products), "turn-products")
        splices = written(_splices(stored, branches), "conversation-splices")
        prefixes = written(_rebuilt_prefixes(stored, splices, products), "conversation-prefixes")
        nodes = written(prefixes.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.sum(F.col("ends").cast("long")).alias("n_ends"),
            F.max("n_bytes").alias("n_bytes"), F.max("digest_a").alias("digest_a"), F.max("digest_b").alias("digest_b"),
            ((F.min("digest_a") == F.max("digest_a")) & (F.min("digest_b") == F.max("digest_b"))).alias("same")), "trie-nodes")
        if nodes.where("not same").isEmpty():
            return splices, prefixes, nodes, products


def id_list_digests(rows: DataFrame, keys: list[str]) -> DataFrame:
    """SHA-256 of the comma-joined distinct conv_ids of each value of ``keys``, ascending.

    Ids are listed in blocks of at most 4,096. One pass over the sorted blocks
    then hashes them, so that a list of any length takes no more memory.
    """
    block = F.shiftright("conv_id", LIST_BITS).alias("block")
    listed = F.array_join(F.transform(F.sort_array(F.collect_set("conv_id")), lambda i: i.cast("string")), ",")
    blocks = rows.groupBy(*keys, block).agg(listed.alias("ids")).repartition(*keys).sortWithinPartitions(*keys, "block")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_key, state = None, None
        for batch in batches:
            done = []
            columns = [batch.column(c).to_pylist() for c in (*keys, "ids")]
            for *key, ids in zip(*columns):
                if key == open_key:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((*open_key, state.hexdigest()))
                open_key, state = key, hashlib.sha256(ids.encode())
            yield _batch(done)
        yield _batch([(*open_key, state.hexdigest())] if state else [])

    def _batch(done: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * len(keys) + [pa.string()]
        columns = zip(*done) if done else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [*keys, "ends_sha256"])

    return blocks.mapInArrow(digest, ", ".join([*(f"{k} long" for k in keys), "ends_sha256 string"]))


def prefix_trie(turns: DataFrame, branches: DataFrame) -> DataFrame:
    """The trie of all distinct prefixes of the rebuilt conversations.

    ``turns``: conv_id (whole number), turn, role, text; other columns are
    ignored. Turns are ordered by ``turn``, nulls first, then by role and text; a
    null role or text is empty, repeated rows are turns of their own, and rows
    without conv_id are left out. ``branches``: conv_id, base_id, head. A
    conversation starts with the first ``head`` stored turns of the base (all, if
    it has fewer; none, if it is unknown), followed by its own turns after its
    first ``head``. Conversations without a branch stay as they are; of several
    branches the smallest counts. Without turns there is no node, not even a root.

    One row per node: conv_id (smallest member) and depth, which together name the
    node; parent_conv_id (null for the root); n_convs (members); n_children;
    n_leaves (childless nodes in the subtree, itself included); saved_tokens (bytes
    of text that the subtree stores once instead of once for each member);
    ends_sha256 (digest of the ids that end here); turn_conv_id and turn_place (the
    stored turn, counted from 1, that spells the node; null for the root).
    """
    splices, prefixes, nodes, products = _nodes(turns, branches)
    # A conversation is the smallest member of an unbroken run of nodes on its path, down to its end.
    own = nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("n_bytes"))
    runs = written(own.groupBy("conv_id").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.sum("saved").alias("run_saved"),
        F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).alias("run_leaves")), "trie-runs")

    # Above the run, all of it lies in the subtree of every node on the path.
    below = prefixes.select("conv_id", *NODE).join(runs, "conv_id").where("depth < top").groupBy(*NODE).agg(
        F.sum("run_saved").alias("more_saved"), F.sum("run_leaves").alias("more_leaves"))

    tops = own.join(runs.select("conv_id", F.col("top").alias("depth")), ["conv_id", "depth"]).where("depth > 0").select(
        F.col("conv_id").alias("child"), (F.col("depth") - 1).alias("depth"),
        *(_plus(k, F.col(s) - products.moved(k, products.turn(k), F.col("depth"))).alias(s) for k, s in enumerate(SUMS)))
    attached = tops.join(nodes.select(*NODE, "conv_id"), NODE)
    parents = attached.select(F.col("child").alias("conv_id"), F.col("conv_id").alias("above"))
    branched = attached.groupBy("conv_id", "depth").agg(F.count("*").alias("more_children"))

    ends = id_list_digests(prefixes.where("ends").select("conv_id", *NODE), NODE)
    placed = running_sum(own, ["conv_id"], F.floor(F.col("depth") / BUCKET_TURNS), ["depth"], F.col("saved"), "upto")
    joined = (placed.join(below, NODE, "left").join(ends, NODE, "left").join(branched, ["conv_id", "depth"], "left")
              .join(runs.join(parents, "conv_id", "left").join(splices.select("conv_id", "base_id", "head", "taken"), "conv_id"), "conv_id"))
    from_base, none = F.col("depth") <= F.col("taken"), F.lit(0)
    spelled = lambda c: F.when(F.col("depth") > 0, c)
    return joined.select(
        "conv_id", "depth",
        F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("above")).alias("parent_conv_id"),
        "n_convs",
        (F.coalesce("more_children", none) + (F.col("depth") < F.col("bottom")).cast("long")).alias("n_children"),
        (F.coalesce("more_leaves", none) + F.col("run_leaves")).alias("n_leaves"),
        (F.coalesce("more_saved", none) + F.col("run_saved") - F.col("upto") + F.col("saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        spelled(F.when(from_base, F.col("base_id")).otherwise(F.col("conv_id"))).alias("turn_conv_id"),
        spelled(F.when(from_base, F.col("depth")).otherwise(F.col("depth") + F.col("head") - F.col("taken"))).alias("turn_place"))
