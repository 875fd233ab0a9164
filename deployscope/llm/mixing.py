"""Mixing sources to target weights by pivotal rounding of fractional copies.

A source that must give 1.3 times its words takes every document once and owes
0.3 of each again. Documents are paired: one hands words it owes to the other
until either owes its whole text or nothing, with odds that leave every
document's expected share as it was. The one still undecided meets the next.
Groups of about 64 documents do this side by side, then what is left of each
group forms the next groups, until one document is left for each source and
size class. The last few of a source are settled from the longest down, each
to suit what the shorter ones can still make up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deployscope.llm.shared import broadcast_if_small, n_words, numbered, stored
from deployscope.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2.0
GROUP = 64
SEED = 20


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """Words that each source should give: source, source_size, target.

    Sources weigh ``weights`` in turn, by code point with null last, and share
    ``share`` times all words. No target exceeds ``most`` times its source's
    size; the excess goes to the others by weight. The final level is the one
    at which the sources not yet full take up exactly what is left.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    capped = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
              .withColumn("cap", most * F.col("source_size")))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.asc_nulls_last("source"))
    every = Window.partitionBy()
    full_before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    levelled = capped.withColumn(
        "level", (share * F.sum("source_size").over(every) - full_before) / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(every)
    return levelled.select("source", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), "cap")).alias("target"))


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _chance(*of: Column) -> Column:
    """A number in [0, 1) that depends on its inputs only."""
    return F.pmod(F.xxhash64(*of, F.lit(SEED)), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _pivot(state: Column, new: Column) -> Column:
    """Move owed words between the open document and the next one until either is decided.

    An item has item (what to return), pick (its random order), size and owed.
    """
    def item(of: Column, owed: Column) -> Column:
        return F.struct(of["pick"].alias("pick"), of["item"].alias("item"), of["size"].alias("size"), F.greatest(owed, F.lit(0.0)).alias("owed"))

    def decided(of: Column, again: Column) -> Column:
        return F.array(F.struct(of["item"].alias("item"), again.alias("again")))

    old = state["open"]
    up = F.least(old["size"] - old["owed"], new["owed"])  # towards the open document
    down = F.least(old["owed"], new["size"] - new["owed"])  # towards the new one
    moves = F.struct(up.alias("up"), down.alias("down"), _chance(old["pick"], new["pick"]).alias("chance"))

    def move(m: Column) -> Column:
        gains = m["chance"] * (m["up"] + m["down"]) < m["down"]
        old_done = F.when(gains, m["up"] == old["size"] - old["owed"]).otherwise(m["down"] == old["owed"])
        shift = F.when(gains, m["up"]).otherwise(-m["down"])
        return F.struct(
            F.when(old_done, item(new, new["owed"] - shift)).otherwise(item(old, old["owed"] + shift)).alias("open"),
            F.concat(state["done"], F.when(old_done, decided(old, gains)).otherwise(decided(new, ~gains))).alias("done"))

    return _bind(moves, move)


def _settle(state: Column, new: Column) -> Column:
    """Decide one of the last documents so that the shorter ones can make up for what is left."""
    rest = state["rest"] - new["size"]

    def miss(left: Column) -> Column:
        return F.greatest(-left, left - rest, F.lit(0.0))

    errors = F.struct(miss(state["left"] - new["size"]).alias("taken"), miss(state["left"]).alias("skipped"))
    again = _bind(errors, lambda e: (e["taken"] < e["skipped"]) | (
        (e["taken"] == e["skipped"]) & (_chance(new["pick"]) * new["size"] < new["owed"])))
    return _bind(again, lambda a: F.struct(
        (state["left"] - F.when(a, new["size"]).otherwise(0.0)).alias("left"), rest.alias("rest"),
        F.concat(state["done"], F.array(F.struct(new["item"].alias("item"), a.alias("again")))).alias("done")))


def round_copies(owing: DataFrame) -> DataFrame:
    """Decide for each document whether its source takes it once more: item, again.

    ``owing`` has source, item, pick (a stable random number), size and owed, with 0 < owed < size.
    """
    doubles = owing.withColumns({"size": F.col("size").cast("double"), "class": F.floor(F.log2("size")).cast("int")})
    counts = doubles.groupBy("source", "class").count()
    most = counts.agg(F.max("count")).first()[0] or 1
    groups = 1
    while groups * GROUP < most:
        groups *= GROUP
    per_class = counts.select(F.col("source").alias("s"), F.col("class").alias("c"), F.ceil(F.col("count") / GROUP).alias("n"))
    level = doubles.join(broadcast_if_small(stored(per_class, "mix-classes")), F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c")))
    level = level.select("source", "class", F.pmod("pick", "n").alias("group"), F.struct("pick", "item", "size", "owed").alias("doc"))
    item_type = level.schema["doc"].dataType["item"].dataType.simpleString()
    nothing = F.array().cast(f"array<struct<item:{item_type},again:boolean>>")
    done = []
    while True:
        docs = F.array_sort(F.collect_list("doc"))
        met = stored(level.groupBy("source", "class", "group").agg(docs.alias("docs")).select(
            "source", "class", "group", F.aggregate(
                F.slice("docs", 2, F.greatest(F.size("docs") - 1, F.lit(0))),
                F.struct(F.col("docs")[0].alias("open"), nothing.alias("done")), _pivot).alias("state")), "mix-level")
        done.append(met.select(F.explode("state.done").alias("d")).select("d.*"))
        level = met.select("source", "class", F.floor(F.col("group") / GROUP).alias("group"), F.col("state.open").alias("doc"))
        if groups == 1:
            break
        groups //= GROUP
    longest_first = F.reverse(F.array_sort(F.collect_list(F.struct("doc.size", "doc.pick", "doc.item", "doc.owed"))))
    last = level.groupBy("source").agg(longest_first.alias("docs"), F.sum("doc.owed").alias("left"), F.sum("doc.size").alias("rest"))
    settled = F.aggregate("docs", F.struct("left", "rest", nothing.alias("done")), _settle)["done"]
    done.append(last.select(F.explode(settled).alias("d")).select("d.*"))
    decided = done[0]
    for part in done[1:]:
        decided = decided.union(part)
    return decided


def mix(sized: DataFrame) -> DataFrame:
    """Copies of each document: item, size, source_size, target, copies.

    ``sized`` is a stored table of source, item, pick and size. Documents
    without words are taken as often as their source's target holds it whole.
    """
    targets = broadcast_if_small(stored(source_targets(sized).withColumnRenamed("source", "of"), "mix-targets"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = sized.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumns(
        {"whole": F.floor(ratio), "owed": (ratio - F.floor(ratio)) * F.col("size")})
    facts = F.struct("item", "size", "source_size", "target", "whole")
    owing = (F.col("owed") > 0) & (F.col("owed") < F.col("size"))
    decided = round_copies(shares.where(owing).select("source", facts.alias("item"), "pick", "size", "owed"))
    plain = shares.where(~owing).select(facts.alias("item"), F.lit(False).alias("again"))
    return decided.union(plain).select("item.*", "again").select(
        "item", "size", "source_size", "target", (F.col("whole") + F.col("again").cast("long")).alias("copies"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns."""
    rows = numbered(docs, "mix-rows")
    sized = stored(rows.select("doc.source", F.col("row").alias("item"), F.xxhash64("doc.doc_id", "doc.text").alias("pick"),
                               n_words("doc.text").alias("size")), "mix-sizes")
    copies = mix(sized).where("copies > 0").select(F.col("item").alias("row"), F.sequence(F.lit(1), F.col("copies")).alias("copies"))
    return rows.join(copies.hint("shuffle_hash"), "row").select("doc", F.explode("copies")).select("doc.*")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes of every row of ``documents``: its words times its copies."""
    docs = read_table(spark, base_dir, "documents")
    sized = stored(docs.select("source", F.col("doc_id").alias("item"), F.xxhash64("doc_id", "text").alias("pick"),
                               n_words("text").alias("size")), "mix-sizes")
    return mix(sized).select(F.col("item").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
