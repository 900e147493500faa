"""Mixing sources to target weights.

Every source is cut into permuted blocks of documents.  Its target share of the
mix says how many of its blocks are drawn, whole passes first; a splitting tree
then deals those exact block quotas to output shards: at each node the quotas
are split between two children by multivariate hypergeometric draws, as if all
blocks had been shuffled together.  Each shard takes its disjoint run of every
source's permuted blocks and orders its documents by a hash.

The tables of sources and tree nodes hold a number per source; documents move
once, as narrow rows keyed by source and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from albaran.llm.text import SPACES, WORD, documents, filled, word_count
from albaran.session import checkpointed

#: Weights of the sources in code point order, repeating; null source last.
WEIGHTS = (3, 1, 2)
#: Slices of a shard's hash order; a slice is the most that one task must write.
SLICE_BITS = 12
#: Blocks of each source for every output shard, so that each shard holds the mix.
SHARD_BLOCKS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` to (source, source_size): the mix holds ``share`` times all
    words, dealt by weight; no source above ``most`` times its own words.

    What capped sources leave is dealt again by weight: with sources ordered by
    cap per weight, that ends at one common level of words per unit of weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    level = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    upto = level.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("rank", F.row_number().over(order) - 1)
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("left", share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(upto), F.lit(0)))
        .withColumn("open", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(upto), F.lit(0)))
        .withColumn("level", F.max(F.col("left") / F.col("open")).over(everything))
        .select("source", "source_size", "rank", F.least("cap", F.col("level") * F.col("weight")).alias("target"))
    )


def hypergeometric(good: Column, total: Column, draws: Column, u: Column) -> Column:
    """Number of good items among ``draws`` from ``total``, by inverting the
    distribution at ``u``. Summed over 12 standard deviations around the mean,
    outside which double precision holds no probability."""
    good, total, draws = (x.cast("double") for x in (good, total, draws))
    some = F.greatest(total, F.lit(1.0))
    mean = draws * good / some
    spread = 12 * F.sqrt(mean * (1 - good / some) * (total - draws) / some) + 12
    low = F.greatest(F.lit(0.0), draws + good - total, F.floor(mean - spread))
    high = F.least(good, draws, F.ceil(mean + spread))
    odds = lambda k: (good - k + 1) * (draws - k + 1) / (k * (total - good - draws + k))
    steps = F.when(high > low, F.sequence((low + 1).cast("long"), high.cast("long"))).otherwise(
        F.array().cast("array<bigint>")
    )
    first = F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"))
    mass = F.aggregate(
        steps, first, lambda s, k: F.struct((s["p"] * odds(k)).alias("p"), (s["sum"] + s["p"] * odds(k)).alias("sum"))
    )["sum"]
    # the sum to reach is worked out once, and handed from step to step
    start = F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum"), low.alias("at"), (u * mass).alias("goal"))
    found = F.aggregate(
        steps,
        start,
        lambda s, k: F.struct(
            (s["p"] * odds(k)).alias("p"),
            (s["sum"] + s["p"] * odds(k)).alias("sum"),
            F.when(s["sum"] < s["goal"], k.cast("double")).otherwise(s["at"]).alias("at"),
            s["goal"].alias("goal"),
        ),
    )
    return found["at"].cast("long")


def deal_quotas(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Split ``quotas`` (one row, an array with each source's blocks) down a
    binary tree: one row per output shard, in order, with its array."""
    nodes = quotas.select(F.lit(0).alias("node"), "quotas")
    for level in range(levels):
        total = F.aggregate("quotas", F.lit(0).cast("long"), lambda a, x: a + x)
        nodes = nodes.withColumn("total", total)

        def draw(state, quota):
            u = F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "node", F.size(state["got"])), F.lit(1 << 52)) / (1 << 52)
            got = hypergeometric(quota, state["pool"], state["draws"], u)
            return F.struct(
                (state["pool"] - quota).alias("pool"),
                (state["draws"] - got).alias("draws"),
                F.concat(state["got"], F.array(got)).alias("got"),
            )

        start = F.struct(
            F.col("total").alias("pool"),
            F.expr("total div 2").alias("draws"),
            F.array().cast("array<bigint>").alias("got"),
        )
        nodes = nodes.withColumn("half", F.aggregate("quotas", start, draw)["got"])
        rest = F.zip_with("quotas", "half", lambda a, b: a - b)
        children = F.array(
            F.struct((2 * F.col("node")).alias("node"), F.col("half").alias("quotas")),
            F.struct((2 * F.col("node") + 1).alias("node"), rest.alias("quotas")),
        )
        nodes = nodes.select(F.inline(children))
    return nodes


def mix(
    rows: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 1_000_000,
    levels: int = 4,
    seed: int = 17,
) -> DataFrame:
    """Decide for each row of (row, id, source, size) how much the mix takes.

    Adds ``source_size``, ``target``, ``passes`` (times the whole document is
    taken), ``cut`` (words of one further, partial or whole, take), ``taken``
    and ``shards`` (output shard of each take). ``row`` may be any column.
    A source's takes add up to its rounded target; at most one document of a
    source is cut short. Null sources form a source of their own; rows without
    words are never taken. Equal seeds and rows give equal mixes. ``most`` is a
    whole number. Every source has ``SHARD_BLOCKS`` blocks for each of the
    2 ** ``levels`` shards, and more if they would exceed ``block_words``.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = checkpointed(source_targets(sizes, weights, share, most).select(
        "*",
        F.greatest(F.lit(SHARD_BLOCKS << levels), F.ceil(F.col("source_size") / block_words)).alias("blocks"),
        F.coalesce(F.expr("cast(round(target) as bigint) div nullif(source_size, 0)"), F.lit(0)).alias("passes"),
        F.coalesce(F.expr("cast(round(target) as bigint) % nullif(source_size, 0)"), F.lit(0)).alias("rest"),
    ))
    # a row per source goes to every task, so that whole documents stay where they are
    numbered = F.broadcast(sources.select(F.col("source").alias("s"), "rank", "blocks"))
    keyed = rows.join(numbered, F.col("source").eqNullSafe(F.col("s"))).select(
        "row", "id", "size", "rank", F.expr(f"pmod(xxhash64({seed}, id), blocks)").alias("block")
    )

    permuted = Window.partitionBy("rank").orderBy(F.xxhash64(F.lit(seed), "rank", "block"), "block")
    running = permuted.rowsBetween(Window.unboundedPreceding, -1)
    blocks = checkpointed(
        keyed.groupBy("rank", "block")
        .agg(F.sum("size").alias("words"))
        .join(sources.select("rank", "source_size", "target", "passes", "rest"), "rank")
        .select(
            "*",
            (F.row_number().over(permuted) - 1).alias("place"),
            F.count("*").over(Window.partitionBy("rank")).alias("n"),
            F.greatest(F.lit(0), F.col("rest") - F.coalesce(F.sum("words").over(running), F.lit(0))).alias("open"),
        )
        .withColumn("draw", F.least("open", "words"))
    )
    # a source's quota: its blocks once per pass, and those that the partial pass reaches
    quota = blocks.groupBy("rank").agg(
        (F.max("passes") * F.max("n") + F.sum((F.col("draw") > 0).cast("long"))).alias("quota")
    )
    quotas = quota.agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "quota"))), lambda x: x["quota"]).alias("quotas"))
    upto = Window.partitionBy("rank").orderBy("node")
    ends = (
        deal_quotas(quotas, levels, seed)
        .select("node", F.posexplode("quotas").alias("rank", "got"))
        .withColumn("end", F.sum("got").over(upto))
        .groupBy("rank")
        .agg(F.array_sort(F.collect_list("end")).alias("ends"))
    )
    takes = F.expr("passes + if(draw > 0, 1, 0)")
    dealt = blocks.join(ends, "rank").select(
        "rank", "block", "source_size", "target", "passes", "draw",
        F.when(takes > 0, F.transform(
            F.sequence(F.lit(0).cast("long"), takes - 1),
            lambda p: F.size(F.filter("ends", lambda e: e <= p * F.col("n") + F.col("place"))),
        )).otherwise(F.array().cast("array<int>")).alias("shards"),
    )
    inside = Window.partitionBy("rank", "block").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "size")
    before = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    cut = F.least("size", F.greatest(F.lit(0), F.col("draw") - F.col("before")))
    return (
        keyed.withColumn("before", before)
        .join(dealt, ["rank", "block"])
        .withColumn("cut", cut)
        .withColumn("taken", F.col("passes") * F.col("size") + F.col("cut"))
        .select(
            "row", "id", "size", "source_size", "target", "passes", "cut", "taken",
            F.expr("if(size = 0, array(), slice(shards, 1, int(passes + if(cut > 0, 1, 0))))").alias("shards"),
        )
    )


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each take, ordered by
    hash inside its slice of a shard; tasks write whole slices, so shards may be
    of any size. The one document of a source that is cut short keeps its first
    words; ``n_chars``, if there, follows the text."""
    plan = mix(docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), "source", word_count("text").alias("size")), **options)
    takes = plan.select("row", "size", "passes", "cut", F.posexplode("shards").alias("take", "shard"))
    short = (F.col("take") == F.col("passes")) & (F.col("cut") < F.col("size"))
    spaced_words = F.regexp_extract_all(filled("row.text"), F.lit(f"{SPACES}*{WORD}"), F.lit(0))
    first = F.array_join(F.slice(spaced_words, F.lit(1), F.col("cut").cast("int")), "")
    text = F.when(short, first).otherwise(F.col("row.text"))
    columns = {c: F.col("row").getField(c) for c in docs.columns} | {"text": text}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length(filled(text)).cast(docs.schema["n_chars"].dataType)
    order = F.xxhash64("row.doc_id", "take")
    return (
        takes.repartition("shard", F.shiftright(order, 64 - SLICE_BITS))
        .sortWithinPartitions("shard", order)
        .select(*[c.alias(name) for name, c in columns.items()])
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    rows = documents(spark, folder).select(
        F.col("doc_id").alias("row"), F.col("doc_id").alias("id"), "source", word_count("text").alias("size")
    )
    return mix(rows).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "shards")
