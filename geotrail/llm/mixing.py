"""Mixing of sources to target weights.

Temperature mixing: a source's share of all tokens is raised to an exponent
between 0 (every source weighs the same) and 1 (as they are). The exponent is
bisected until the weights reach a target entropy; a limit on how often the
smallest source repeats has priority. The weights are then realised: each source is
dealt into blocks of documents and read in epochs, every epoch in another permutation
of whole blocks, until its budget of tokens is used up. All sources are spread evenly
over the whole mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.session import cut_lineage

TARGET_ENTROPY = 0.97
MAX_REPEATS = 4.0
BLOCK_TOKENS = 1_000_000
LEAST_BLOCKS, MOST_BLOCKS = 64, 65_536
SMALL_TABLE_ROWS = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def entropy_share(sources: DataFrame, exponent: float) -> float:
    """Entropy of the weights at this exponent, as a share of the highest possible one."""
    weight = F.pow("tokens", F.lit(exponent))
    row = sources.agg(F.sum(weight).alias("total"), F.sum(weight * F.log("tokens")).alias("spread"), F.count("*").alias("n")).first()
    return 1.0 if row["n"] < 2 else (math.log(row["total"]) - exponent * row["spread"] / row["total"]) / math.log(row["n"])


def find_exponent(sources: DataFrame, target_entropy: float = TARGET_ENTROPY, max_repeats: float = MAX_REPEATS) -> float:
    """The largest exponent that reaches the target entropy, or the smallest that keeps the repetition limit."""
    row = sources.agg(F.min("tokens").alias("low"), F.max("tokens").alias("high")).first()
    if not row["low"] or row["low"] == row["high"]:
        return 1.0
    least = max(0.0, 1 - math.log(max_repeats) / math.log(row["high"] / row["low"]))
    low, high = least, 1.0
    if entropy_share(sources, high) >= target_entropy:
        return high
    if entropy_share(sources, low) < target_entropy:
        return low
    while high - low > 1e-4:
        middle = (low + high) / 2
        low, high = (middle, high) if entropy_share(sources, middle) >= target_entropy else (low, middle)
    return low


def permuted(block: Column, epoch: Column, blocks: Column, seed: int) -> Column:
    """Where a block stands in this epoch: a permutation of 0 to blocks - 1, a power of two.

    Every step can be undone: an odd factor and a sum, modulo a power of two, and a shifted xor.
    """
    for turn in range(3):
        factor, more = (F.pmod(F.xxhash64(epoch, F.lit(seed), F.lit(2 * turn + k)), blocks) for k in (0, 1))
        block = F.pmod(block * (2 * factor + 1) + more, blocks)
        block = block.bitwiseXOR(F.shiftright(block, 3))
    return block


def _order(key: Column, epoch: Column, blocks: Column, seed: int) -> Column:
    """Place of a document in an epoch of its source, from 0 to 1; its block stays together."""
    spot = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40) * blocks
    return (permuted(F.floor(spot), epoch, blocks, seed) + spot - F.floor(spot)) / blocks


def mix_sources(
    documents: DataFrame,
    source: str = "source",
    target_entropy: float = TARGET_ENTROPY,
    max_repeats: float = MAX_REPEATS,
    budget_tokens: float | None = None,
    seed: int = 17,
) -> DataFrame:
    """`documents` with n_tokens and placements, an array of (epoch, block, position).

    Each placement is one use of the document in the mixture; position, from 0 to 1, is its place
    in it, and block numbers equal stretches of about a million tokens. Read in order of position,
    every stretch has the target weights. By default the budget is as large as it must be for every
    document to be used once, so placements is never empty; with a smaller `budget_tokens`, documents
    beyond a source's share have none. Tokens are words. Rows without a source form one source; rows
    without words are used once; columns named n_tokens or placements are replaced.
    """
    columns = [c for c in documents.columns if c not in ("n_tokens", "placements")]
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    name, key = F.coalesce(F.col(source).cast("string"), F.lit("\0")), F.xxhash64("doc_id", "text")
    counted = documents.select(*columns, F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_tokens"))
    narrow = cut_lineage(counted.select(name.alias("name"), key.alias("key"), "n_tokens"))
    sources = cut_lineage(narrow.groupBy("name").agg(F.sum("n_tokens").alias("tokens")).filter("tokens > 0"))
    exponent = find_exponent(sources, target_entropy, max_repeats)
    # how often each source is read: weight over size, scaled to the budget
    totals = sources.agg(
        F.max("tokens").alias("largest"), F.sum(F.pow("tokens", F.lit(exponent))).alias("weights"), F.count("*").alias("n")
    ).first()
    scale = (totals["largest"] or 1) ** (1 - exponent)
    if budget_tokens is not None and totals["n"]:
        scale = budget_tokens / totals["weights"]
    budget = scale * (totals["weights"] or 0)
    blocks = F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.col("tokens") / BLOCK_TOKENS, F.lit(1.0)))))
    blocks = F.least(F.lit(MOST_BLOCKS), F.greatest(F.lit(LEAST_BLOCKS), blocks)).cast("long")
    sources = sources.select(
        "name", "tokens", F.round(F.pow("tokens", F.lit(exponent - 1)) * scale, 9).alias("epochs"), blocks.alias("blocks")
    ).withColumn("full", F.floor("epochs"))
    few = totals["n"] <= SMALL_TABLE_ROWS
    small = (lambda df: F.broadcast(df)) if few else (lambda df: df)

    # the last epoch ends inside one block: whole blocks by their sums, then the documents of that block
    last = narrow.join(small(sources), "name").withColumn("place", _order(F.col("key"), F.col("full"), F.col("blocks"), seed))
    last = last.withColumn("part", F.floor(F.col("place") * F.col("blocks"))).withColumn("room", (F.col("epochs") - F.col("full")) * F.col("tokens"))
    ahead = Window.partitionBy("name").orderBy("part")
    ends = (
        last.groupBy("name", "room", "part")
        .agg(F.sum("n_tokens").alias("size"))
        .withColumn("before", F.sum("size").over(ahead) - F.col("size"))
        .filter("before <= room AND before + size > room")
        .select("name", "part", "before")
    )
    inside = Window.partitionBy("name").orderBy("place")
    cuts = (
        last.join(small(ends), ["name", "part"])
        .withColumn("sum", F.col("before") + F.sum("n_tokens").over(inside))
        .groupBy("name")
        .agg(F.min(F.when(F.col("sum") > F.col("room"), F.col("place"))).alias("cut"))
    )
    plan = cut_lineage(sources.join(cuts, "name", "left").select("name", "epochs", "full", "blocks", F.coalesce("cut", F.lit(0.0)).alias("cut")))

    count = max(1, math.ceil(budget / BLOCK_TOKENS))

    def placement(epoch: Column) -> Column:
        # rows without words have no plan and stand anywhere
        place = _order(F.col("_key"), epoch, F.coalesce("_plan.blocks", F.lit(LEAST_BLOCKS).cast("long")), seed)
        position = (epoch + place) / F.greatest("_plan.epochs", F.lit(1e-9))
        position = F.least(position, F.lit(1 - 1e-12))
        return F.struct(epoch.cast("int").alias("epoch"), F.floor(position * count).alias("block"), position.alias("position"))

    used = F.col("_plan.full") + F.when(_order(F.col("_key"), F.col("_plan.full"), F.col("_plan.blocks"), seed) < F.col("_plan.cut"), 1).otherwise(0)
    epochs = F.when((F.col("n_tokens") == 0) | F.col("_plan").isNull(), F.lit(1)).otherwise(used).cast("long")
    joined = counted.withColumn("_key", key).join(
        small(plan.select(F.col("name").alias("_name"), F.struct("epochs", "full", "blocks", "cut").alias("_plan"))), name == F.col("_name"), "left"
    )
    placements = F.when(epochs > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.greatest(epochs - 1, F.lit(0))), placement))
    none = F.array().cast("array<struct<epoch:int,block:bigint,position:double>>")
    return joined.select(*columns, "n_tokens", F.coalesce(placements, none).alias("placements"))


def document_mixture(spark, table_dir: str) -> DataFrame:
    """Where and how often each document is used in the training mixture of all sources."""
    return mix_sources(spark.read.parquet(f"{table_dir}/documents.parquet")).select("doc_id", "source", "n_tokens", "placements")
