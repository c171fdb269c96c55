"""Mix sources to target weights by apportioning equal blocks of words.

The mix is made of blocks of equal length.  The method of Sainte-Laguë gives the blocks one by one
to the source with the highest quotient target / (2 * blocks so far + 1), and then each source's
blocks to its shards in the same way, so every shard has a whole number of blocks.  Within a shard
the documents lie in a seeded order on one line of words; the shard takes its blocks from a seeded
starting block on, round and round if it needs more than it has.

All of it runs as DataFrame operations.  Only counts per document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.common import broadcast_if_small, table, with_results
from salesmart.operators.materialize import materialize

#: Words of a block, and about how many words make a shard.  Blocks are shorter where the smallest
#: target would be less than LEAST_BLOCKS of them.
BLOCK_WORDS, LEAST_BLOCKS, SHARD_WORDS = 128, 16, 1_000_000


def count_words(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    marked = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marked, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def apportion(cells: DataFrame, group: list[str], key: list[str], weight: str, seats: str) -> DataFrame:
    """Deal the `seats` of each group to its cells by highest quotients weight / (2 k + 1).

    Rounding weight / total * seats gives every cell its quotients above a common divisor.  Only
    the few seats that are then missing or too many are dealt one by one; a cell can take part in
    that with no more than its share of them and two seats, so few rows are made.
    """
    whole = Window.partitionBy(*group)
    cells = (cells.withColumn("_sum", F.sum(weight).over(whole)).withColumn("_cells", F.count("*").over(whole))
             .withColumn("_share", F.coalesce(F.col(weight) / F.nullif("_sum", F.lit(0)), F.lit(0.0)))
             .withColumn("_base", F.floor(F.col("_share") * F.col(seats) + 0.5))
             .withColumn("_left", F.when(F.col("_sum") > 0, F.col(seats) - F.sum("_base").over(whole)).otherwise(0)))
    most = F.ceil(F.col("_share") * (F.abs("_left") + F.col("_cells"))) + 1
    step = F.explode(F.when(F.col("_left") == 0, F.array(F.lit(0).cast("long")))
                     .otherwise(F.sequence(F.lit(0).cast("long"), most)))
    at = F.when(F.col("_left") > 0, F.col("_base") + F.col("_step")).otherwise(F.col("_base") - 1 - F.col("_step"))
    quotient = F.when(F.col("_at") >= 0, F.col(weight) / (2 * F.col("_at") + 1))
    # the highest first to give a seat, the lowest first to take one back
    order = F.when(F.col("_left") > 0, -F.col("_quotient")).otherwise(F.col("_quotient"))
    turn = F.row_number().over(whole.orderBy(order.asc_nulls_last(), *key))
    dealt = (cells.withColumn("_step", step).withColumn("_at", at).withColumn("_quotient", quotient)
             .withColumn("_turn", turn))
    moved = F.sum(F.when(F.col("_turn") <= F.abs("_left"), F.signum("_left")).otherwise(0))
    return dealt.groupBy(*group, *key).agg((F.first("_base") + moved).cast("long").alias("given"))


def source_targets(sizes: DataFrame, most_repeats: int) -> DataFrame:
    """Words each source should give: its weight's share of all words, at most `most_repeats` its size.

    sizes: (source, weight, source_size).  What sources above their limit can't give goes to the
    others by weight.  Sources reach their limit in the order of limit / weight, so running sums
    in that order find the common share per weight at once.
    """
    every = Window.orderBy("_full", F.col("source").asc_nulls_last())
    before = every.rowsBetween(Window.unboundedPreceding, -1)
    rest = every.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    limit = F.col("source_size") * F.lit(float(most_repeats))
    all_rows = Window.partitionBy(F.lit(0))
    rate = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
            ) / F.sum("weight").over(rest)
    return (sizes.withColumn("_limit", limit).withColumn("_full", F.col("_limit") / F.col("weight"))
            .withColumn("_rate", rate)
            .withColumn("_common", F.max(F.when(F.col("_rate") < F.col("_full"), F.col("_rate"))).over(all_rows))
            .select("source", "source_size", F.least("_limit", F.coalesce(F.col("_common") * F.col("weight"), "_limit"))
                    .alias("target")))


def mix_sources(docs: DataFrame, weights: DataFrame, most_repeats: int = 3, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Decide how many words of each document go into a mix of the same total size.

    weights: (source, weight > 0), one row per source; null is a source of its own.  Documents of
    sources without a weight are left out of the mix and of its size.

    Adds to every row of `docs`: size (its words), source_size, target (words its source should
    give), taken (words of the document in the mix, repeats counted, at most most_repeats times
    its size) and copies (how often it is in the mix if documents are taken whole).  Input columns
    of these names are replaced.  Reruns give the same mix.  Null and empty texts have size 0 and
    are never taken; repeated rows are documents of their own; an empty table gives an empty mix.
    """
    sized = docs.withColumn("_op_size", count_words(F.col(text_col))).withColumn("_op_source", F.col(source_col))
    totals = (sized.groupBy(F.col("_op_source").alias("source")).agg(F.sum("_op_size").alias("source_size"))
              .alias("a").join(weights.alias("b"), F.expr("a.source <=> b.source"))
              .select("a.source", F.col("b.weight").cast("double").alias("weight"), "source_size"))
    sources = source_targets(totals, most_repeats).withColumn("all", F.lit(0))
    all_sources = Window.partitionBy("all")
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(all_sources)
    block = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.coalesce(smallest, F.lit(0.0)) / LEAST_BLOCKS))).cast("long")
    sources = materialize(sources.withColumn("block", block)
                          .withColumn("seats", F.round(F.sum("target").over(all_sources) / F.col("block")).cast("long")))
    given = apportion(sources, ["all"], ["source"], "target", "seats")
    sources = materialize(sources.alias("a").join(given.alias("b"), F.expr("a.source <=> b.source")).select(
        F.col("a.source").alias("_op_name"), F.col("source_size").alias("_op_source_size"),
        F.col("target").alias("_op_target"), F.col("given").alias("_op_blocks"), F.col("block").alias("_op_block"),
        F.greatest(F.lit(1), F.ceil(F.col("source_size") / SHARD_WORDS)).cast("long").alias("_op_shards")))

    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    placed = (sized.join(broadcast_if_small(sources), F.expr("_op_source <=> _op_name"), "left")
              .withColumn("_op_draw", draw).withColumn("_op_shard", F.pmod("_op_draw", "_op_shards")))
    shards = (placed.where("_op_shards is not null").groupBy("_op_source", "_op_shard")
              .agg(F.sum("_op_size").alias("words"), F.first("_op_blocks").alias("seats"), F.first("_op_block").alias("block")))
    shards = materialize(shards)
    quotas = apportion(shards, ["_op_source"], ["_op_shard"], "words", "seats")
    run = F.least(F.col("given") * F.col("block"), F.col("words") * most_repeats)
    first = F.pmod(F.xxhash64(F.lit(seed), F.col("a._op_source"), F.col("a._op_shard")),
                   F.greatest(F.lit(1), F.ceil(F.col("words") / F.col("block")))) * F.col("block")
    quotas = materialize(shards.alias("a").join(quotas.alias("b"), F.expr(
        "a._op_source <=> b._op_source and a._op_shard = b._op_shard")).select(
        F.col("a._op_source").alias("_op_of"), F.col("a._op_shard").alias("_op_part"),
        F.col("words").alias("_op_words"), run.alias("_op_run"), first.alias("_op_first")))

    line = (Window.partitionBy("_op_source", "_op_shard").orderBy("_op_draw", id_col, "_op_size")
            .rowsBetween(Window.unboundedPreceding, -1))
    placed = (placed.withColumn("_op_at", F.coalesce(F.sum("_op_size").over(line), F.lit(0)))
              .join(broadcast_if_small(quotas), F.expr("_op_source <=> _op_of and _op_shard = _op_part"), "left"))
    at, size, words, start = (F.col(c) for c in ("_op_at", "_op_size", "_op_words", "_op_first"))
    rounds, rest = F.floor(F.col("_op_run") / F.nullif(words, F.lit(0))), F.pmod("_op_run", "_op_words")

    def inside(begin: Column) -> Column:  # words of the document within [begin, begin + rest)
        return F.greatest(F.lit(0), F.least(at + size, begin + rest) - F.greatest(at, begin))

    # the run may pass the end of the line and go on at its start
    taken = rounds * size + inside(start) + inside(start - words)
    begins = ((at >= start) & (at < start + rest)) | (at < start + rest - words)
    return with_results(placed, {
        "size": size, "source_size": F.coalesce("_op_source_size", F.lit(0)).cast("long"),
        "target": F.coalesce("_op_target", F.lit(0.0)),
        "taken": F.coalesce(F.when(size > 0, taken), F.lit(0)).cast("long"),
        "copies": F.coalesce(F.when(size > 0, rounds + begins.cast("int")), F.lit(0)).cast("int")})


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...] = (5, 2, 1), source_col: str = "source") -> DataFrame:
    """Weights 5, 2, 1, 5, 2, 1, ... for the sources in the order of their names, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(w) for w in cycle])
    return (docs.select(F.col(source_col).alias("source")).distinct()
            .select("source", F.get(values, F.pmod(place, F.lit(len(cycle)))).alias("weight")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of a mix of all sources by cycled weights, each as often as the mix has it."""
    mixed = mix_sources(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text", "source"),
                        cycled_weights(docs))
    return mixed.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def source_mix(spark, sf_dir: str) -> DataFrame:
    """The documents with the words that a mix of all sources by cycled weights takes of each."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs, cycled_weights(docs)).select("doc_id", "size", "source_size", "target", "taken", "source")
