"""Mix the sources of a corpus to target weights by temperature.

The token shares of the sources are raised to an exponent between 1 (as
they are) and 0 (all alike).  The exponent is found by bisection, so that
the weights are as even as asked for and no source is repeated too often.
The weights are then turned into passes over each source: whole passes take
every document, the last one takes blocks of documents in a random order
until the source's token budget is used up.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from webstrata.llm.sampling import unit_hash
from webstrata.operators.broadcast import small_side
from webstrata.session import run_dir

#: Blocks that the documents of a source are dealt into.
BLOCKS = 1024
BISECTIONS = 25


def word_count(text: Column) -> Column:
    """Words separated by white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def find_exponent(totals: DataFrame, budget: float, evenness: float, max_repeats: float) -> float:
    """Exponent at which the weights reach ``evenness`` within ``max_repeats``.

    ``totals`` has the ``tokens`` of each source.  Evenness is the entropy of
    the weights as a share of the highest possible.  Both it and the number of
    passes over the smallest source fall as the exponent grows, so the answer
    is the smallest exponent that asks for neither more; at most 1.
    """
    all_tokens, sources = totals.agg(F.sum("tokens"), F.count("tokens")).first()
    share = F.col("tokens") / F.lit(float(all_tokens))

    def too_much(exponent: float) -> bool:
        part = F.pow(share, F.lit(exponent))
        total, weighted, most = totals.agg(
            F.sum(part), F.sum(part * F.log(part)), F.max(part / F.col("tokens"))).first()
        entropy = log(total) - weighted / total
        return entropy > evenness * log(sources) + 1e-9 or most / total * budget > max_repeats

    if sources < 2 or not too_much(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_much(middle) else (low, middle)
    return high


def plan_passes(blocks: DataFrame, budget: float | None, evenness: float, max_repeats: float) -> DataFrame:
    """Passes over each block of each source.

    ``blocks`` has ``source, block, tokens``.  Returns one row per block and
    pass (``epoch``), with the place of the block in the order of the pass
    (``before``: tokens ahead of it), the tokens still to be taken from it
    (``room``) and the source's number of ``passes`` and ``all_tokens``.
    """
    totals = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    counted = totals.where(F.col("tokens") > 0)
    everything = float(counted.agg(F.sum("tokens")).first()[0] or 0)
    goal = float(budget if budget is not None else everything)
    passes = F.lit(1.0)
    if everything:
        exponent = find_exponent(counted, goal, evenness, max_repeats)
        part = F.pow(F.col("tokens") / everything, F.lit(exponent))
        sum_of_parts = counted.agg(F.sum(part)).first()[0]
        passes = F.when(F.col("tokens") > 0, part / sum_of_parts * goal / F.col("tokens")).otherwise(1.0)
    planned = totals.select("source", F.col("tokens").alias("all_tokens"), F.round(passes, 9).alias("passes"))
    order = Window.partitionBy("source", "epoch").orderBy(F.xxhash64("block", "epoch"), "block")
    epochs = F.explode(F.sequence(F.lit(1), F.greatest(F.ceil("passes"), F.lit(1)).cast("int"))).alias("epoch")
    return (blocks.join(planned.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
            .select("source", "block", "tokens", "all_tokens", "passes", epochs)
            .withColumn("before", F.sum("tokens").over(order) - F.col("tokens"))
            .withColumn("room", F.least(F.col("passes") - F.col("epoch") + 1, F.lit(1.0)) * F.col("all_tokens") - F.col("before"))
            .where((F.col("room") > 0) | (F.col("epoch") <= F.col("passes"))))


def mix_sources(docs: DataFrame, tokens: Column, source: str = "source",
                budget: float | None = None, evenness: float = 0.98, max_repeats: float = 4.0) -> DataFrame:
    """Repeat and thin out documents so that the sources reach their target weights.

    ``tokens`` counts the tokens of a document and ``budget`` is the number of
    tokens wanted (by default, as many as there are).  Returns the rows of
    ``docs``, once for each pass that takes them, with ``epoch`` (the pass, from 1)
    and ``turn`` (0 to 1): read in the order of ``turn``, the sources keep their
    weights all the way.  Columns of ``docs`` with these names are replaced.

    A null source is a source of its own.  Documents without tokens come with
    every pass that takes the whole of their block, and a source that has none
    but these gets one pass.  Each row is placed by its number in the written
    documents, so rows without an id and repeated rows are mixed like any other.
    """
    spark = docs.sparkSession
    out = run_dir(spark, "mixing")
    kept = docs.drop("epoch", "turn").columns
    (docs.select(F.struct(*kept).alias("_doc"), F.col(source).alias("_source"), tokens.alias("_tokens"), F.monotonically_increasing_id().alias("_row"))
     .write.parquet(f"{out}/documents"))
    rows = spark.read.parquet(f"{out}/documents").withColumn("_block", F.floor(unit_hash("_row", seed=3) * BLOCKS).cast("int"))
    (rows.groupBy(F.col("_source").alias("source"), F.col("_block").alias("block"))
     .agg(F.sum("_tokens").cast("long").alias("tokens")).write.parquet(f"{out}/blocks"))
    plan_passes(spark.read.parquet(f"{out}/blocks"), budget, evenness, max_repeats).write.parquet(f"{out}/passes")
    plan = spark.read.parquet(f"{out}/passes").select(F.struct("*").alias("_plan"))
    within = unit_hash("_row", "_plan.epoch", seed=4)
    own = F.col("_source").eqNullSafe(F.col("_plan.source")) & (F.col("_block") == F.col("_plan.block"))
    # the block in which a source's budget runs out is taken as far as its documents fit
    last = plan.where(F.col("_plan.room") < F.col("_plan.tokens"))
    running = F.sum("_tokens").over(Window.partitionBy("source", "epoch").orderBy("within"))
    cut = (rows.join(small_side(last), own).select("_plan.source", "_plan.epoch", "_plan.room", within.alias("within"), "_tokens")
           .withColumn("taken", running).where(F.col("taken") > F.col("room"))
           .groupBy("source", "epoch").agg(F.min("within").alias("end")).select(F.struct("*").alias("_cut")))
    ends = F.col("_plan.source").eqNullSafe(F.col("_cut.source")) & (F.col("_plan.epoch") == F.col("_cut.epoch"))
    plan = (plan.join(cut, ends & (F.col("_plan.room") < F.col("_plan.tokens")), "left")
            .select("_plan", F.coalesce("_cut.end", F.lit(1.0)).alias("_end")))
    place = (F.col("_plan.before") + within * F.col("_plan.tokens")) / F.greatest("_plan.all_tokens", F.lit(1))
    turn = F.least((F.col("_plan.epoch") - 1 + place) / F.greatest("_plan.passes", F.lit(1e-9)), F.lit(1.0))
    return (rows.join(small_side(plan), own).where(within < F.col("_end"))
            .select(*[F.col("_doc").getField(c).alias(c) for c in kept], F.col("_plan.epoch").alias("epoch"), turn.alias("turn")))
