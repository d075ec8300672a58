"""Mix sources to target weights by Pareto order sampling.

A source's target, divided by its size, is the number of times its documents are
wanted on average.  The whole part is taken for certain.  For the rest, longer
documents have a higher chance than short ones.  Documents are ranked by random
odds divided by the odds of their chance, and taken in this order, as long as
they fit, until the target is reached.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.common import ROWS_PER_BLOCK, read_table, running_total, stored, unit_hash
from shelfcast.operators.series import ordered_positions

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Size at which a document has half of the lead that a very long one has.
HALF_LENGTH = 100


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to rows of (source, source_size): all sizes shared by weight.

    Sources in order of their names, null last, weigh ``weights`` in turn.  No
    target exceeds ``most`` times its source's size; what is above is shared
    again among the others.
    """
    named = sources.withColumn("unnamed", F.col("source").isNull())
    ranked = ordered_positions(named, ["unnamed", "source"], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.withColumn("weight", weight).drop("unnamed", "place"), "source-weights")
    full, share, capped = F.lit(float(most)) * F.col("source_size"), 0.0, -1
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    while True:
        above = F.col("weight") * share > full
        sums = ranked.agg(F.count_if(above), F.sum(F.when(above, full)), F.sum(F.when(~above, F.col("weight")))).first()
        share = (total - (sums[1] or 0.0)) / sums[2] if sums[2] else share
        if sums[0] == capped:
            return ranked.withColumn("target", F.least(full, F.col("weight") * share)).drop("weight")
        capped = sums[0]


def length_score() -> Column:
    """From 0 for an empty document to 0.5 for a very long one."""
    return F.col("amount") / (2.0 * (F.col("amount") + HALF_LENGTH))


def pareto_rank() -> Column:
    """Random odds over the odds of a document's chance of one more copy, brought into 0 to 1.

    The chance is ``part * (1 + (1 - part) * lead)``, where ``lead`` is the
    document's score less the usual one, so that it is ``part`` on average over a
    source's words.  Its odds are taken relative to those of ``part``.  That
    changes no order within a source, and keeps ranks spread evenly when ``part``
    is near 0 or 1.
    """
    lead = length_score() - F.col("usual_score")
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("part") * lead) / (1 + (1 - F.col("part")) * lead)
    return odds / (1 + odds)


def fill_in_order(rows: pd.DataFrame) -> pd.DataFrame:
    """All further steps of one source, whose ``rows`` fit in one task."""
    rows = rows.sort_values("place")
    start, room = int(rows["start"].iloc[0]), float(rows["room"].iloc[0])
    steps = [(start, room)]
    for place, amount in zip(rows["place"].tolist(), rows["amount"].tolist()):
        if amount <= room:
            room -= amount
        elif amount <= steps[-1][1]:
            steps.append((place, room))
    stops = [place for place, _ in steps[1:]] + [int(rows["source_size"].iloc[0])]
    return pd.DataFrame({"of_source": rows["source"].iloc[0], "start": [s[0] for s in steps], "stop": stops, "most": [s[1] for s in steps]})


def fill_rooms(places: DataFrame, rooms: DataFrame) -> DataFrame:
    """Which documents fit, as (of_source, steps), when each source's room is filled in the order of its places.

    ``places`` has (source, place, amount), ``rooms`` (of_source, source_size,
    room).  A document that is too long for the room left is passed over, and
    the source goes on behind it with all that still fit.  A step takes the
    documents from place ``start`` to before ``stop`` of at most ``most``.
    """
    at = rooms.withColumn("start", F.lit(0).cast("long"))
    kind = f"of_source {places.schema['source'].dataType.simpleString()}, start long, stop long, most double"
    steps = [places.sparkSession.createDataFrame([], kind)]
    while True:
        fits = places.join(at, F.col("source").eqNullSafe(F.col("of_source"))).where("place >= start and amount <= room")
        fits = stored(fits.withColumn("position", F.expr("(place - start) / (source_size - start)")).drop("of_source"), "fitting-documents")
        if fits.count() <= ROWS_PER_BLOCK:
            steps.append(fits.groupBy("source").applyInPandas(fill_in_order, kind))
            break
        over = running_total(fits, ["source"], "position", ["place"], "amount").where("before + amount > room")
        stops = over.groupBy(F.col("source").alias("stopped")).agg(F.min("place").alias("stop"), F.min("before").alias("used"))
        ends = stored(at.join(stops, F.col("of_source").eqNullSafe(F.col("stopped")), "left"), "filled-rooms")
        steps.append(ends.selectExpr("of_source", "start", "coalesce(stop, source_size) as stop", "room as most"))
        at = ends.where("stop is not null").selectExpr("of_source", "source_size", "room - used as room", "stop as start")
        places = fits.select("source", "place", "amount")
    return reduce(DataFrame.union, steps).groupBy("of_source").agg(F.collect_list(F.struct("start", "stop", "most")).alias("steps"))


def steps_by_rank(steps: DataFrame, places: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Say where steps begin and end by the rank of the documents there, so that whole rows need no running total.

    Returns (filled, steps), and the groups of equal rows of which only the first
    ``fitting`` ones are taken, as (split_source, split_key, fitting).
    """
    steps = stored(steps.select("of_source", F.explode("steps").alias("step")).select("of_source", "step.*"), "steps")
    bounds = steps.select("of_source", F.explode(F.array("start", "stop")).alias("bound")).distinct()
    at_bound = F.col("source").eqNullSafe(F.col("of_source")) & (F.col("place") == F.col("bound"))
    bounds = stored(places.join(bounds, at_bound).select(F.col("source").alias("split_source"), F.col("key").alias("split_key"), "bound"), "step-bounds")
    earlier = F.col("source").eqNullSafe(F.col("split_source")) & (F.col("key") == F.col("split_key")) & (F.col("place") < F.col("bound"))
    split = stored(places.join(bounds, earlier).groupBy("split_source", "split_key").agg(F.count("place").alias("fitting")), "split-groups")
    for place, name in (("start", "first"), ("stop", "end")):
        bound = F.col("of_source").eqNullSafe(F.col("split_source")) & (F.col(place) == F.col("bound")) & (F.lit(place == "stop") | (F.col("bound") > 0))
        steps = steps.join(bounds, bound, "left").withColumn(name, F.col("split_key")).drop(*bounds.columns)
    return steps.groupBy(F.col("of_source").alias("filled")).agg(F.collect_list(F.struct("first", "end", "most")).alias("steps")), split


def mix(df: DataFrame, source: str = "source", size: str = "size", weights: tuple[float, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (times the mix takes the row).

    Random numbers are hashes of all simple columns of a row, so that reruns
    agree and equal rows may be taken differently often.  A null or zero size takes
    no room; a null source is a source of its own.  Columns named like a result
    are replaced, others pass through.
    """
    added = ["source_size", "target", "copies"]
    simple = [c for c, kind in df.dtypes if kind in ("bigint", "int", "string") and c not in added]
    row = F.struct(*[c for c in df.columns if c not in added]).alias("row")
    draw, tie = unit_hash(F.lit(seed), *simple).alias("draw"), F.xxhash64(*simple).alias("tie")
    df = df.select(row, F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("amount"), draw, tie)
    drawn = stored(df.drop("row"), "drawing-order")
    usual = F.coalesce(F.try_divide(F.sum(F.col("amount") * length_score()), F.sum("amount")), F.lit(0.0))
    sizes = drawn.groupBy("source").agg(F.sum("amount").alias("source_size"), usual.alias("usual_score"))
    targets = source_targets(stored(sizes, "source-sizes")).withColumnRenamed("source", "of_source")
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("certain", F.floor(wanted)).withColumn("part", wanted - F.col("certain"))
    targets = stored(targets.withColumn("room", F.col("target") - F.col("certain") * F.col("source_size")), "source-targets")
    of_source = F.col("source").eqNullSafe(F.col("of_source"))
    ranked = drawn.join(targets, of_source).withColumn("rank", pareto_rank()).select("source", "amount", "rank", "tie")
    places = running_total(ranked, ["source"], "rank", ["rank", "tie"], "amount").where("amount > 0")
    places = stored(places.select("source", F.col("before").alias("place"), "amount", F.struct("rank", "tie").alias("key")), "document-places")
    steps = fill_rooms(places.drop("key"), targets.select("of_source", "source_size", "room"))
    steps, split = steps_by_rank(steps, places)
    targets = stored(targets.join(steps, F.col("of_source").eqNullSafe(F.col("filled")), "left").drop("filled"), "source-steps")
    df = df.join(targets, of_source).drop("of_source").withColumn("rank", pareto_rank()).withColumn("key", F.struct("rank", "tie"))
    begun, ended = lambda s: s["first"].isNull() | (F.col("key") >= s["first"]), lambda s: F.coalesce(F.col("key") >= s["end"], F.lit(False))
    fits = F.coalesce(F.exists("steps", lambda s: begun(s) & ~ended(s) & (F.col("amount") <= s["most"])), F.lit(False))
    fits = F.when(F.col("amount") > 0, fits).otherwise((F.col("room") > 0) | (F.col("source_size") == 0))
    same = F.col("source").eqNullSafe(F.col("split_source")) & (F.col("key") == F.col("split_key"))
    nth = F.row_number().over(Window.partitionBy("source", "key").orderBy("amount"))
    whole = df.join(split, same, "left_anti").withColumn("fits", fits)
    parted = df.join(split, same).withColumn("fits", nth <= F.col("fitting")).select(whole.columns)
    return whole.union(parted).select("row.*", "source_size", "target", (F.col("certain") + F.col("fits").cast("long")).alias("copies"))


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit("[^ \t-\r]+")), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    sized = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count().alias("size"))
    mixed = mix(stored(sized, "document-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
