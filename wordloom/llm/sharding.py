"""Even shards from a consistent-hash ring with bounded loads.

Every shard has many points on a ring and a key belongs to the next point
clockwise. A shard takes rows up to its share of the table; the keys beyond it
go on clockwise to shards with room. Shard sizes then differ by one row at
most, and only overflowing keys leave the shard that plain consistent hashing
gives them. All steps are DataFrame expressions: rows are ranked within the
short arc before each point, and the overflow is settled on one count per arc,
whose number depends on the shards alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordloom import session

RING = 1 << 32
CELL = 1 << 20  # ring positions per lookup cell


def _points(shards: int, points: int) -> Column:
    """Sorted points of all shards: (stop, shard)."""
    return F.array_sort(
        F.flatten(
            F.transform(
                F.sequence(F.lit(0), F.lit(shards - 1)),
                lambda s: F.transform(
                    F.sequence(F.lit(0), F.lit(points - 1)),
                    lambda p: F.struct(F.pmod(F.xxhash64(s, p), F.lit(RING)).alias("stop"), s.alias("shard")),
                ),
            )
        )
    )


def ring(spark: SparkSession, shards: int, points: int) -> DataFrame:
    """Arcs (arc, shard, start, stop): the positions after ``start`` up to ``stop`` belong to ``shard``.

    The first arc has a second part, from the last point to the end of the ring.
    """
    row = spark.range(1).select(_points(shards, points).alias("points"))
    arcs = row.select("points", F.posexplode("points").alias("arc", "point")).select(
        "arc",
        F.col("point.shard").alias("shard"),
        F.when(F.col("arc") == 0, -1).otherwise(F.expr("points[greatest(arc - 1, 0)].stop")).alias("start"),
        F.col("point.stop").alias("stop"),
    )
    last = row.select(F.element_at("points", -1)["stop"].alias("start"), F.col("points")[0]["shard"].alias("shard"))
    rest = last.select(F.lit(0).alias("arc"), "shard", "start", F.lit(RING).cast("long").alias("stop"))
    return arcs.unionByName(rest)


def _settle(arcs: Column, total: Column, shards: int) -> Column:
    """What each arc keeps and where its overflow goes.

    ``arcs`` holds (arc, shard, n) in ring order. First every shard keeps its
    own keys up to its capacity, arc by arc. Then the overflow queues up
    clockwise, and shards with room take from the head of the queue. Two
    rounds pass every shard, so the queue ends empty.
    """
    capacity = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.floor(total / shards) + F.when(s < total % shards, 1).otherwise(0),
    )
    spend = lambda free, shard, used: F.transform(free, lambda f, i: F.when(i == shard, f - used).otherwise(f))

    def keep(state: Column, a: Column) -> Column:
        room = F.get(state["free"], a["shard"])
        kept = F.least(a["n"], room)
        own = F.struct(
            a["arc"].alias("arc"), a["shard"].alias("shard"), kept.alias("kept"),
            (F.get(capacity, a["shard"]) - room).alias("slot"), state["over"].alias("queued"),
            (a["n"] - kept).alias("over"),
        )
        return F.struct(
            spend(state["free"], a["shard"], kept).alias("free"),
            (state["over"] + a["n"] - kept).alias("over"),
            F.concat(state["arcs"], F.array(own)).alias("arcs"),
        )

    own_type = "array<struct<arc:int,shard:int,kept:bigint,slot:bigint,queued:bigint,over:bigint>>"
    start = F.struct(capacity.alias("free"), F.lit(0).cast("long").alias("over"), F.array().cast(own_type).alias("arcs"))
    kept = F.aggregate(arcs, start, keep)

    def take(state: Column, a: Column) -> Column:
        waiting = F.greatest(state["seen"], a["queued"] + a["over"])
        room = F.get(state["free"], a["shard"])
        taken = F.least(waiting - state["taken"], room)
        run = F.struct(
            state["taken"].alias("start"), (state["taken"] + taken).alias("stop"), a["shard"].alias("shard"),
            (F.get(capacity, a["shard"]) - room).alias("slot"),
        )
        return F.struct(
            spend(state["free"], a["shard"], taken).alias("free"),
            waiting.alias("seen"),
            (state["taken"] + taken).alias("taken"),
            F.when(taken > 0, F.concat(state["runs"], F.array(run))).otherwise(state["runs"]).alias("runs"),
        )

    run_type = "array<struct<start:bigint,stop:bigint,shard:int,slot:bigint>>"
    zero = F.lit(0).cast("long")

    def moved(k: Column) -> Column:
        begin = F.struct(k["free"].alias("free"), zero.alias("seen"), zero.alias("taken"), F.array().cast(run_type).alias("runs"))
        return F.aggregate(F.concat(k["arcs"], k["arcs"]), begin, take)["runs"]

    # A one-element transform names the first result, so that it is computed once.
    return F.flatten(
        F.transform(
            F.transform(F.array(kept), lambda k: F.struct(k["arcs"].alias("arcs"), moved(k).alias("runs"))),
            lambda both: F.transform(
                both["arcs"],
                lambda a: F.struct(
                    a["arc"].alias("arc"), a["shard"].alias("home"), a["kept"].alias("kept"),
                    a["slot"].alias("slot"), a["queued"].alias("queued"),
                    F.filter(
                        both["runs"], lambda r: (r["start"] < a["queued"] + a["over"]) & (r["stop"] > a["queued"])
                    ).alias("runs"),
                ),
            ),
        )
    )


def assign(docs: DataFrame, shards: int = 24, points: int = 64) -> DataFrame:
    """Put every row of ``docs`` (doc_id, text) into one of ``shards`` shards.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard,
    slot (the row's place in its shard, without gaps from 0) and moved (whether
    the row went past its full home shard). Shards differ by at most one row.
    A null text has no bytes. Rows with null or repeated identifiers are rows
    like others; other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    rows = rows.withColumn("at", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(RING)))
    arcs = ring(docs.sparkSession, shards, points)
    cells = arcs.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.greatest("start", F.lit(0)) / CELL), F.floor(F.col("stop") / CELL)))
    )
    # The ring has shards * points arcs, whatever the number of rows.
    found = rows.withColumn("cell", F.floor(F.col("at") / CELL)).join(F.broadcast(cells), "cell")
    found = found.where("at > start AND at <= stop").select("doc_id", "size", "text_crc32", "at", "arc")
    placed = session.materialize(found, "ring-rows")
    counts = placed.groupBy("arc").agg(F.count("*").alias("n"))
    listed = arcs.where(F.col("stop") < RING).join(counts, "arc", "left").select(
        F.struct("arc", "shard", F.coalesce("n", F.lit(0).cast("long")).alias("n")).alias("a")
    )
    listed = listed.agg(F.array_sort(F.collect_list("a")).alias("arcs"), F.sum("a.n").alias("total"))
    plan = session.materialize(
        listed.select(F.inline(_settle(F.col("arcs"), F.col("total"), shards))), "ring-plan"
    )
    order = Window.partitionBy("arc").orderBy("at", "doc_id", "text_crc32", "size")
    ranked = placed.withColumn("place", F.row_number().over(order).cast("long") - 1).join(F.broadcast(plan), "arc")
    in_queue = F.col("queued") + F.col("place") - F.col("kept")
    run = F.filter("runs", lambda r: (r["start"] <= in_queue) & (r["stop"] > in_queue))[0]
    stays = F.col("place") < F.col("kept")
    return ranked.withColumn("run", F.when(~stays, run)).select(
        "doc_id", "size", "text_crc32",
        F.when(stays, F.col("home")).otherwise(F.col("run.shard")).alias("shard"),
        F.when(stays, F.col("slot") + F.col("place")).otherwise(F.col("run.slot") + in_queue - F.col("run.start")).alias("slot"),
        (~stays).alias("moved"),
    )
