"""Mixing of document sources to target weights.

Each source gets a number of words to contribute. Documents are put at a fixed
pseudo-random place on a line by a hash of their id and text, and a source takes
every document below some threshold once more than those above it. The threshold
comes from histograms: words are summed by source and stretch of the line, the
stretch in which the budget runs out is split anew, and so on until it holds a
single place. A large document at that place would overshoot, so a further threshold
may let smaller ones behind it fill the rest. No documents are sorted, and another
run takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.frames import packed, stage
from ordermart.sources.tables import read_table

#: Weights of the sources in the order of their names; they repeat if there are more.
WEIGHTS = (1, 2, 3)
#: No document is taken more often than this.
MAX_REPEATS = 3
#: A source may miss its target by this share of it before smaller documents fill the rest.
TOLERANCE = 0.005
#: Places run from 0 to 2**PLACE_BITS - 1; each histogram splits a stretch in 2**STEP_BITS.
PLACE_BITS, STEP_BITS = 60, 12


def n_words(text: Column) -> Column:
    """Words between white space (the blank and 0x09 to 0x0D); NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]++")), F.lit(0)).cast("bigint")


def _place(doc_id: Column, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - PLACE_BITS)


def targets(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> dict[str | None, float]:
    """Words wanted from each source: all words shared by weight, within the repeats allowed.

    What a source cannot give goes to the others by weight, until none is above its
    limit. Sources are weighted in the order of their names, NULL last.
    """
    names = sorted(sizes, key=lambda x: (x is None, x or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, open_, out = float(sum(sizes.values())), names, {}
    while open_:
        share = left / sum(weight[name] for name in open_)
        full = [name for name in open_ if share * weight[name] > max_repeats * sizes[name]]
        if not full:
            return out | {name: share * weight[name] for name in open_}
        for name in full:
            out[name] = float(max_repeats * sizes[name])
            left -= out[name]
        open_ = [name for name in open_ if name not in full]
    return out


def _table(spark: SparkSession, rows: list[tuple[str | None, ...]], columns: str) -> DataFrame:
    """A few rows, one for each source, as a DataFrame."""
    kinds = [c.strip().split(" ") for c in columns.split(",")]
    cells = [F.struct(*[F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(row, kinds)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*cells)))


def _fill(sizes: DataFrame, open_: dict[str | None, tuple[float, int]]) -> dict[str | None, tuple[int, int]]:
    """Where each source's budget runs out, and the words before that place.

    ``open_`` has for each source its budget and the place to begin at. Only documents
    that fit the budget count. A source whose documents do not use it up ends at the
    end of the line.
    """
    spark, found = sizes.sparkSession, {}
    state = {name: (begin, 0) for name, (_, begin) in open_.items()}  # start of the stretch, words before it
    for low in range(PLACE_BITS - STEP_BITS, -1, -STEP_BITS):
        if not state:
            break
        rows = [(name, start, before, *open_[name]) for name, (start, before) in state.items()]
        where = _table(spark, rows, "name string, start bigint, before bigint, budget double, begin bigint")
        stretch, width = F.shiftright("place", low), low + STEP_BITS
        inside = sizes.join(where, F.col("source").eqNullSafe(F.col("name"))).where(
            (F.col("size") <= F.col("budget"))
            & (F.col("place") >= F.col("begin"))
            & (F.shiftright("place", width) == F.shiftright("start", width) if width < PLACE_BITS else F.lit(True))
        )
        histogram = inside.groupBy("name", "before", "budget", stretch.alias("stretch")).agg(
            F.sum("size").alias("words"), F.min("place").alias("first"), F.max("place").alias("last")
        )
        line = Window.partitionBy("name").orderBy("stretch")
        running = histogram.withColumn("after", F.sum("words").over(line) + F.col("before"))
        ends = running.withColumn("total", F.max("after").over(Window.partitionBy("name")))
        edge = ends.where("(after > budget and after - words <= budget) or (total <= budget and after = total)")
        seen = {row["name"]: row for row in edge.dropDuplicates(["name"]).collect()}
        for name in list(state):
            row = seen.get(name)
            if row is None or row["total"] <= open_[name][0]:
                found[name] = (1 << PLACE_BITS, row["total"] if row else state[name][1])
            elif row["first"] == row["last"]:
                found[name] = (row["first"], row["after"] - row["words"])
            else:
                state[name] = (row["stretch"] << low, row["after"] - row["words"])
                continue
            del state[name]
    return found


def _bands(sizes: DataFrame, budgets: dict[str | None, float], near: dict[str | None, float], turns: dict[str | None, int]) -> dict[str | None, list[tuple[int, int, float]]]:
    """For each source the stretches of the line to take, each with a largest size.

    The first stretch ends at the document that no longer fits the budget. If what is
    left is more than the source may miss (``near``), the next stretch fills it with the
    documents behind that one which still fit, and so on. A source whose other documents
    cannot make up for one too large begins again, at most ``turns`` times in all.
    """
    bands = {name: [] for name in budgets}
    open_ = {name: (budget, 0) for name, budget in budgets.items() if budget > near[name]}
    left = dict(turns)
    while open_:
        after = {}
        for name, (place, words) in _fill(sizes, open_).items():
            budget, begin = open_[name]
            bands[name].append((begin, place, budget))
            if budget - words <= near[name]:
                continue
            if place < 1 << PLACE_BITS:
                after[name] = (budget - words, place + 1)
            elif (words or begin) and left[name] > 1:
                left[name] -= 1
                after[name] = (budget - words, 0)
        open_ = after
    return bands


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How often to take each document so that sources contribute by weight.

    ``docs`` needs the columns doc_id, text and source. Returns one row per row of
    ``docs``: ``doc``, the row as it was, and ``mix`` with its words (size), those of its
    source (source_size), the words wanted from the source (target) and how often the
    document is taken (times, 0 to ``max_repeats``).

    A source misses its target by ``TOLERANCE`` or by less than any document left. NULL is a source of
    its own. A NULL or empty text has no words. Rows equal in doc_id and text are taken
    equally often. An empty table gives an empty result. One row per source passes
    through the driver.
    """
    spark = docs.sparkSession
    parts = docs.select("source", _place(F.col("doc_id"), F.col("text")).alias("place"), n_words(F.col("text")).alias("size"))
    sizes = stage(parts, "sizes")
    totals = {row["source"]: row["size"] for row in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = targets(totals, weights, max_repeats)
    whole = {name: min(max_repeats, int(wanted[name] // size)) if size else 0 for name, size in totals.items()}
    rest = {name: wanted[name] - whole[name] * size for name, size in totals.items()}
    bands = _bands(sizes, rest, {name: TOLERANCE * target for name, target in wanted.items()}, {name: max_repeats - n for name, n in whole.items()})
    cells = [(name, size, wanted[name], whole[name]) for name, size in totals.items()] or [(None, 0, 0.0, 0)]
    plan = _table(spark, cells, "name string, source_size bigint, target double, whole int")
    taken = [(name, *band) for name, own in bands.items() for band in own] or [(None, 0, 0, 0.0)]
    extra = _table(spark, taken, "name string, begin bigint, end bigint, most double").groupBy("name").agg(F.collect_list(F.struct("begin", "end", "most")).alias("bands"))
    plan = plan.alias("p").join(extra.alias("e"), F.col("p.name").eqNullSafe(F.col("e.name")), "left").select("p.*", "bands")
    out = packed(docs, "source").join(F.broadcast(plan) if len(cells) <= 10_000 else plan, F.col("key_source").eqNullSafe(F.col("name")))
    place, size = _place(F.col("doc.doc_id"), F.col("doc.text")), n_words(F.col("doc.text"))
    out = out.select("doc", "source_size", "target", "whole", "bands", place.alias("place"), size.alias("size"))
    more = F.filter("bands", lambda b: (F.col("place") >= b["begin"]) & (F.col("place") < b["end"]) & (F.col("size") <= b["most"]))
    times = F.col("whole") + F.when(F.col("bands").isNotNull(), F.size(more)).otherwise(0)
    return out.select("doc", F.struct("size", "source_size", "target", times.alias("times")).alias("mix"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    taken = mix(docs).where("mix.times > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("mix.times"))).alias("turn")).select("doc.*")


def run_source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document and the words that the mix takes of it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mix(docs).select("doc.doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.times")).alias("taken"))
