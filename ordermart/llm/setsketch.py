"""Near-duplicate documents by the overlap of their word pairs, found through SetSketches.

A document is the set of its different pairs of neighbouring words. A SetSketch holds, for
each of many hash functions, the smallest hash of the set on an exponential scale. Registers
of similar sets are often equal, so documents that agree in all registers of some band are
candidates. The likelihood of two whole sketches tells which candidates can be similar
enough, and only those have their full sets compared.

A band may hold a large share of the corpus, so its members are never all paired with one
another. At first each meets one member of the largest group near it, another one in each
band, which joins most copies at once, whatever their number. In a small band that one member
meets all others and can leave, so a band of two is settled. In small bands that still hold
several groups, members of different groups then all meet, which settles those bands too: they
hold mostly strangers, and the more documents, the more of them. Large bands that still hold
several groups are split: of two similar sets, both have one of their shared pairs among their
rarest ones, so only members that share such a rare pair can be linked, and how far down
both have it bounds their overlap. Members that stand apart become hubs, which meet all the
others with the same rare pair and leave it. This goes on until all that are left belong to
one group, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.llm.frames import stage_by
from ordermart.llm.text import NOT_SPACE, mix, slices, words
from ordermart.operators.components import connected
from ordermart.session import stage
from ordermart.sources.tables import read_table

#: Documents are linked if they share this percentage of all their word pairs.
MIN_PERCENT = 80
#: At this overlap a band of 6 registers agrees in 26% of cases; that all 42 bands
#: differ happens three times in a million pairs. Shorter bands would also agree for
#: documents that share but one line.
BANDS, BAND_REGISTERS = 42, 6
REGISTERS = BANDS * BAND_REGISTERS
#: Registers count in powers of this base, which lets them fit into a byte.
BASE = 1.2
#: Values from here on down to a 10^20th are told apart.
LARGEST = 20.0
#: Candidates go if every sufficient overlap is less likely than the best one by this
#: factor's logarithm, which happens to a true link once in tens of millions.
DOUBT = 15.0
#: Members meet by chance in parts of about so many members of a band, first in so many of the bands.
PART, FIRST_BANDS = 16, 6
#: Hubs among the members with the same rare pair in the first round, and the factor to each later one.
MORE_HUBS = 32

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64))
_PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Sets are sketched together up to about this many word pairs, which fit the cache.
_BLOCK = 1 << 15


def word_pairs(hashes: np.ndarray) -> np.ndarray:
    """The different pairs of neighbouring words, ascending; a word alone is one item."""
    return np.unique(mix(hashes[:-1] * _PAIR + hashes[1:]) if len(hashes) > 1 else mix(hashes * _PAIR))


def text_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The set of each text; A-Z are lower-cased."""
    for part in slices(texts):
        hashes, bounds = words(part, NOT_SPACE)
        for first, end in zip(bounds[:-1], bounds[1:]):
            yield word_pairs(hashes[first:end])


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of registers for each set that is not empty.

    The smallest of n hashes between 0 and 1 is read as the smallest of n exponential
    values, and its power of ``BASE`` is kept.
    """
    least, at = np.empty((len(sets), REGISTERS), np.uint64), 0
    sizes = np.cumsum([0, *map(len, sets)])
    while at < len(sets):
        to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + _BLOCK, "right")) - 1)
        items, starts = np.concatenate(sets[at:to]), sizes[at:to] - sizes[at]
        for i in range(REGISTERS):
            least[at:to, i] = np.minimum.reduceat(items * _FACTORS[i] + _OFFSETS[i], starts)
        at = to
    smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-15))
    return np.clip(np.floor(1 - np.log(smallest / LARGEST) / np.log(BASE)), 0, 255).astype(np.uint8)


def can_be_similar(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sketches and sizes of two sets, row by row, allow an overlap of ``percent``.

    The registers of a that are larger, smaller and equal follow probabilities that depend
    on both sizes and the overlap. The best overlap is compared with the best sufficient one.
    """
    larger, smaller = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    overlap = np.append(np.arange(0, 100), 99.9)[None, :] / 100
    scale = (BASE - 1) / BASE

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.maximum(x, 0) * scale) / np.log(BASE), 1e-9, 1)

    more, less = chance(share - (1 - share) * overlap), chance(1 - share - share * overlap)
    equal = np.clip(1 - more - less, 1e-9, 1)
    likely = larger * np.log(more) + smaller * np.log(less) + (a.shape[1] - larger - smaller) * np.log(equal)
    return likely.max(1) - likely[:, overlap[0] >= percent / 100].max(1) <= DOUBT


def _sketch(texts: pa.Array) -> pa.Array:
    """Size, 128-bit digest and registers of each text's set; no digest if it is empty."""
    sets = list(text_sets(texts))
    full = np.array([len(s) > 0 for s in sets], np.bool_)
    registers = iter(sketches([s for s in sets if len(s)]))
    columns = {
        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
        "set_a": pa.array([s.sum().view(np.int64) for s in sets], pa.int64(), mask=~full),
        "set_b": pa.array([mix(s ^ _PAIR).sum().view(np.int64) for s in sets], pa.int64(), mask=~full),
        "registers": pa.array([next(registers).tobytes() if f else None for f in full], pa.binary()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _registers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _bands(sets: DataFrame, which: slice) -> DataFrame:
    """One row (band, id, label, size) for each chosen band of each set, a band being the hash of its registers."""
    numbers = np.arange(1, BANDS + 1, dtype=np.uint64)[which]

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                registers = _registers(batch.column(3)).reshape(-1, BANDS, BAND_REGISTERS)[:, which].astype(np.uint64)
                keys = reduce(lambda key, i: mix(key * _PAIR + registers[:, :, i]), range(BAND_REGISTERS), numbers)
                own = [pa.array(np.repeat(batch.column(i).to_numpy(), len(numbers))) for i in range(3)]
                yield pa.record_batch([pa.array(keys.ravel().view(np.int64)), *own], ["band", "id", "label", "size"])

    return sets.select("id", "label", "size", "registers").mapInArrow(bands, "band bigint, id bigint, label bigint, size bigint")


def _mixed(members: DataFrame) -> DataFrame:
    """The bands whose members belong to several groups."""
    labels = members.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most"))
    return stage(labels.where("least < most").select("band"), "bands")


def _similar(percent: int):
    def similar(a: pa.Array, b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        sizes = size_a.to_numpy(), size_b.to_numpy()
        return pa.array(can_be_similar(_registers(a), _registers(b), *sizes, percent) if len(a) else [], pa.bool_())

    return F.arrow_udf(similar, "boolean")


def _linked(percent: int):
    """Whether two full sets, as sorted lists, overlap by ``percent``."""

    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        found = []
        for x, y in zip(a, b):
            x, y = x.values.to_numpy(), y.values.to_numpy()
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(found, pa.bool_())

    return F.arrow_udf(linked, "boolean")


def _full_set(texts: pa.Array) -> pa.Array:
    return pa.array([np.sort(s.view(np.int64)) for s in text_sets(texts)], pa.list_(pa.int64()))


def _both(pairs: DataFrame, of: DataFrame) -> DataFrame:
    """``pairs`` with the columns of ``of`` for id, and for hub as ``hub_...``."""
    own = of.columns[1:]
    return pairs.join(of, "id").join(of.select(F.col("id").alias("hub"), *[F.col(c).alias(f"hub_{c}") for c in own]), "hub")


def _largest(members: DataFrame, *band: str) -> DataFrame:
    """For each band with several groups: its largest group as ``hub_label``, one member of
    it as ``hub``, and the number of all members as ``n``."""
    groups = members.groupBy(*band, "label").agg(F.count("*").alias("n"), F.min("id").alias("id"))
    largest = F.max(F.struct("n", "id", "label")).alias("of")
    bands = groups.groupBy(*band).agg(F.count("*").alias("groups"), F.sum("n").alias("n"), largest).where("groups > 1")
    return bands.select(*band, "n", F.col("of.id").alias("hub"), F.col("of.label").alias("hub_label"))


def _met_by_chance(members: DataFrame, bands: DataFrame) -> DataFrame:
    """Members and one of the largest group in the same part of their band."""
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / PART)).alias("part")
    parts = stage(members.join(bands, "band").select("band", part, "id", "label"), "bands")
    met = parts.join(_largest(parts, "band", "part"), ["band", "part"])
    return met.where("label != hub_label").select("id", "hub")


def _met_in_small(members: DataFrame, percent: int) -> DataFrame:
    """All members of different groups in the same band whose sizes allow an overlap of ``percent``."""
    hubs = members.select("band", *[F.col(c).alias(f"hub_{c}") for c in ("id", "label", "size")])
    enough = F.expr(f"100 * least(size, hub_size) >= {percent} * greatest(size, hub_size)")
    met = members.join(hubs, "band").where((F.col("hub_id") < F.col("id")) & (F.col("label") != F.col("hub_label")) & enough)
    return met.select("id", F.col("hub_id").alias("hub"))


def _with_rare_pairs(members: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The rarest word pairs of each member, as (pair, id, label, size, rest).

    Sets of a and b pairs must share ``percent / (100 + percent)`` of a + b. With all pairs in
    one order, the first that both share then has at least so many pairs from there on in both
    sets. ``rest`` is that number. Pairs of one member alone come first in the order and are
    only counted.
    """
    share = f"{percent} / {100 + percent}"
    partners = members.groupBy("band").agg(F.min("size").alias("least"))
    rows = members.join(partners, "band").groupBy("id", "label", "size").agg(F.min("least").alias("least"))
    rows = rows.withColumn("shared", F.expr(f"ceil({share} * (size + greatest(least, size * {percent} / 100)) - 1e-6)"))
    rows = stage(rows, "members")
    items = full.join(rows, "id", "left_semi").select("id", F.explode("items").alias("pair"))
    common = items.groupBy("pair").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = items.join(common, "pair").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("texts", "pair"))).alias("pairs"))
    found = rows.join(ordered, "id").withColumn("alone", F.col("size") - F.size("pairs"))
    rarest = F.slice("pairs", F.lit(1), F.greatest(F.lit(0), F.expr("size - shared + 1 - alone")).cast("int"))
    placed = found.select("id", "label", "size", "alone", F.posexplode(rarest).alias("at", "of"))
    return placed.select("of.pair", "id", "label", "size", F.expr("size - alone - at").alias("rest"))


def _next_hubs(members: DataFrame, groups: DataFrame, most: int) -> DataFrame:
    """Up to ``most`` members with each rare pair that stand outside of its largest group."""
    others = members.join(groups.select("pair", "hub_label"), "pair").where("label != hub_label").drop("hub_label")
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("pair").orderBy("id")))
    return ranked.where(F.col("rank") <= most).select("pair", *[F.col(c).alias(f"hub_{c}") for c in ("id", "label", "size", "rest")])


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Set size and group of every document.

    ``docs`` needs the columns doc_id (an integer) and text. Returns doc_id, n_shingles and
    component_id, the smallest doc_id that links of at least ``percent`` overlap reach.
    ``percent`` is 80 or more, which the bands are made for.

    Documents without words are linked with nothing and are groups of their own. Documents
    with equal sets are one member of a band. A row without a doc_id takes the group of its
    set and links nothing itself; its component_id is NULL if no other row has that set.
    Repeated rows are all returned, and an empty table gives an empty result.
    """
    if percent < MIN_PERCENT:
        raise ValueError(f"bands are made for an overlap of at least {MIN_PERCENT}%")
    kind = "n_shingles bigint, set_a bigint, set_b bigint, registers binary"
    found = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.arrow_udf(_sketch, kind)("text").alias("s"))
    prints = stage(found.select("doc_id", "s.*"), "sketches")
    named = prints.where("doc_id is not null and set_a is not null")
    classes = stage(
        named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers")),
        "sets",
    )
    first, rest = slice(0, FIRST_BANDS), slice(FIRST_BANDS, BANDS)
    single = classes.withColumn("label", F.col("id"))
    members = stage(_bands(single, first).join(_mixed(_bands(single, first)), "band", "left_semi"), "members")
    some = stage(members.select("id").distinct(), "candidates")
    others = _bands(single.join(some, "id", "left_anti"), rest).join(_mixed(_bands(single, rest)), "band", "left_semi")
    candidates = stage(some.union(others.select("id").distinct()), "candidates")
    sizes = stage_by(classes.select("id", "size", "registers").join(candidates, "id", "left_semi").repartition("id"), "id", "candidates")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(candidates, "id", "left_semi")
    full = stage_by(texts.dropDuplicates(["id"]).select("id", F.arrow_udf(_full_set, "array<bigint>")("text").alias("items")), "id", "candidates")

    def grouped(met: DataFrame, before: DataFrame | None = None) -> DataFrame:
        """Groups by the links among the rows (id, hub) that met, and by those of before."""
        pairs = stage(met.select(F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("hub")).distinct(), "pairs")
        likely = _both(pairs, sizes).where(_similar(percent)("registers", "hub_registers", "size", "hub_size"))
        linked = _both(likely.select("id", "hub"), full).where(_linked(percent)("items", "hub_items")).select("id", "hub")
        return connected(linked if before is None else linked.union(before)).select(F.col("node").alias("id"), "component")

    def relabelled(rows: DataFrame, groups: DataFrame) -> DataFrame:
        found = rows.drop("label").join(groups, "id", "left")
        return stage(found.withColumn("label", F.coalesce("component", "id")).drop("component"), "members")

    def still_open(members: DataFrame) -> DataFrame:
        return members.join(_mixed(members), "band", "left_semi")

    groups, left = None, []
    for which in (first, rest):
        if groups is not None:
            members = _bands(relabelled(sizes, groups), which)
            members = stage(still_open(members), "members")
        bands = stage(_largest(members, "band"), "bands")
        groups = grouped(_met_by_chance(members, bands), groups)
        done = bands.where(F.col("n") <= PART).select("band", F.col("hub").alias("id"))
        left.append(members.join(done, ["band", "id"], "left_anti"))
    members = stage(still_open(relabelled(left[0].unionByName(left[1]), groups)), "members")
    large = stage(members.groupBy("band").count().where(F.col("count") > PART).select("band"), "bands")
    groups = grouped(_met_in_small(members.join(large, "band", "left_anti"), percent), groups)
    members = still_open(relabelled(members.join(large, "band", "left_semi"), groups))
    members, most = stage(_with_rare_pairs(members, full, percent), "members"), MORE_HUBS
    while not (open_ := stage(_largest(members, "pair"), "members")).isEmpty():
        members = members.join(open_.select("pair"), "pair", "left_semi")
        hubs = stage(_next_hubs(members, open_, most), "hubs")
        enough = F.expr(f"{100 + percent} * least(rest, hub_rest) >= {percent} * (size + hub_size)")
        met = members.join(hubs, "pair").where((F.col("label") != F.col("hub_label")) & enough)
        groups = grouped(met.select("id", F.col("hub_id").alias("hub")), groups)
        members = relabelled(members.join(hubs.select("pair", F.col("hub_id").alias("id")), ["pair", "id"], "left_anti"), groups)
        most *= MORE_HUBS
    labels = classes.select("set_a", "set_b", "id")
    labels = stage(labels.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")), "groups")
    own = F.when(F.col("set_a").isNull(), F.col("doc_id"))
    joined = prints.join(labels.drop("id"), ["set_a", "set_b"], "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component", own).alias("component_id"))


def run_setsketch_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Set size and group of every document, and whether it is the one to keep of its group."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
