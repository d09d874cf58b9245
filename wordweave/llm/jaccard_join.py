"""Groups of near-duplicate texts: an exact Jaccard join on word shingles.

The texts and their shingles form a sparse incidence matrix; its product with its own
transpose holds every pair's overlap.  Only the part that can matter is multiplied:

* Texts with equal shingle sets are one class and take part once.
* Two linked texts share one of their first ``n - ceil(t * n) + 1`` shingles in any fixed
  order, so only these enter the product.  The order puts common shingles last, which keeps
  the columns short.
* Large columns are cut into blocks of bounded size, and a block only yields its spanning tree:
  the pairs that connect its classes over the shortest distances between their sketches.  Every
  class is also paired with the smallest class of its columns, which connects the
  blocks.  These links join nearly all copies of a text into one component, and the full
  product then runs only between different components, so a group of copies never yields
  all its pairs.
* Pairs are dropped as soon as their set sizes, their overlap so far, or parity sketches of
  the sets show that they differ in too many shingles.  The others are decided on their
  whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordweave.llm.components import connected_components
from wordweave.llm.shingles import shingle_sets
from wordweave.llm.text_batches import slices
from wordweave.session import materialize

# Shingles seen in this many texts count as common; at most COMMON_LIMIT of them are ranked.
# Both affect only the order of shingles, never the result.
COMMON_TEXTS = 10
COMMON_LIMIT = 500_000
# Repeats are counted over stretches of this many shingles.
COUNTED_SHINGLES = 1_000_000
# Columns expected to hold more than 2**13 classes are split into parts of about that size.
PART_BITS = 13
# Classes of one block, which are compared with each other; columns of up to three classes need no
# block, as the pairs with their ends are all there are.
BLOCK_CLASSES = 512
SMALL_COLUMN = 3
# Classes of a column that all others are compared with before the full product.
SAMPLE_CLASSES = 64
# Bits of the filter that picks the texts whose whole sets are needed (8 MB).
FILTER_BITS = 1 << 26

_TEXT, _COMMON = 0, 1
# A sketch has one parity bit for each remainder of the shingle hashes.
SKETCH_BITS = 1024
_SKETCH = [f"s{i}" for i in range(SKETCH_BITS // 64)]
_PROFILE = "kind int, doc_id long, n long, class long, " + ", ".join(f"{s} long" for s in _SKETCH)


# Texts profiled at a time.
PROFILE_ROWS = 1024


def _parity(shingles: np.ndarray) -> np.ndarray:
    """For each remainder of the shingle hashes, whether an odd number of shingles has it."""
    counts = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _packed(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash.  That different shingles of two sets of sizes n and m agree in
    them has a probability of about ``n * m / 2**48``."""
    return np.ascontiguousarray(shingles, "<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _unpacked(members: pa.Buffer) -> np.ndarray:
    out = np.zeros((len(members) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(members, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _class_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _repeats(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Shingles found in two or more of the given sets, with their counts."""
    shingle, n = np.unique(np.concatenate(sets), return_counts=True)
    return shingle[n > 1].view(np.int64), n[n > 1]


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per text with its set's size, class and sketch, and rows for repeated shingles."""

    def common(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingle, n = _repeats(sets)
        empty = pa.nulls(len(n), pa.int64())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(n), _COMMON, np.int32)), empty, pa.array(n.astype(np.int64)), pa.array(shingle), *[empty] * len(_SKETCH)],
            names,
        )

    names = ["kind", "doc_id", "n", "class", *_SKETCH]
    held: list[np.ndarray] = []
    size = 0
    for batch in slices(batches, max_rows=PROFILE_ROWS):
        sets = list(shingle_sets(batch.column("text").to_pylist()))
        sketch = np.stack([_parity(s) for s in sets])
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(sets), _TEXT, np.int32)),
                batch.column("doc_id"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_class_id(s) if len(s) else None for s in sets], pa.int64()),
                *(pa.array(np.ascontiguousarray(column)) for column in sketch.T),
            ],
            names,
        )
        held += [s for s in sets if len(s)]
        size += sum(map(len, sets))
        if size > COUNTED_SHINGLES:
            yield common(held)
            held, size = [], 0
    if held:
        yield common(held)


def _prefixes(texts: DataFrame, common: tuple[np.ndarray, np.ndarray], percent: int) -> DataFrame:
    """``(shingle, part, class, n)``: the shingles of each class that enter the product."""
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, level = shared.value
        done: set[int] = set()
        for batch in slices(batches):
            shingles, parts, classes, sizes = [], [], [], []
            for s in shingle_sets(batch.column("text").to_pylist()):
                if not len(s) or (own := _class_id(s)) in done:
                    continue
                done.add(own)
                first = len(s) - -(-percent * len(s) // 100) + 1
                part = np.zeros(first, np.int32)
                if len(ranked):
                    at = np.minimum(np.searchsorted(ranked, s), len(ranked) - 1)
                    levels = np.where(ranked[at] == s, level[at], 0)
                    if levels.any():
                        order = np.argsort(levels, kind="stable")[:first]
                        s, split = s[order], np.maximum(levels[order] - PART_BITS, 0)
                        # Part 0 is an unsplit column.
                        mask = (np.int64(1) << split.astype(np.int64)) - 1
                        part = np.where(split > 0, (np.int64(own) & mask) + 1, 0).astype(np.int32)
                shingles.append(s[:first])
                parts.append(part)
                classes.append(own)
                sizes.append(first)
            if classes:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(shingles).view(np.int64)),
                        pa.array(np.concatenate(parts)),
                        pa.array(np.repeat(np.array(classes, np.int64), sizes)),
                    ],
                    ["shingle", "part", "class"],
                )

    return texts.mapInArrow(select, "shingle long, part int, class long")


def _whole_sets(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(class, members)``: the whole shingle set of each class that occurs in ``pairs``.

    The wanted classes are marked in a filter of fixed size that is shipped to the tasks
    reading the texts; a class marked by chance only adds an unused row.
    """
    bit = F.pmod("class", F.lit(FILTER_BITS)) + 1
    marks = pairs.select(F.explode(F.array("a", "b")).alias("class")).select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in marks.collect():
        start = (row.bucket - 1) * len(row.bits)
        wanted[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    shared = texts.sparkSession.sparkContext.broadcast(wanted)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, done = shared.value, set()
        for batch in slices(batches):
            found = {}
            for s in shingle_sets(batch.column("text").to_pylist()):
                if len(s) and (own := _class_id(s)) not in done:
                    place = own % FILTER_BITS
                    if marked[place >> 3] >> (place & 7) & 1:
                        done.add(own)
                        found[own] = _packed(s)
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())], ["class", "members"])

    return texts.mapInArrow(select, "class long, members binary").groupBy("class").agg(F.first("members").alias("members"))


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of the intersections of two columns of packed shingle sets, a few sets at a time."""
    for batch in slices(batches, column="x", max_bytes=1 << 20):
        sizes = []
        for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
            both = np.sort(np.concatenate([_unpacked(x.as_buffer()), _unpacked(y.as_buffer())]), kind="stable")
            sizes.append(int((both[1:] == both[:-1]).sum()))
        columns = ["a", "b", "total"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, columns), pa.array(sizes, pa.int64())], [*columns, "both"])


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether two sketched sets can be similar enough.

    Sets of sizes n and m with d shingles in only one of them have similarity
    (n + m - d) / (n + m + d).  Both |n - m| and the number of differing parity bits are
    lower bounds of d.
    """
    total = F.col(f"{x}.n") + F.col(f"{y}.n")
    bits = sum((F.bit_count(F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}"))) for s in _SKETCH), F.lit(0))
    differing = F.greatest(bits.cast("long"), F.abs(F.col(f"{x}.n") - F.col(f"{y}.n")))
    return (100 - percent) * total >= (100 + percent) * differing


def spanning_pairs(sketches: np.ndarray, sizes: np.ndarray, limit: float = np.inf) -> list[tuple[int, int]]:
    """The pairs of rows that connect all rows over the shortest distances between their sketches.

    The distance is the share of shingles, among those of both sets, known to be in one only.
    Pairs at more than ``limit`` are left out.
    """
    nearest = np.full(len(sizes), np.inf)
    partner = np.zeros(len(sizes), np.int64)
    outside = np.ones(len(sizes), bool)
    pairs, last = [], 0
    outside[0] = False
    for _ in range(len(sizes) - 1):
        differing = np.bitwise_count(sketches ^ sketches[last]).sum(axis=1, dtype=np.int64)
        distance = np.maximum(differing, np.abs(sizes - sizes[last])) / (sizes + sizes[last])
        closer = distance < nearest
        nearest[closer], partner[closer] = distance[closer], last
        last = int(np.argmin(np.where(outside, nearest, np.inf)))
        outside[last] = False
        if nearest[last] <= limit:
            pairs.append((int(partner[last]), last))
    return pairs


def _block_pairs(columns: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """``(p, q)``: the spanning trees of all blocks.  Each class enters the largest of its columns."""

    # The largest distance of linked sets, see _may_link.
    limit = (100 - percent) / (100 + percent) + 1e-9


    def span(rows: pa.Table) -> pa.Table:
        classes, sizes = rows.column("class").to_numpy(), rows.column("n").to_numpy()
        sketches = np.stack([rows.column(s).to_numpy() for s in _SKETCH], axis=1)
        first, second = np.array(spanning_pairs(sketches, sizes, limit), np.int64).reshape(-1, 2).T
        return pa.table({"p": classes[first], "q": classes[second]})

    chosen = columns.where(F.col("size") > SMALL_COLUMN).groupBy("class").agg(F.max(F.struct("size", "shingle", "part")).alias("column"))
    block = F.pmod(F.xxhash64("class"), F.ceil(F.col("column.size") / BLOCK_CLASSES))
    dealt = chosen.select("class", "column.shingle", "column.part", block.alias("block"))
    return dealt.join(profiles, "class").groupBy("shingle", "part", "block").applyInArrow(span, "p long, q long")


def _linked(texts: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate pairs ``(a, b, total)`` whose whole sets are similar enough."""
    pairs = materialize(pairs.select("a", "b", "total"), "candidate-pairs")
    sets = _whole_sets(texts, pairs)
    left = sets.select(F.col("class").alias("a"), F.col("members").alias("x"))
    right = sets.select(F.col("class").alias("b"), F.col("members").alias("y"))
    counted = pairs.join(left, "a").join(right, "b").select("a", "b", "total", "x", "y").mapInArrow(_overlaps, "a long, b long, total long, both long")
    return counted.where(100 * F.col("both") >= percent * (F.col("total") - F.col("both"))).select("a", "b")


def _open_cells(large: DataFrame, joined: DataFrame, profiles: DataFrame, sampled: bool) -> DataFrame:
    """The columns that still hold several components: each class with its component and profile.

    If ``sampled``, only columns of more than SAMPLE_CLASSES classes.
    """
    labelled = large.join(joined.withColumnRenamed("node", "class"), "class", "left").withColumn("component", F.coalesce("component", "class"))
    labelled = materialize(labelled, "labelled-shingles")
    several = labelled.groupBy("shingle").agg(F.count("*").alias("size"), F.min("component").alias("c"), F.max("component").alias("d"))
    several = several.where((F.col("c") != F.col("d")) & (F.col("size") > (SAMPLE_CLASSES if sampled else 1)))
    return materialize(labelled.join(several.select("shingle", "size"), "shingle").join(profiles, "class"), "open-shingles")


def _product(cells: DataFrame, percent: int, sampled: bool) -> DataFrame:
    """``(a, b, total)``: pairs from different components that share a column and may be linked.

    If ``sampled``, only pairs with one of about SAMPLE_CLASSES classes of each column.
    """
    x, y, apart = cells.alias("x"), cells.alias("y"), F.col("x.component") < F.col("y.component")
    if sampled:
        # Rounded sizes, so that columns with about the same classes choose the same ones.
        chosen = lambda side: F.pmod(F.xxhash64(f"{side}.class"), F.pow(F.lit(2), F.ceil(F.log2(f"{side}.size"))).cast("long")) < SAMPLE_CLASSES
        y = y.where(chosen("y"))
        # Of two chosen classes, each is the other's partner: one order is enough.
        apart = (F.col("x.component") != F.col("y.component")) & (~chosen("x") | (F.col("x.class") < F.col("y.class")))
    pairs = (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart & _may_link("x", "y", percent))
        .select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b"), "x.n", F.col("y.n").alias("m"), F.least("x.few", "y.few").alias("few"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"), F.max(F.col("n") + F.col("m")).alias("total"), F.max(F.greatest("n", "m")).alias("larger"), F.max("few").alias("few"))
    )
    # Beyond the shared leading shingles, at most those in small columns and the rest of the larger
    # set can overlap.  A sample doesn't count all shared ones.
    most = F.col("shared") + F.col("few") + F.ceil(percent * F.col("larger") / 100) - 1
    return pairs if sampled else pairs.where((100 + percent) * most >= percent * F.col("total"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row.

    Two texts are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets of
    five-word shingles; a component holds all texts that links connect and is named by its
    smallest id.  Null texts and texts without words have no shingles, link to nothing and
    are their own component.  Repeated rows fall into one component; an empty table gives an
    empty result.  Other columns are not used.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    profile = materialize(texts.mapInArrow(_profile, _PROFILE), "shingle-profiles")
    rows = profile.where(F.col("kind") == _TEXT)
    classes = rows.where("n > 0").groupBy("class").agg(*(F.max(c).alias(c) for c in ("n", *_SKETCH)))

    repeated = profile.where(F.col("kind") == _COMMON).groupBy("class").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON_TEXTS)
    table = repeated.orderBy(F.desc("n"), "class").limit(COMMON_LIMIT).toArrow()
    shingle = table.column("class").to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    level = np.log2(np.maximum(table.column("n").to_numpy(), 1)).astype(np.int32) + 1

    part = Window.partitionBy("shingle", "part")
    columns = (
        _prefixes(texts, (shingle[order], level[order]), percent)
        .withColumn("low", F.min("class").over(part))
        .withColumn("high", F.max("class").over(part))
        .withColumn("size", F.count("*").over(part))
        .where("low <> high or part > 0")
    )
    columns = materialize(columns, "shared-shingles")

    # Each class with its neighbours in a block and with its column's smallest class, which in a
    # split column are paired with each other.  In a small column, the pairs with its smallest
    # and largest class are all there are, so it is done.
    small = (F.col("size") <= SMALL_COLUMN) & (F.col("part") == 0)
    ends = columns.select("shingle", "low").distinct()
    across = ends.join(ends.groupBy("shingle").agg(F.min("low").alias("first")), "shingle").select(F.col("low").alias("p"), F.col("first").alias("q"))
    star = columns.select(F.col("class").alias("p"), F.explode(F.when(small, F.array("low", "high")).otherwise(F.array("low"))).alias("q")).unionByName(across).unionByName(_block_pairs(columns, classes, percent))
    star = star.where("p <> q").select(F.least("p", "q").alias("a"), F.greatest("p", "q").alias("b")).distinct()
    candidates = (
        star.join(classes.alias("x"), F.col("a") == F.col("x.class"))
        .join(classes.alias("y"), F.col("b") == F.col("y.class"))
        .where(_may_link("x", "y", percent))
        .select("a", "b", (F.col("x.n") + F.col("y.n")).alias("total"))
    )
    joined = connected_components(_linked(texts, candidates, percent))

    # The rest of the product.  Comparing with a sample of each column first connects most copies
    # that are still apart, so that all pairs are listed for few of them only.
    large = materialize(columns.where(~small).select("shingle", "class").distinct(), "large-columns")
    few = columns.where(small).groupBy("class").agg(F.count("*").alias("few"))
    profiles = classes.join(few, "class", "left").withColumn("few", F.coalesce("few", F.lit(0)))
    for sampled in (True, False):
        pairs = _product(_open_cells(large, joined, profiles, sampled), percent, sampled)
        stars = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
        joined = connected_components(stars.unionByName(_linked(texts, pairs, percent)))

    # The smallest ids are found for classes first, as one class or group may hold many of the rows.
    ids = rows.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("smallest"))
    named = materialize(ids.join(joined.withColumnRenamed("node", "class"), "class"), "named-classes")
    named = named.select("class", "component").join(named.groupBy("component").agg(F.min("smallest").alias("group_id")), "component")
    ids = ids.join(named, "class", "left").select("class", F.coalesce("group_id", "smallest").alias("group_id"))
    return rows.join(ids, "class", "left").select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("group_id", "doc_id").alias("component_id"))
