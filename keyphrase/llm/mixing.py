"""Mix documents of several sources to target weights.

Documents are summed up by the set of sources they belong to. A min-cost flow routes the words of
each set to the quotas of its sources; a further copy of the same words costs more than the one
before, so nothing is repeated while unused words remain. Documents are then taken in a seeded
order until each set has given the words the flow asks for.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyphrase.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 12
BROADCAST_SETS = 50_000


def word_count(text: Column | str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.size(F.split(text, WORD, -1)) - 1, F.lit(0)).cast("long")


def capped_targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight; no source gets over ``most`` times its size.

    What a source can't take is shared again among the others, until none is above its limit.
    """
    targets, open_sources, left = {}, set(sizes), float(total)
    while open_sources:
        whole = sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if left * weights[s] / whole > most * sizes[s]}
        if not full:
            return targets | {s: left * weights[s] / whole for s in open_sources}
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route_words(sizes: dict[tuple, int], quotas: dict, most_copies: int) -> dict[tuple, int]:
    """Words that each set of sources gives, by min-cost flow from sets to source quotas.

    The n-th copy of a set's words costs n - 1 a word. Paths of least cost are filled first, which
    fills as much of the quotas as any routing can. A source that shares no documents with another
    has a single path, so it takes no part in the search.
    """
    sets = Counter(source for members in sizes for source in members)
    given = {m: min(quotas[m[0]], size * most_copies) for m, size in sizes.items() if len(m) == 1 and sets[m[0]] == 1}
    sizes = {members: size for members, size in sizes.items() if members not in given}
    quotas = {source: quota for source, quota in quotas.items() if (source,) not in given}
    arcs: list[list] = []  # from, to, room, cost; arc i ^ 1 is the way back of arc i

    def link(a, b, room: int, cost: int) -> None:
        arcs.extend(([a, b, room, cost], [b, a, 0, -cost]))

    for members, size in sizes.items():
        for copy in range(most_copies):
            link("all", (members,), size, copy)
        for source in members:
            link((members,), [source], size * most_copies, 0)
    for source, quota in quotas.items():
        link([source], "mix", quota, 0)
    name = {}
    for arc in arcs:
        arc[:2] = (name.setdefault(repr(x), len(name)) for x in arc[:2])
    while sizes:
        cost, by = {name["'all'"]: 0}, {}
        changed = True
        while changed:
            changed = False
            for i, (a, b, room, price) in enumerate(arcs):
                if room and a in cost and cost[a] + price < cost.get(b, 1 << 60):
                    cost[b], by[b], changed = cost[a] + price, i, True
        end = name.get("'mix'")
        if end not in cost:
            break
        path = []
        while end != name["'all'"]:
            path.append(by[end])
            end = arcs[by[end]][0]
        room = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= room
            arcs[i ^ 1][2] += room
    for members in sizes:
        node = name[repr((members,))]
        given[members] = sum(back[2] for there, back in zip(arcs[::2], arcs[1::2]) if there[1] == node)
    return given


def planned(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    """Rows of a plan with one for each set of sources, sent to all tasks if there are few enough."""
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= BROADCAST_SETS else table


def order_cuts(sized: DataFrame, wanted: dict[int, int]) -> dict[int, int]:
    """For each group, the place in the seeded order up to which documents add up to ``wanted``.

    ``sized`` has group, place (a 64-bit hash) and size. The cut is first narrowed to one of 4,096
    ranges of places and then to one of 4,096 parts of it, so that only a handful of documents
    have to be put in order, however many a group has.
    """
    spark = sized.sparkSession
    cuts = {group: -(1 << 63) for group in wanted}
    rest = {group: words for group, words in wanted.items() if words > 0}
    rows = sized.where("size > 0")
    for level in (1, 2, 3):
        if not rest:
            break
        left = planned(spark, list(rest.items()), "group int, wanted long")
        part = F.shiftright("place", 64 - level * BUCKET_BITS) if level < 3 else F.col("place")
        sums = rows.groupBy("group", part.alias("part")).agg(F.sum("size").alias("size"))
        upto = Window.partitionBy("group").orderBy("part")
        running = sums.join(left, "group").withColumn("upto", F.sum("size").over(upto))
        here = running.where("upto >= wanted and upto - size < wanted").collect()
        rest = {r["group"]: r["wanted"] - (r["upto"] - r["size"]) for r in here}
        if level < 3:
            chosen = planned(spark, [(r["group"], r["part"]) for r in here], "group int, part long")
            rows = rows.withColumn("part", part.cast("long")).join(chosen, ["group", "part"]).drop("part")
        else:
            cuts |= {r["group"]: r["part"] - (r["upto"] - r["wanted"] > r["size"] / 2) for r in here}
    return cuts


def mix_sources(
    docs: DataFrame,
    sources: Column,
    targets_of: Callable[[dict], dict],
    most_copies: int = 2,
    seed: int = 7,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Add ``size`` (words), ``copies`` (how often the mix takes the document) and ``taken``.

    ``sources`` is an array column: the sources a document belongs to, where null is a source of
    its own and a document of no source is never taken. ``targets_of`` gets the words of every
    source and returns the words wanted of each. Two more columns, ``source_sizes`` and
    ``targets``, hold these numbers for the document's sources in sorted order, null last.

    All rows and other columns stay; columns with the added names are replaced. Rows with the same
    key are taken together, and runs with the same seed agree. The sets of sources and their sums
    are held on the driver: their number is that of distinct memberships, not of documents.
    """
    spark = docs.sparkSession
    members = F.array_sort(F.array_distinct(sources))
    rows = docs.withColumns({"size": word_count(text)})
    place = F.xxhash64(F.lit(seed), F.col(key).cast("string"))
    slim = saved(rows.select(members.alias("members"), place.alias("place"), "size"), "mixing")
    sums = slim.groupBy("members").agg(F.sum("size").alias("size")).collect()
    sizes = {tuple(r["members"]): r["size"] for r in sums if r["members"]}
    by_source: dict = {}
    for pattern, size in sizes.items():
        for source in pattern:
            by_source[source] = by_source.get(source, 0) + size
    targets = targets_of(by_source)
    given = route_words(sizes, {s: round(t) for s, t in targets.items()}, most_copies)
    patterns = list(sizes)
    whole = {i: given[p] // sizes[p] if sizes[p] else 0 for i, p in enumerate(patterns)}
    numbered = planned(spark, [(i, list(p)) for i, p in enumerate(patterns)], "group int, members array<string>")
    grouped = slim.join(numbered, slim["members"].eqNullSafe(numbered["members"])).select("group", "place", "size")
    cuts = order_cuts(grouped, {i: given[p] - whole[i] * sizes[p] for i, p in enumerate(patterns)})
    plan = planned(
        spark, [(list(p), whole[i], cuts[i], [by_source[s] for s in p], [float(targets[s]) for s in p]) for i, p in enumerate(patterns)],
        "mix_members array<string>, mix_whole long, mix_cut long, source_sizes array<long>, targets array<double>",
    )
    joined = rows.drop("source_sizes", "targets").join(plan, members.eqNullSafe(F.col("mix_members")), "left")
    extra = (place <= F.col("mix_cut")) & (F.col("mix_whole") < most_copies)
    copies = F.coalesce(F.col("mix_whole") + extra.cast("long"), F.lit(0)).cast("long")
    return joined.withColumn("copies", copies).withColumn("taken", F.col("copies") * F.col("size")).drop(
        "mix_members", "mix_whole", "mix_cut"
    )


def weighted_targets(weights: Iterable[float], share: float, most: float) -> Callable[[dict], dict]:
    """Targets for :func:`mix_sources`: sources in code-point order, null last, get the weights in turn.

    Together they want ``share`` times all words, and none more than ``most`` times its own.
    """
    turn = list(weights)

    def targets(sizes: dict) -> dict:
        names = sorted(sizes, key=lambda s: (s is None, s or ""))
        by_name = {s: turn[i % len(turn)] for i, s in enumerate(names)}
        return capped_targets(sizes, by_name, share * sum(sizes.values()), most)

    return targets
