"""Even shards that keep linked documents together, by balanced label propagation.

Every document starts in a shard drawn from its id. In each round a group of linked
documents is pulled towards the shard with most of its members among those whose quota has room,
and leaves only shards that hold fewer of them. At the end every shard is filled to its exact quota: linked
documents stay first, and what is over goes to free places elsewhere.

Ranks within a shard come from counts of small, bounded parts, so a shard or a
group of any size is numbered by many tasks.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.session import shared_dir

#: Rows numbered by one task, about.
ROWS_PER_PART = 50_000
#: A shard with no more than this share of its quota free attracts no more groups.
SPARE = 0.05


def _numbered(rows: DataFrame, within: str, first: str, name: str, total: int) -> DataFrame:
    """``rows`` with a gapless 0-based rank per value of ``within``; rows where ``first`` is true lead."""
    parts = max(1, total // ROWS_PER_PART)
    rows = rows.withColumn("part", F.when(F.col(first), 0).otherwise(parts) + F.pmod(F.xxhash64("mark"), F.lit(parts)))
    counts = rows.groupBy(within, "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy(within).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(within, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy(within, "part").orderBy("mark", "id")) - 1
    return rows.withColumn("rank", rank).join(F.broadcast(starts) if parts <= 1000 else starts, [within, "part"]).withColumn(
        name, F.col("rank") + F.col("start")).drop("part", "rank", "start")


def _drawn(id_col: str, n_shards: int) -> Column:
    """The shard in which a document starts."""
    return F.pmod(F.xxhash64(id_col), F.lit(n_shards)).cast("int")


def _pulls(members: DataFrame, has_room: list[bool]) -> DataFrame:
    """(group, to, n, shard): the n members that a group has in ``shard`` are pulled to the shard with most of them.

    Shards with room go first. Shards that hold more members than the chosen one keep theirs.
    """
    votes = members.groupBy("group", "shard").agg(F.count("*").alias("n")).groupBy("group").agg(
        F.collect_list(F.struct("n", "shard")).alias("votes"))  # one entry per shard at most
    best = F.array_max(F.transform("votes", lambda v: F.struct(
        F.get(F.lit(has_room), v["shard"]).alias("open"), v["n"].alias("n"), v["shard"].alias("shard"))))
    return votes.withColumn("best", best).select("group", F.col("best.shard").alias("to"), F.inline(F.filter(
        "votes", lambda v: (v["shard"] != F.col("best.shard")) & (v["n"] <= F.col("best.n")))))


def balanced_shards(ids: DataFrame, links: DataFrame, n_shards: int = 24, rounds: int = 8) -> DataFrame:
    """(id, shard, slot) for every id of ``ids``; shard sizes differ by one row at most.

    ``ids`` has one column without NULLs; repeated ids count once. ``links`` has (id, group):
    documents of a group attract each other, and a document may be in several
    groups: it follows the smallest of them and attracts the documents of all. Rows of ``links`` with a NULL are ignored. Slots number a shard's rows
    from 0 without gaps. The rounds end early when nothing moves. No ids give no rows.
    """
    shared_dir(ids.sparkSession)
    ids = ids.toDF("id").distinct()
    links = links.toDF("id", "group").where("id is not null and group is not null").distinct()
    sizes = links.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    links = links.join(sizes, "group").checkpoint()
    total = ids.count()
    quota = total / n_shards
    # every link attracts partners; a document itself follows its smallest group
    state = links.groupBy("id").agg(F.min(F.struct("size", "group")).alias("own")).select(
        "id", "own.*", _drawn("id", n_shards).alias("shard"), F.lit(True).alias("moved")).checkpoint()
    for turn in range(rounds):
        # one row per shard reaches the driver; joins with such small tables would make every round's plan long
        held = state.groupBy("shard").agg(F.count("*").alias("n"), F.bool_or("moved").alias("moved")).collect()
        if not any(r["moved"] for r in held):
            break
        room = [quota] * n_shards
        for r in held:
            room[r["shard"]] -= r["n"]
        pulls = _pulls(links.join(state.select("id", "shard"), "id"), [r > 1 + SPARE * quota for r in room]).checkpoint()
        share = [0.0] * n_shards
        for r in pulls.groupBy("to").agg(F.sum("n").alias("wanted")).collect():
            share[r["to"]] = max(room[r["to"]], 0) / r["wanted"]
        # a group moves as a whole unless it alone would fill a good part of a shard
        mark = F.when(F.col("size") * 8 <= quota, F.xxhash64("group", F.lit(turn))).otherwise(F.xxhash64("id", F.lit(turn)))
        moves = F.coalesce(F.pmod(mark, F.lit(1 << 20)) < F.get(F.lit(share), "to") * (1 << 20), F.lit(False))
        state = state.drop("moved").join(pulls.drop("n"), ["group", "shard"], "left").select(
            "id", "size", "group", F.when(moves, F.col("to")).otherwise(F.col("shard")).alias("shard"), moves.alias("moved")).checkpoint()

    placed = ids.join(state, "id", "left").select(
        "id", F.coalesce("shard", _drawn("id", n_shards)).alias("shard"),
        F.col("group").isNotNull().alias("linked"), F.coalesce(F.xxhash64("group"), F.xxhash64("id")).alias("mark"))
    ranked = _numbered(placed, "shard", "linked", "slot", total // n_shards).checkpoint()
    held = {r["shard"]: r["count"] for r in ranked.groupBy("shard").count().collect()}
    quotas = [total // n_shards + (s < total % n_shards) for s in range(n_shards)]
    kept = [min(held.get(s, 0), q) for s, q in enumerate(quotas)]
    upto = list(accumulate(q - k for q, k in zip(quotas, kept)))
    stays = ranked.where(F.col("slot") < F.get(F.lit(quotas), "shard")).select("id", "shard", F.col("slot").cast("long").alias("slot"))
    over = _numbered(ranked.where(F.col("slot") >= F.get(F.lit(quotas), "shard")).select("id", "linked", "mark", F.lit(0).alias("all")),
                     "all", "linked", "place", total)
    # free places are numbered through all shards; the last one of a shard is the last slot of its quota
    filled = over.select("id", "place", F.size(F.filter(F.lit(upto), lambda last: last <= F.col("place"))).alias("shard")).select(
        "id", "shard", (F.col("place") - F.get(F.lit(upto), "shard") + F.get(F.lit(quotas), "shard")).cast("long").alias("slot"))
    return stays.union(filled)


def equal_text_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, group) that links documents of the same text; NULL and empty texts link nothing."""
    text = F.col(text_col).cast("string")
    return docs.where(F.octet_length(text) > 0).select(id_col, F.sha2(text.cast("binary"), 256).alias("group"))


def shared_line_links(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, group) that links the documents of every line that two or more hold, however many they are.

    Blank lines, NULL and empty texts link nothing.
    """
    lines = docs.select(F.col(id_col).alias("id"), F.explode(F.array_distinct(F.split(F.col(text_col).cast("string"), "\n"))).alias("line"))
    lines = lines.where(F.trim("line") != "").select("id", F.xxhash64("line").alias("group"))
    shared = lines.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    return lines.join(shared, "group").select("id", "group")


def shard_documents(docs: DataFrame, n_shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                    links: DataFrame | None = None) -> DataFrame:
    """``docs`` with the columns shard and slot; linked documents share a shard as far as it has room.

    ``links`` are as in ``balanced_shards``; without them, equal texts are linked.
    """
    links = equal_text_links(docs, id_col, text_col) if links is None else links
    found = balanced_shards(docs.select(id_col), links, n_shards)
    return docs.drop("shard", "slot").join(found.withColumnRenamed("id", id_col), id_col)
