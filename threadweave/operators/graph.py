"""The co-comment graph.

Two users are fellows when they commented on the same post; the weight of the
pair is the number of distinct posts both commented on. Building it is a
self-join of the (post, user) memberships on the post, so memberships are
made distinct *before* the join (the join is quadratic in a post's commenters,
the distinct is linear), and the ``user1 < user2`` condition inside the join
both drops self pairs and emits each unordered pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadweave.operators.numbering import dense_number
from threadweave.operators.skew import DEFAULT_BLOCK_ROWS, join_in_cells, join_partitions, pairs_in_cells, spread_join
from threadweave.session import materialize

# Pairs that one task of :func:`edges_by_user` counts and sorts in memory.
PAIRS_PER_TASK = 8_000_000


def post_author_pairs(comments: DataFrame, post: str = "url", user: str = "author") -> DataFrame:
    """The bipartite post-user relation, one row per comment (repeats kept)."""
    return comments.select(F.col(post).alias("url"), F.col(user).alias("author"))


def memberships(comments: DataFrame, post: str = "url", user: str = "author",
                keys: tuple[str, ...] = (), time: str | None = "created_utc") -> DataFrame:
    """Distinct (post, user) memberships, with the first comment time and the
    number of comment rows behind each. ``keys`` adds grouping columns such as
    ``year_month``; pass ``time=None`` when the input has no time column."""
    aggs = [F.count(F.lit(1)).alias("n_comments")]
    if time:
        aggs.insert(0, F.min(time).alias("first_utc"))
    return (comments.groupBy(*keys, F.col(post).alias("url"), F.col(user).alias("author"))
            .agg(*aggs))


def co_comment_pairs(members: DataFrame, keys: tuple[str, ...] = (),
                     block_rows: int | None = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(keys..., url, user1, user2): every unordered pair of distinct users
    with a membership on the same post, ``user1 < user2`` in binary order.

    Input must already be distinct per (keys, url, author). Hot posts are cut
    into blocks by :func:`spread_join`, so a thread with ``c`` commenters
    produces its ``c(c-1)/2`` pairs across many tasks.
    """
    on = [*keys, "url"]
    left = members.select(*on, F.col("author").alias("user1"))
    right = members.select(*on, F.col("author").alias("user2"))
    joined = spread_join(left, right, on, ["user1"], ["user2"], block_rows)
    return joined.where(F.col("user1") < F.col("user2")).select(*on, "user1", "user2")


def edge_weights(pairs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Count common posts per pair: (keys..., user1, user2, weight).

    A hash aggregate with map-side partial counts, so a hot post's pairs are
    combined before the shuffle.
    """
    return pairs.groupBy(*keys, "user1", "user2").agg(F.count(F.lit(1)).alias("weight"))


def co_comment_edges(members: DataFrame, keys: tuple[str, ...] = (),
                     block_rows: int | None = DEFAULT_BLOCK_ROWS, groups: int | None = None) -> DataFrame:
    """Weighted undirected graph, one row per pair with ``user1 < user2``. Pairs are
    counted where they arise, see :func:`pairs_in_cells`; they are never shuffled.
    With a number of ``groups``, edges keep their ``cell``."""
    if block_rows is None:
        return edge_weights(co_comment_pairs(members, keys, block_rows), keys)
    edges = edge_weights(pairs_in_cells(members, [*keys, "url"], "author", list(keys), block_rows, groups=groups), ("cell", *keys))
    return edges if groups else edges.drop("cell")


def symmetrize(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Emit every undirected edge in both directions, in one pass (no union
    and no second scan of the input)."""
    both = F.array(
        F.struct(F.col("user1").alias("u"), F.col("user2").alias("v"), F.col(weight).alias("w")),
        F.struct(F.col("user2").alias("u"), F.col("user1").alias("v"), F.col(weight).alias("w")))
    return (edges.select(F.inline(both))
            .select(F.col("u").alias("user1"), F.col("v").alias("user2"), F.col("w").alias(weight)))


def edges_by_user(members: DataFrame, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """(user1, user2, weight): the graph in both directions. A user's edges are in one
    partition, heaviest first, then by name. ``members`` must be distinct per (url, author).

    Edges arise in the task where they stay: each task owns some users and gets the member
    lists of their posts. In place of names, lists have numbers in the order of the names."""
    users = dense_number(members.select(F.col("author").alias("name")).distinct(), [F.col("name")], "id")
    numbers = members.select("url", F.col("author").alias("name")).join(users, "name")
    posts = materialize(numbers.groupBy("url").agg(F.sort_array(F.collect_list(F.col("id").cast("int"))).alias("others"))
                        .where(F.size("others") > 1).select("others"))
    pairs = posts.agg(F.sum(F.size("others").cast("double") * (F.size("others") - 1))).first()[0]
    n = join_partitions(members.sparkSession, pairs or 0.0, pairs_per_task)
    owners = F.array_distinct(F.transform("others", lambda user: user % n))
    met = (posts.select("others", F.explode(owners).alias("cell")).repartitionById(n, F.col("cell"))
           .select("cell", "others", F.explode(F.filter("others", lambda user: user % n == F.col("cell"))).alias("a"))
           .select("cell", "a", F.explode("others").alias("b")).where("a <> b"))
    edges = met.groupBy("cell", "a", "b").agg(F.count(F.lit(1)).alias("weight"))
    # Every task gets all names, without a detour through the driver.
    names = users.select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("cell"), F.col("id").cast("int").alias("id"), "name")
    names = names.repartitionById(n, F.col("cell")).hint("shuffle_hash")
    for column, name in (("a", "user1"), ("b", "user2")):
        edges = edges.join(names.select("cell", F.col("id").alias(column), F.col("name").alias(name)), ["cell", column])
    return edges.sortWithinPartitions("a", F.col("weight").desc(), "b").select("user1", "user2", "weight")


def top_neighbors(sym_edges: DataFrame, k: int = 6, weight: str = "weight") -> DataFrame:
    """Each user's ``k`` heaviest fellows: (user, rank, fellow, weight).

    Ties go to the smaller name. The row-number filter is planned as a
    window group limit, so each map task keeps only its own top ``k`` per
    user before the shuffle and a user with a huge fellow list stays cheap.
    """
    w = Window.partitionBy("user1").orderBy(F.col(weight).desc(), F.col("user2"))
    ranked = sym_edges.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("user1").alias("user"), F.col("rank").cast("bigint").alias("rank"),
                         F.col("user2").alias("fellow"), F.col(weight).alias("weight"))


def cold_start_users(names: DataFrame, members: DataFrame, name: str = "user_name") -> DataFrame:
    """Names with no fellow, matched exactly. A user has a fellow exactly when one
    of their posts has two members, so no pairs are needed. ``members`` must be
    distinct per (url, author)."""
    shared = members.groupBy("url").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("url")
    theirs = members.select("url", F.col("author").alias(name)).join(names.select(name).distinct(), name, "left_semi")
    return names.join(theirs.join(shared, "url", "left_semi").select(name), name, "left_anti")


def component_edges(members: DataFrame) -> DataFrame:
    """(author, first_author): each post's members linked to its smallest one.
    These connect the same users as all pairs of the post, in linear size."""
    first = members.groupBy("url").agg(F.min("author").alias("first_author"))
    return (members.join(first, "url").where(F.col("author") != F.col("first_author"))
            .select("author", "first_author").distinct())


def merge_layers(batch_edges: DataFrame, rt_edges: DataFrame) -> DataFrame:
    """Add batch and realtime weights per pair; a missing side counts 0.

    Both inputs are (user1, user2, weight) with ``user1 < user2``, each pair once. A
    union and one aggregate, so neither side is broadcast and both scale. Where both
    have the ``cell`` of :func:`pairs_in_cells`, a pair's weights are in one task already.
    """
    zero = F.lit(0).cast("bigint")
    if "cell" in batch_edges.columns and "cell" in rt_edges.columns:
        merged = (batch_edges.withColumnRenamed("weight", "batch_weight").join(rt_edges, ["cell", "user1", "user2"], "full")
                  .select("user1", "user2", F.coalesce("batch_weight", zero).alias("batch_weight"),
                          F.coalesce("rt_weight", zero).alias("rt_weight")))
    else:
        b = batch_edges.select("user1", "user2", F.col("weight").alias("batch_weight"), zero.alias("rt_weight"))
        r = rt_edges.select("user1", "user2", zero.alias("batch_weight"), F.col("rt_weight").cast("bigint").alias("rt_weight"))
        merged = (b.unionByName(r).groupBy("user1", "user2")
                  .agg(F.sum("batch_weight").alias("batch_weight"), F.sum("rt_weight").alias("rt_weight")))
    return merged.withColumn("weight", F.col("batch_weight") + F.col("rt_weight"))


def incident_edges(members: DataFrame, users: DataFrame, name: str = "user_name",
                   block_rows: int | None = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """(user1, user2, weight) for every fellow ``user2`` of each given user
    ``user1``: the rows of the symmetric graph whose first column is one of
    ``users``, computed without building the rest of the graph. Only the
    given users' memberships are joined to the post's other commenters, so
    the pair work is proportional to those users' posts."""
    wanted = users.select(F.col(name).alias("author")).distinct()
    left = members.join(wanted, "author", "left_semi").select("url", F.col("author").alias("user1"))
    right = members.select("url", F.col("author").alias("user2"))
    if block_rows is None:
        pairs = left.join(right, "url").withColumn("cell", F.lit(0))
    else:
        pairs = join_in_cells(left, right, ["url"], "user1", "user2", block_rows)
    return (pairs.where(F.col("user1") != F.col("user2"))
            .groupBy("cell", "user1", "user2").agg(F.count(F.lit(1)).alias("weight")).drop("cell"))
