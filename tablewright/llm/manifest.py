"""A Merkle manifest of a dataset: proves that every row is the one recorded.

Each row is a leaf, hashed from its fields.  The leaves of a group (say, a
language) are hashed together in runs, run by run and level by level, until one
hash is left; the groups' hashes are hashed together likewise.  All levels are
stored as node rows that know their parent.  A recursive query climbs from the
leaves to the root, collects the hashes beside the way and folds the hash of the
row as received into them: only an unchanged row folds to the root.

The leaves of one run climb together, since the way above them is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.llm.frames import stored
from tablewright.session import new_storage_root

#: The fields of a document that its leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: So many hashes are hashed together at a time.
RUN = 8
#: The tree above the groups' own trees, which are numbered from 0.
TOP = -1

CLIMB = """
WITH RECURSIVE climb AS (
  SELECT parent, place, hash, subroot, above, leaves FROM {starts}
  UNION ALL
  SELECT up.parent, up.place, up.hash,
         coalesce(climb.subroot, CASE WHEN up.id.tree = -1 THEN climb.hash END),
         concat(climb.above, substring(up.children, 1, 32 * climb.place), substring(up.children, 32 * climb.place + 33)),
         transform(climb.leaves, leaf -> named_struct(
           'key', leaf.key, 'own', leaf.own, 'beside', leaf.beside,
           'folded', unhex(sha2(lower(hex(concat(
             substring(up.children, 1, 32 * climb.place), leaf.folded, substring(up.children, 32 * climb.place + 33)))), 256))))
  FROM climb JOIN {nodes} AS up ON climb.parent = up.id
)
SELECT hash AS root, coalesce(subroot, hash) AS subroot, above, leaves FROM climb WHERE parent IS NULL
"""


def leaf_hash(fields: list[Column]) -> Column:
    """The SHA-256 of a row's fields, each written as its length in UTF-8 bytes,
    a colon and its value, or as a dash if it is NULL."""
    written = []
    for field in fields:
        value = field.cast("string")
        written.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*written), 256))


def _hashed(children: Column) -> Column:
    """The hash of hashes that follow each other, taken of their hex digits."""
    return F.unhex(F.sha2(F.lower(F.hex(children)), 256))


def in_order(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number all rows gaplessly from 0 in column ``name`` by the ``order``
    columns, NULL first.

    Ranges of rows are sorted and numbered apart, then moved by the sizes of the
    ranges before them, of which there are as many as partitions.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, 33)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    inside = F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    moved = ranged.withColumn("_part", part).join(F.broadcast(starts), "_part")
    return moved.withColumn(name, inside + F.col("_start")).drop("_part", "_start")


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.alias("tree"), level.alias("level"), place.alias("place"))


def levels(leaves: DataFrame, most: int) -> list[DataFrame]:
    """The levels of all trees above ``leaves`` (``tree, place, hash, left``),
    where ``left`` counts the nodes of the tree's level and ``most`` is the
    largest of these counts.  Nodes of the new levels also have ``children``,
    the hashes that they were made of."""
    found, below = [], leaves
    while most > 1:
        pairs = F.array_sort(F.collect_list(F.struct("place", "hash")))
        joined = F.aggregate(pairs, F.unhex(F.lit("")), lambda all, x: F.concat(all, x["hash"]))
        runs = below.where("left > 1").groupBy("tree", F.floor(F.col("place") / RUN).alias("place"))
        above = runs.agg(joined.alias("children"), F.ceil(F.max("left") / RUN).alias("left"))
        below = stored(above.withColumn("hash", _hashed(F.col("children"))))
        found.append(below)
        most = -(-most // RUN)
    return found


@contextmanager
def _unbounded_recursion(spark: SparkSession) -> Iterator[None]:
    """Lift Spark's limit on the rows of a recursive query."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def prove(
    docs: DataFrame,
    received: dict[str, Column] | None = None,
    fields: tuple[str, ...] = FIELDS,
    group: str = "lang",
    key: str = "doc_id",
) -> DataFrame:
    """Record ``docs`` in a manifest and check every row as received against it.

    ``received`` gives the fields whose values may have changed since, as columns
    over ``docs``.  Returns for each row its ``key`` and, as hex digits, ``leaf``
    (its recorded hash), ``subroot`` (its group's), ``root``, ``proof`` (the hash
    of all hashes beside its way to the root, from left to right and from the
    leaf up) and ``folded_root``, which the row as received leads to;
    ``verified`` tells whether that is the root.

    NULL is a value of its own, in fields, keys and groups.  Leaves are ordered
    by key; rows of one key by their hash.  Repeated rows are leaves of their
    own.  A single row is its own root, with nothing beside its way.  An empty
    table gives an empty result.
    """
    spark = docs.sparkSession
    column = {name: F.col(f"`{name}`") for name in {*fields, group, key}}
    own = leaf_hash([column[name] for name in fields])
    now = leaf_hash([(received or {}).get(name, column[name]) for name in fields]) if received else own
    leaves = docs.select(column[group].alias("group"), column[key].alias("key"), own.alias("hash"), now.alias("now"))
    leaves = stored(in_order(leaves, ["group", "key", "hash"], "at"))
    trees = leaves.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("left"))
    trees = stored(in_order(trees, ["group"], "tree"))
    size = trees.agg(F.max("left"), F.count("*")).first()

    placed = leaves.join(trees, leaves["group"].eqNullSafe(trees["group"]))
    placed = stored(placed.select("tree", (F.col("at") - F.col("first")).alias("place"), "left", "key", "hash", "now"))
    own_levels = levels(placed.select("tree", "place", "left", "hash"), size[0] or 0)
    nodes = [df.withColumn("level", F.lit(n + 1)) for n, df in enumerate(own_levels)]
    lone = placed.select("tree", "place", "left", "hash", F.lit(None).cast("binary").alias("children"), F.lit(0).alias("level"))
    nodes = reduce(DataFrame.unionByName, nodes, lone.where("left = 1"))
    subroots = nodes.where("left = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "hash", F.lit(size[1]).cast("long").alias("left")
    )
    top = [df.withColumn("level", F.lit(n + 1)) for n, df in enumerate(levels(subroots, size[1]))]
    nodes = reduce(DataFrame.unionByName, top, nodes)

    # a group's last node goes on to the top tree, where its place is the group's number
    last = (F.col("left") == 1) & (F.col("tree") != TOP)
    place = F.when(last, F.col("tree")).otherwise(F.col("place"))
    up = _node(
        F.when(last, F.lit(TOP).cast("long")).otherwise(F.col("tree")),
        F.when(last, F.lit(1)).otherwise(F.col("level") + 1),
        F.floor(place / RUN),
    )
    is_root = (F.col("left") == 1) & ((F.col("tree") == TOP) | F.lit(size[1] == 1))
    linked = nodes.select(
        _node(F.col("tree"), F.col("level"), F.col("place")).alias("id"),
        F.when(~is_root, up).alias("parent"),
        (place % RUN).cast("int").alias("place"),
        "hash",
        "children",
    )
    path = f"{new_storage_root(spark, 'manifest')}/nodes"
    linked.write.parquet(path)
    linked = spark.read.parquet(path)

    # the leaves of a run start together from the node above them
    alone = F.col("left") == 1
    run = placed.withColumn("id", _node(F.col("tree"), F.when(alone, 0).otherwise(1), F.floor(F.col("place") / RUN)))
    runs = run.groupBy("id").agg(F.collect_list(F.struct((F.col("place") % RUN).cast("int").alias("place"), "key", "hash", "now")).alias("run"))
    left = lambda x: F.substring("children", F.lit(1), 32 * x["place"])
    right = lambda x: F.substring("children", 32 * x["place"] + 33, F.lit(32 * RUN))
    none = F.unhex(F.lit(""))
    started = lambda x: F.struct(
        x["key"].alias("key"),
        x["hash"].alias("own"),
        F.coalesce(F.concat(left(x), right(x)), none).alias("beside"),
        F.coalesce(_hashed(F.concat(left(x), x["now"], right(x))), x["now"]).alias("folded"),
    )
    starts = runs.join(linked, "id").select(
        "parent", "place", "hash", F.lit(None).cast("binary").alias("subroot"), none.alias("above"), F.transform("run", started).alias("leaves")
    )
    with _unbounded_recursion(spark):
        climbed = stored(spark.sql(CLIMB, starts=stored(starts), nodes=linked))
    text = lambda name: F.lower(F.hex(name))
    return climbed.select("root", "subroot", "above", F.explode("leaves").alias("leaf")).select(
        F.col("leaf.key").alias(key),
        text("leaf.own").alias("leaf"),
        text("subroot").alias("subroot"),
        text("root").alias("root"),
        F.sha2(F.lower(F.hex(F.concat("leaf.beside", "above"))), 256).alias("proof"),
        text("leaf.folded").alias("folded_root"),
        (F.col("leaf.folded") == F.col("root")).alias("verified"),
    )
