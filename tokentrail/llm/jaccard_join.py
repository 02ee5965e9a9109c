"""The exact Jaccard self-join of documents on word shingles, and the groups that its links form.

1. Documents with equal sets collapse into one set.
2. Each set posts its rarest tokens. In a token's list, the sets whose sizes and positions allow a
   link are sent to an anchor, the lowest among them; near copies mostly agree on it.
3. Only those sets' texts are fetched. Where an anchor has a crowd of them, `circles` settles those
   that lie close together, at a cost linear in their number.
4. The pairs that remain open are cut into tiles of bounded size, which `set_skipping` joins.
5. Circles and tiles report each set's number of links and its local component, never pairs.
   Connected components merge these.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl2,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tokentrail.llm.arrays import (
    Batches,
    lengths_to_offsets,
    find_run_offsets,
    rebatch_by_group,
)
from tokentrail.llm.circles import (
    CliqueTopology,
    Shape,
    StarTopology,
    assign_pivot_clusters,
)
from tokentrail.llm.rows import lane, repeat_rows, row_key, with_group_totals
from tokentrail.llm.runtime import (
    map_batches,
    pack_other_columns,
    store,
    with_text_columns,
)
from tokentrail.llm.set_skipping import (
    Tile,
    max_candidate_size,
    prefix_length,
    min_candidate_size,
)
from tokentrail.llm.shingles import fit_shingler
from tokentrail.operators.graph import connected_components

# A set is known by its first document, so the lowest node of a component names the one that stays.
NODE_TYPE = "struct<no_id boolean, doc_id long, content long, row long>"
ANCHOR_COLUMNS = ["anchor", "row", "position"]
RESULT_COLUMNS = ["n_shingles", "component_id", "n_links", "kept"]
NO_CLUSTER = -1

# Each side of a tile has about so many sets or shingles at most.
TILE_SETS, TILE_SHINGLES = 1024, 500_000

# A token is hot if so many of a sample of one set in `HOT_SAMPLING` post it. The hottest
# `HOT_TOKENS` get their anchor from that sample, so their lists are never gathered.
HOT_POSTINGS = 16
HOT_SAMPLING = 64
HOT_TOKENS = 100_000


def _prefix_extension_length(size):
    """A set posts so many tokens from the end of its prefix on.

    Similar sets then share not one but several posted tokens, which chance seldom brings about.
    """
    return size // 50 + 2


def _build_set_profiles(
    docs: DataFrame, shingler: Broadcast, percent: int
) -> DataFrame:
    """Each document's set as its digest, its size and the tokens it posts."""

    def profile(texts: pa.Array) -> list:
        sets = shingler.value.sets(texts)
        sizes = np.array([len(tokens) for tokens in sets])
        posted = np.minimum(
            prefix_length(sizes, percent) + _prefix_extension_length(sizes) - 1, sizes
        )
        leading = [tokens[:count] for tokens, count in zip(sets, posted, strict=True)]
        smallest = min_candidate_size(sizes, percent)
        return [
            pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            sizes.astype(np.int32),
            prefix_length(sizes, percent),
            np.minimum(_prefix_extension_length(smallest), smallest),
            pa.ListArray.from_arrays(
                lengths_to_offsets(posted), np.concatenate(leading)
            ),
        ]

    node = struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("content"),
        monotonically_increasing_id().alias("row"),
    )
    carried = pack_other_columns(docs, "text", *RESULT_COLUMNS)
    rows = docs.select(carried.alias("carried"), node.alias("node"), "text")
    schema = (
        "digest binary, size int, prefix long, least_matches long, posted array<long>"
    )
    return with_text_columns(rows, profile, schema).drop("text")


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    alike = (
        F.first(name).alias(name)
        for name in ("size", "prefix", "least_matches", "posted")
    )
    return (
        profiles.filter(col("size") > 0)
        .groupBy("digest")
        .agg(
            F.min("node").alias("node"),
            F.count("*").alias("copies"),
            collect_set(lane(profiles, "node.row")).alias("lanes"),
            *alike,
        )
        .withColumn("row", col("node.row"))
    )


def _anchor_posting_lists(postings: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Of whole lists in ascending size, the postings that may have a partner, with their anchor.

    A posting reaches the sizes up to that of its largest possible partner. Postings are chained
    into runs by their reach, so two that reach each other lie in one run.
    """
    rows, positions = postings["row"].to_numpy(), postings["position"].to_numpy()
    sizes = postings["size"].to_numpy().astype(np.int64)
    overlap = np.minimum(
        sizes - positions + _prefix_extension_length(sizes * 100 // percent) - 1, sizes
    )
    lists = find_run_offsets(postings["token"].to_numpy())
    # With the list's number above them, sizes of different lists are out of each other's reach.
    above = np.arange(len(lists) - 1).repeat(np.diff(lists)) << 40
    reach = above + max_candidate_size(sizes, overlap, percent)
    sizes = above + sizes

    reached = np.append(False, np.maximum.accumulate(reach)[:-1] >= sizes[1:])
    runs = np.cumsum(~reached) - 1
    has_smaller = reached & (reach >= sizes[~reached][runs])
    has_larger = np.append(reach[:-1] >= sizes[1:], False)
    rows, positions, runs = (
        part[has_smaller | has_larger] for part in (rows, positions, runs)
    )
    bounds = find_run_offsets(runs)
    lengths = np.diff(bounds)
    anchors = np.minimum.reduceat(rows, bounds[:-1]).repeat(lengths)
    anchored = pa.record_batch([anchors, rows, positions], ANCHOR_COLUMNS)
    return anchored.filter((lengths > 1).repeat(lengths))


def _build_anchor_memberships(sets: DataFrame, percent: int) -> DataFrame:
    """Which sets go to which `anchor`, and the `owned` positions of the tokens that send them."""

    def postings(of: DataFrame) -> DataFrame:
        return of.select("row", "size", posexplode("posted").alias("position", "token"))

    def anchor(batches: Batches) -> Batches:
        for lists, _ in rebatch_by_group(batches, "token"):
            if lists["anchor"].null_count:
                yield _anchor_posting_lists(
                    lists.filter(lists["anchor"].is_null()), percent
                )
            yield pa.record_batch(
                {name: lists[name] for name in ANCHOR_COLUMNS}
            ).drop_null()

    hot = store(
        postings(sets.filter(pmod(xxhash64("digest"), HOT_SAMPLING) == 0))
        .groupBy("token")
        .agg(F.count("*").alias("postings"), F.min("row").alias("anchor"))
        .filter(col("postings") >= HOT_POSTINGS)
        .orderBy(desc("postings"), "token")
        .limit(HOT_TOKENS)
    )
    # The postings of hot tokens have their anchor already, and are dealt by their set instead.
    lists = (
        postings(sets)
        .join(broadcast(hot), "token", "left")
        .select(nvl2("anchor", "row", "token").alias("token"), "size", *ANCHOR_COLUMNS)
        .repartition("token")
        .sortWithinPartitions("token", "size")
    )
    matched = map_batches(lists, anchor, "anchor long, row long, position int")
    return (
        matched.groupBy("anchor", "row")
        .agg(collect_list("position").alias("owned"))
        .withColumn("matches", F.sum(F.size("owned")).over(Window.partitionBy("row")))
        .join(sets, "row")
        .withColumn(
            "owned", F.filter("owned", lambda position: position < col("prefix"))
        )
        .filter((col("matches") >= col("least_matches")) & (F.size("owned") > 0))
        .select("anchor", "row", "node", "size", "copies", "owned")
    )


def _count_splits(sets: Column, shingles: Column) -> Column:
    return ceil(greatest(sets / TILE_SETS, shingles / TILE_SHINGLES))


def _find_candidates(members: DataFrame, docs: DataFrame) -> DataFrame:
    """Each set that shares an anchor, with its `text`.

    Its `crowd` is the largest of its anchors that overflow a tile, on which near copies agree.
    """
    sets = F.count("*")
    sized = members.select("anchor", "row", "node", "size", "copies")
    sized = with_group_totals(
        sized, "anchor", "row", sets=sets, sides=_count_splits(sets, F.sum("size"))
    )
    crowd = F.max(when(col("sides") > 1, struct("sets", "anchor")))["anchor"]
    alike = (F.first(name).alias(name) for name in ("row", "node", "copies"))
    wanted = (
        sized.filter(col("sets") > 1)
        .groupBy(concat_ws(":", "node.doc_id", "node.content").alias("locator"))
        .agg(*alike, crowd.alias("crowd"))
    )
    locator = concat_ws(":", "doc_id", xxhash64("text")).alias("locator")
    texts = docs.select(locator, col("text").cast("string")).dropDuplicates(["locator"])
    return wanted.join(texts.hint("merge"), "locator").drop("locator")


def _cluster_candidates(
    candidates: DataFrame, shape: Shape, shingler: Broadcast
) -> DataFrame:
    """Each set in a `circle`, with the lowest `other` node and the other documents there."""
    inside = store(
        assign_pivot_clusters(candidates.filter(isnotnull("crowd")), shape, shingler)
    )
    totalled = with_group_totals(
        inside, "crowd", "row", other=F.min("node"), all=F.sum("copies")
    )
    links = (col("all") - col("copies")).alias("links")
    return totalled.select("row", col("crowd").alias("circle"), "node", "other", links)


def _plan_tile_layouts(members: DataFrame) -> DataFrame:
    """For each anchor with open pairs and each of its lanes, into how many `sides` it is cut.

    Its largest circle, the `inner` one, has sides of its own after the `outer` ones.
    """
    by_circle = members.groupBy("anchor", "circle").agg(
        F.count("*").alias("sets"),
        F.sum("size").alias("shingles"),
        collect_set("lane").alias("lanes"),
    )
    inner = F.max(
        when(col("circle") != NO_CLUSTER, struct("sets", "shingles", "circle"))
    )
    sets = zeroifnull(inner["sets"])
    shingles = zeroifnull(inner["shingles"])
    outer = _count_splits(F.sum("sets") - sets, F.sum("shingles") - shingles)
    return (
        by_circle.groupBy("anchor")
        .agg(
            F.sum("sets").alias("sets"),
            inner["circle"].alias("inner"),
            outer.alias("outer"),
            (outer + _count_splits(sets, shingles)).alias("sides"),
            array_distinct(flatten(collect_list("lanes"))).alias("lanes"),
        )
        .filter((col("sets") > 1) & (col("outer") > 0))
        .select("anchor", "inner", "outer", "sides", explode("lanes").alias("lane"))
    )


def _replicate_to_tiles(
    members: DataFrame, circles: DataFrame, candidates: DataFrame
) -> DataFrame:
    """The members with their texts, once for each tile: a pair of sides that are not both inner."""
    members = (
        members.join(circles.select("row", "circle"), "row", "left")
        .fillna({"circle": NO_CLUSTER})
        .withColumn("lane", lane(members, "row"))
    )
    # Near copies compress so well that their stored size must not get them broadcast.
    texts = candidates.select("row", "text").hint("merge")
    side, facing, outer, sides = map(col, ("side", "facing", "outer", "sides"))
    inside = col("circle") == col("inner")
    draw = xxhash64("anchor", "row")
    own_side = when(inside, outer + pmod(draw, sides - outer)).otherwise(
        pmod(draw, outer)
    )
    faced = when(inside, outer).otherwise(sides)
    return (
        members.join(_plan_tile_layouts(members), ["anchor", "lane"])
        .join(texts, "row")
        .withColumn("side", own_side)
        .withColumn("facing", explode(sequence(lit(0), faced - 1)))
        .select(
            "anchor",
            (least(side, facing) * sides + greatest(side, facing)).alias("tile"),
            signum(side - facing).cast("byte").alias("side"),
            *("circle", "node", "size", "copies", "owned", "text"),
        )
    )


def _join_tile(
    tile: Tile, sides: np.ndarray, circles: np.ndarray, copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the documents it is linked with here and the lowest set those links reach.

    Sets of the same side are left to the tile in which that side faces itself, marked by side 0.
    Sets of the same circle are settled already.
    """
    links = np.zeros(len(sides), np.int64)
    roots = np.arange(len(sides))
    for member, partners in tile.links():
        partners = partners[sides[partners] == -sides[member]]
        if circles[member] != NO_CLUSTER:
            partners = partners[circles[partners] != circles[member]]
        links[member] += copies[partners].sum()
        links[partners] += copies[member]
        if (roots[partners] != roots[member]).any():
            merging = np.zeros(len(sides), bool)
            merging[roots[partners]] = merging[roots[member]] = True
            roots[merging[roots]] = merging.argmax()
    return links, roots


def _links(tiles: DataFrame, shingler: Broadcast, percent: int) -> DataFrame:
    """(`node`, `other`, `links`) for each set and tile in which it has a link."""

    def join(batches: Batches) -> Batches:
        for batch, bounds in rebatch_by_group(batches, "anchor", "tile"):
            sets = shingler.value.sets(batch["text"])
            owned = list(
                batch["owned"].cast(pa.list_(pa.int64())).to_numpy(zero_copy_only=False)
            )
            traits = [batch[name].to_numpy() for name in ("side", "circle", "copies")]
            links, roots = np.zeros((2, len(batch)), np.int64)
            for at in (slice(*ends) for ends in pairwise(bounds)):
                tile = Tile(sets[at], owned[at], percent)
                links[at], roots[at] = _join_tile(
                    tile, *(trait[at] for trait in traits)
                )
                roots[at] += at.start
            columns = {
                "node": batch["node"],
                "other": batch["node"].take(roots),
                "links": links,
            }
            yield pa.record_batch(columns).filter(links > 0)

    dealt = tiles.repartition("anchor", "tile").sortWithinPartitions(
        "anchor", "tile", "size"
    )
    return map_batches(dealt, join, f"node {NODE_TYPE}, other {NODE_TYPE}, links long")


def _run_similarity_join(
    docs: DataFrame, shingle_words: int, shape: Shape, counter_bits: int
) -> DataFrame:
    context = docs.sparkSession.sparkContext
    shingler = context.broadcast(fit_shingler(docs, shingle_words, counter_bits))
    profiles = store(_build_set_profiles(docs, shingler, shape.percent))
    sets = store(_deduplicate_sets(profiles))
    members = store(_build_anchor_memberships(sets, shape.percent))
    candidates = store(_find_candidates(members, docs))
    circles = store(_cluster_candidates(candidates, shape, shingler))
    links = store(
        _links(
            _replicate_to_tiles(members, circles, candidates), shingler, shape.percent
        )
    )
    links = links.union(circles.select(links.columns))

    outcomes = (
        sets.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(connected_components(links), "node", "left")
        .select(
            "digest",
            explode("lanes").alias("lane"),
            coalesce("component", "node").alias("first"),
            (zeroifnull("links") + col("copies") - 1).alias("links"),
        )
    )
    first = coalesce("first", "node")
    placed = profiles.withColumn("lane", lane(profiles, "node.row"))
    return placed.join(outcomes, ["digest", "lane"], "left").select(
        "carried.*",
        col("size").cast("long").alias("n_shingles"),
        first["doc_id"].alias("component_id"),
        zeroifnull("links").alias("n_links"),
        (first["row"] == col("node.row")).alias("kept"),
    )


def link_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, counter_bits: int = 22
) -> DataFrame:
    """Every row without its `text`, with `n_shingles`, `component_id`, `n_links` and `kept`.

    A document's set is its distinct shingles, with A-Z lowered; with too few words, all of them as
    one. Two documents link if they share at least `percent` of their union. `component_id` is the
    lowest `doc_id` that links reach, and just one row with it is `kept`, also among repeated rows.

    A null, empty or blank text links with nothing and is kept. A null `doc_id` counts as the
    highest. Columns named like a result are replaced, and an empty table gives no rows.
    `counter_bits` sizes the table that finds rare shingles and affects only speed.
    """
    return _run_similarity_join(
        docs, shingle_words, CliqueTopology(percent), counter_bits
    )


def group_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, counter_bits: int = 22
) -> DataFrame:
    """`link_documents` without `n_links`, which spares most comparisons in looser crowds too."""
    return _run_similarity_join(
        docs, shingle_words, StarTopology(percent), counter_bits
    ).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """One row of each group that `group_documents` finds, with all its columns unchanged."""
    grouped = group_documents(
        docs.select("doc_id", "text", row_key(docs)), shingle_words, percent
    )
    return repeat_rows(docs, grouped, col("kept"))
