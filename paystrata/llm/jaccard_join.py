"""Exact Jaccard self-join on word shingles, implemented as a metric space similarity join.

Regions are recursively partitioned around pivots until they fit in a task, which partitions them
further and compares the remaining pairs exactly. ``jaccard_space`` explains why no link is missed
(based on Jacox and Samet, "Metric space similarity joins", 2008).

Pivots cannot produce the initial partitioning, because nearly all texts in a corpus are at distance
1 from any pivot. Prefix filtering is used instead: two linked texts must share a shingle that is
among the rarest few of each (Chaudhuri, Ganti and Kaushik, 2006). Initial regions are keyed by the
first text with such a shingle, and a text whose rarest shingles are all unique to it is pruned.
"""

from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from paystrata.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    list_array,
    parent_indices,
    run_offsets,
    sorted_unique,
)
from paystrata.llm.exchange import Exchange, LookupFn
from paystrata.llm.frames import (
    PassthroughColumns,
    cogroup_by_keys,
    hash_bucket,
    stage_with_cleanup,
    group_count,
    stage_table,
    total,
)
from paystrata.llm.jaccard_space import (
    MIN_PROGRESS,
    PIVOT_CANDIDATES,
    ShingleSets,
    intersection_sizes,
    union_components,
)
from paystrata.llm.texts import distinct_texts, text_digest, join_text_results
from paystrata.llm.words import split_words
from paystrata.operators.components import component_labels

# A member's load is its shingle count plus this overhead, which also caps the members per task.
_MEMBER_OVERHEAD = 256
_ROW_BATCH_SIZE = 256
_SHINGLE_SET_SCHEMA = "text_id bigint, copies bigint, size bigint, probes array<bigint>, shingles array<bigint>"
_LINK_SCHEMA = "a bigint, b bigint, n_links bigint"


def group_similar_documents(
    docs_df: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    task_load: int = 2**19,
) -> DataFrame:
    """Group near-duplicate documents (``doc_id``, ``text``) into connected components.

    Each document is represented by its set of ``width``-word shingles, ASCII-lowercased and hashed
    to 64 bits. A shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``. Adds ``n_shingles`` and ``component_id``, the smallest id
    in the component. With ``count_links``, also adds ``n_links``, the number of other documents
    linked directly. That requires an all-pairs comparison within each group of near-duplicates,
    which grouping alone avoids. Each task compares sets totalling about ``task_load`` shingles.

    Null and blank texts have no links and keep their own id. Duplicate rows link to each other.
    Rows with a null id are linked as usual, and a component with only null ids has a null
    ``component_id``. Empty input produces an empty result.
    """
    passthrough = PassthroughColumns(docs_df, "doc_id", "text")
    compute_groups = partial(
        _text_groups, passthrough.rows, width, threshold, count_links, task_load
    )
    joined_df = join_text_results(
        passthrough.rows,
        stage_with_cleanup(docs_df.sparkSession, compute_groups, "text-groups"),
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    result_cols = ["n_shingles", "component_id", *["n_links"] * count_links]
    return passthrough.restore(
        joined_df.withColumn("component_id", component_id), *result_cols
    )


def drop_similar_documents(
    docs_df: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    task_load: int = 2**19,
) -> DataFrame:
    """Deduplicate each group from ``group_similar_documents``, keeping the row with the smallest id.

    Exactly one row per group is returned, unchanged, even with duplicate rows or null ids. All rows
    with null or blank text are kept.
    """
    passthrough = PassthroughColumns(docs_df, "doc_id", "text")
    compute_groups = partial(
        _text_groups, passthrough.rows, width, threshold, False, task_load
    )
    groups_df = stage_with_cleanup(docs_df.sparkSession, compute_groups, "text-groups")
    representatives_df = groups_df.where("is_first AND n_shingles > 0").select(
        struct("digest", col("component_id").alias("doc_id")).alias("identity")
    )
    keyed_df = passthrough.rows.withColumn(
        "identity", struct(text_digest().alias("digest"), "doc_id")
    )
    deduplicated_df = keyed_df.join(representatives_df, "identity").dropDuplicates(
        ["identity"]
    )
    blank_df = passthrough.rows.where(
        ~coalesce(col("text").rlike(r"[^\x20\x09-\x0D]"), lit(False))
    )
    return passthrough.restore(deduplicated_df).union(passthrough.restore(blank_df))


def _text_groups(
    rows: DataFrame, width: int, threshold: float, count_links: bool, task_load: int
) -> DataFrame:
    """Return the results for each distinct text. ``is_first`` flags each group's representative."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    texts_df = distinct_texts(rows, first_id=F.min("doc_id"))
    sets_df = _shingle_sets(texts_df, width, exact_threshold)
    edges_df = _RegionJoin(sets_df, exact_threshold, count_links, task_load).findings()

    labels_df = component_labels(edges_df.select("a", "b")).withColumnRenamed(
        "node", "text_id"
    )
    link_counts_df = edges_df.groupBy(col("a").alias("text_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    labelled_df = (
        texts_df.select("text_id", "digest", "first_id", "copies")
        .join(sets_df.select("text_id", col("size").alias("n_shingles")), "text_id")
        .join(labels_df, "text_id", "left")
        .join(link_counts_df, "text_id", "left")
        .withColumn("label", coalesce("label", "text_id"))
    )
    labelled_df = stage_table(labelled_df, "labelled-texts")
    sort_key = struct(isnull("first_id").alias("has_no_id"), "first_id", "digest")
    representatives_df = stage_table(
        labelled_df.groupBy("label").agg(F.min(sort_key).alias("first")), "first-texts"
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    return labelled_df.join(representatives_df, "label").select(
        "digest",
        "n_shingles",
        col("first.first_id").alias("component_id"),
        (col("first.digest") == col("digest")).alias("is_first"),
        when(col("n_shingles") > 0, n_links).otherwise(0).alias("n_links"),
    )


def _shingle_sets(texts_df: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Build the shingle set and prefix filter for each text.

    ``size`` is the full set size. ``probes`` are the rare shingles of which any match must contain
    at least one. ``shingles`` omits those unique to the text, and is empty if there are no probes.
    """
    exchange = Exchange(
        texts_df.select("text_id", "text", "copies"),
        ["text_id"],
        total(texts_df, col("n_bytes") + 1),
        chunk_bytes=2**22,
        bucket_bytes=2**23,
    )

    def count_shingles(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, shingle_indices = _distinct_shingles(chunk, width)
        return shingles, np.bincount(shingle_indices)

    def build_sets(chunk: pa.Table, look_up: LookupFn) -> pa.Table:
        shingles, offsets, shingle_indices = _distinct_shingles(chunk, width)
        text_indices = parent_indices(offsets)
        sizes = np.diff(offsets)
        rarest_first = np.sort(
            text_indices << 39
            | look_up(shingles).astype(np.int64)[shingle_indices] << 32
            | shingle_indices
        )
        sorted_shingles = shingles[rarest_first & 2**32 - 1]
        is_shared = (rarest_first >> 32 & 127) > 0
        # A match can lack at most this many of a set's shingles, so it overlaps any longer prefix.
        max_missing = sizes * (1 - threshold).numerator // (1 - threshold).denominator
        is_probe = is_shared & (
            np.arange(len(text_indices)) <= (offsets[:-1] + max_missing)[text_indices]
        )
        is_needed = (
            is_shared
            & (np.bincount(text_indices[is_probe], minlength=len(chunk)) > 0)[
                text_indices
            ]
        )

        def collect_per_text(mask: np.ndarray) -> pa.Array:
            list_sizes = np.bincount(text_indices[mask], minlength=len(chunk))
            return list_array(sorted_shingles[mask], sizes_to_offsets(list_sizes))

        columns = {
            "size": sizes,
            "probes": collect_per_text(is_probe),
            "shingles": collect_per_text(is_needed),
        }
        return pa.table(
            {"text_id": chunk["text_id"], "copies": chunk["copies"], **columns}
        )

    log_counts_df = stage_table(
        exchange.grades(exchange.tallies(count_shingles, abridged=True)),
        "shingle-grades",
    )
    return stage_table(
        exchange.revisit(log_counts_df, build_sets, _SHINGLE_SET_SCHEMA), "shingle-sets"
    )


def _distinct_shingles(
    chunk: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's sorted distinct shingles, per-text offsets, and flattened shingle indices."""
    words = split_words(chunk["text"])
    start_indices, hashes = words.shingles(width)
    shingles, shingle_indices = np.unique(hashes.view(np.int64), return_inverse=True)
    packed_pairs = sorted_unique(
        parent_indices(words.bounds)[start_indices] << 32 | shingle_indices
    )
    return (
        shingles,
        packed_pairs.searchsorted(np.arange(len(chunk) + 1) << 32),
        packed_pairs & 2**32 - 1,
    )


class _RegionJoin:
    """Recursively partitions regions and runs the similarity join within each.

    A membership row holds a ``region``, the ``first_region`` it descends from, a ``text_id`` with
    its ``load`` and ``is_resident`` flag, and the region's ``parent_load``.
    """

    def __init__(
        self, sets_df: DataFrame, threshold: Fraction, count_links: bool, task_load: int
    ):
        self._threshold = threshold
        self._count_links = count_links
        self._task_load = task_load
        self._first_regions = _first_regions(sets_df)
        self._sets = sets_df.where(size("probes") > 0).drop("probes")
        if count_links:
            regions = collect_list("region").alias("first_regions")
            text_regions_df = self._first_regions.groupBy("text_id").agg(regions)
            self._sets = self._sets.join(text_regions_df, "text_id")

    def findings(self) -> DataFrame:
        """Return edges (``a``, ``b``) spanning every component, with partial ``n_links`` for ``a``."""
        members_df = self._first_regions.withColumns(
            {
                "first_region": col("region"),
                "is_resident": lit(True),
                "parent_load": lit(float("inf")),
            }
        )
        is_small = col("region_load") <= self._task_load
        has_shrunk = col("region_load") <= MIN_PROGRESS * col("parent_load")
        small_dfs, dense_dfs, total_small_load = [], [], 0
        while members_df is not None:
            sized_df = _with_region_loads(members_df)
            small_load, dense_load, splittable_load = sized_df.agg(
                *[
                    F.sum(when(condition, col("load")))
                    for condition in (
                        is_small,
                        ~is_small & ~has_shrunk,
                        ~is_small & has_shrunk,
                    )
                ]
            ).first()
            small_dfs.append(sized_df.where(is_small))
            total_small_load += small_load or 0
            if dense_load:
                dense_dfs.append(sized_df.where(~is_small & ~has_shrunk))
            members_df = (
                self._divided(sized_df.where(~is_small & has_shrunk))
                if splittable_load
                else None
            )

        edges_df = stage_table(
            self._joined_whole(_union_all(small_dfs), total_small_load), "links"
        )
        if dense_dfs:
            edges_df = edges_df.union(
                stage_table(self._joined_in_tiles(_union_all(dense_dfs)), "links")
            )
        return edges_df

    def _joined_whole(self, members_df: DataFrame, total_load: int) -> DataFrame:
        """Self-join regions that fit in a single task, batching multiple regions per task."""
        threshold = self._threshold
        count_links = self._count_links

        def join_regions(table: pa.Table) -> pa.Table:
            table = table.sort_by("region")
            accumulator = _LinkAccumulator(table, threshold, count_links)
            is_resident = table["is_resident"].to_numpy()
            offsets = run_offsets(table["region"].to_numpy())
            for region_rows in map(np.arange, offsets[:-1], offsets[1:]):
                for resident_rows, leaf_rows in accumulator.members.leaves(
                    region_rows, is_resident[region_rows]
                ):
                    accumulator.compare(resident_rows, leaf_rows)
            return accumulator.findings()

        task_id = hash_bucket(
            group_count(members_df, total_load, self._task_load), "region"
        )
        task_groups = (
            members_df.join(self._sets, "text_id")
            .withColumn("task", task_id)
            .groupBy("task")
        )
        return task_groups.applyInArrow(join_regions, _LINK_SCHEMA)

    def _divided(self, members_df: DataFrame) -> DataFrame:
        """Partition regions around pivots and return the subregion memberships."""
        threshold = self._threshold

        def partition_tile(tile: pa.Table, candidates: pa.Table) -> pa.Table:
            shingle_sets, tile_rows, pivots = _combine_with_candidates(
                tile, candidates, threshold
            )
            subregions = shingle_sets.regions(
                tile_rows, tile["is_resident"].to_numpy(), pivots
            )
            member_rows, is_resident = map(np.concatenate, zip(*subregions))
            subregion_ids = np.repeat(
                np.arange(len(subregions)), [len(rows) for rows, _ in subregions]
            )
            memberships = tile.select(
                ["region", "first_region", "text_id", "load", "region_load"]
            )
            memberships = memberships.take(member_rows).append_column(
                "part", [subregion_ids]
            )
            return memberships.append_column("is_resident", [is_resident])

        partitioned_df = self._tiles_with_candidates(members_df).applyInArrow(
            partition_tile,
            "region bigint, first_region bigint, text_id bigint, load bigint, region_load bigint,"
            " part bigint, is_resident boolean",
        )
        subregions_df = partitioned_df.withColumn(
            "region", xxhash64("region", "part")
        ).drop("part")
        return stage_table(
            subregions_df.withColumnRenamed("region_load", "parent_load"), "regions"
        )

    def _joined_in_tiles(self, members_df: DataFrame) -> DataFrame:
        """Run a tiled join on regions that pivots cannot split, such as large near-duplicate groups.

        Most members of such a group link to connected pivot candidates and share an ``anchor``.
        They are known to form one component, so only the rest must be compared with every member.
        """
        threshold = self._threshold
        count_links = self._count_links
        if count_links:
            queries_df = members_df.where("is_resident")
            anchor_edge_dfs = []
        else:
            anchors_df = self._anchored(members_df)
            unanchored_df = anchors_df.where(isnull("anchor"))
            queries_df = members_df.join(
                unanchored_df, ["region", "text_id"], "left_semi"
            )
            anchor_edge_dfs = [anchors_df.dropna().select("text_id", "anchor", lit(0))]

        def join_tiles(left: pa.Table, right: pa.Table) -> pa.Table:
            table = pa.concat_tables([left, right], promote_options="default")
            accumulator = _LinkAccumulator(table, threshold, count_links)
            accumulator.compare(np.arange(len(left)), len(left) + np.arange(len(right)))
            return accumulator.findings()

        tiling_df = queries_df.groupBy("region").agg(
            self._n_tiles(F.sum("load")).alias("n_rows")
        )
        tiling_df = stage_table(tiling_df, "tilings")
        tile_counts = {
            "row": col("n_rows"),
            "column": self._n_tiles(col("region_load")),
        }

        def assign_tiles(
            df: DataFrame, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            df = df.join(tiling_df, "region").join(self._sets, "text_id")
            replica_ids = explode(sequence(lit(0), tile_counts[replicate_axis] - 1))
            df = df.withColumn(
                hash_axis, hash_bucket(tile_counts[hash_axis], "text_id")
            ).withColumn(replicate_axis, replica_ids)
            return df.select(
                "region", "row", "column", "first_region", *self._sets.columns
            )

        tiled_dfs = assign_tiles(queries_df, "row", "column"), assign_tiles(
            members_df, "column", "row"
        )
        cogrouped = cogroup_by_keys(*tiled_dfs, "region", "row", "column")
        return reduce(
            DataFrame.union,
            anchor_edge_dfs,
            cogrouped.applyInArrow(join_tiles, _LINK_SCHEMA),
        )

    def _anchored(self, members_df: DataFrame) -> DataFrame:
        """Assign each member an ``anchor``: the first pivot candidate in their largest component.

        The anchor is null if the member links to no candidate in that component. Using a single
        anchor per region keeps all anchored members connected.
        """
        threshold = self._threshold

        def assign_anchors(tile: pa.Table, candidates: pa.Table) -> pa.Table:
            shingle_sets, tile_rows, pivots = _combine_with_candidates(
                tile, candidates, threshold
            )
            roots = np.arange(len(pivots))
            union_components(
                roots, *np.nonzero(shingle_sets.compare(pivots, pivots)[1])
            )
            pivots = pivots[roots == np.bincount(roots).argmax()]
            _, is_linked = shingle_sets.compare(tile_rows, pivots)
            anchor_ids = pa.array(
                np.full(len(tile_rows), shingle_sets.ids[pivots[0]]),
                mask=~is_linked.any(axis=1),
            )
            return tile.select(["region", "text_id"]).append_column(
                "anchor", anchor_ids
            )

        schema = "region bigint, text_id bigint, anchor bigint"
        return stage_table(
            self._tiles_with_candidates(members_df).applyInArrow(
                assign_anchors, schema
            ),
            "anchors",
        )

    def _tiles_with_candidates(self, members_df: DataFrame) -> PandasCogroupedOps:
        """Split regions into task-sized tiles, each cogrouped with its region's pivot candidates."""
        n_tiles = self._n_tiles(col("region_load"))
        sample_hash = xxhash64("region", "text_id")
        sampled_df = (
            members_df.where("is_resident")
            .groupBy("region", "region_load", pmod(sample_hash, lit(PIVOT_CANDIDATES)))
            .agg(min_by("text_id", sample_hash).alias("text_id"))
            .join(self._sets, "text_id")
        )
        tile_ids = explode(sequence(lit(0), n_tiles - 1)).alias("tile")
        candidates_df = sampled_df.select(
            "region", tile_ids, "text_id", "size", "shingles"
        )
        tiles_df = members_df.join(self._sets, "text_id").withColumn(
            "tile", hash_bucket(n_tiles, "text_id")
        )
        return cogroup_by_keys(tiles_df, candidates_df, "region", "tile")

    def _n_tiles(self, load: Column) -> Column:
        return ceil(2 * load / self._task_load).cast("int")


class _LinkAccumulator:
    """Accumulates a task's links as a union-find forest instead of pairs, with optional counts."""

    def __init__(self, table: pa.Table, threshold: Fraction, count_links: bool):
        self.members = ShingleSets(table, threshold)
        self._leader = np.arange(len(table))
        self._n_links = np.zeros(len(table), np.int64)
        self._copies = table["copies"].to_numpy()
        self._earlier = _earlier_regions(table) if count_links else None

    def compare(self, query_rows: np.ndarray, target_rows: np.ndarray) -> None:
        for start in range(0, len(query_rows), _ROW_BATCH_SIZE):
            batch_rows = query_rows[start : start + _ROW_BATCH_SIZE]
            _, is_linked = self.members.compare(batch_rows, target_rows)
            is_linked &= (
                self.members.ids[batch_rows, None] != self.members.ids[target_rows]
            )
            left, right = np.nonzero(is_linked)
            union_components(self._leader, batch_rows[left], target_rows[right])
            if self._earlier is not None:
                # Two texts may share several initial regions; count their link only in the earliest.
                is_linked &= (
                    intersection_sizes(*self._earlier, batch_rows, target_rows) == 0
                )
                self._n_links[batch_rows] += is_linked @ self._copies[target_rows]

    def findings(self) -> pa.Table:
        text_ids = self.members.ids
        root_ids = self.members.ids[self._leader]
        edges = pa.table({"a": text_ids, "b": root_ids, "n_links": self._n_links})
        return edges.filter((text_ids != root_ids) | (self._n_links > 0))


def _first_regions(sets_df: DataFrame) -> DataFrame:
    """Assign each text a ``region`` per shared probe: the smallest ``text_id`` with that probe."""
    load = (col("size") + _MEMBER_OVERHEAD).alias("load")
    probes_df = sets_df.select("text_id", load, explode("probes").alias("probe"))
    probe_stats_df = probes_df.groupBy("probe").agg(
        F.min("text_id").alias("region"), count("*").alias("n")
    )
    shared_probes_df = stage_table(
        probe_stats_df.where(col("n") > 1).drop("n"), "probes"
    )
    return stage_table(
        probes_df.join(shared_probes_df, "probe").drop("probe").distinct(), "regions"
    )


def _with_region_loads(members_df: DataFrame) -> DataFrame:
    """Add ``region_load`` and drop regions that have no candidate pairs."""
    regions_df = members_df.groupBy("region").agg(
        F.sum("load").alias("region_load"),
        (bool_or("is_resident") & (count("*") > 1)).alias("has_pairs"),
    )
    regions_df = stage_table(
        regions_df.where("has_pairs").drop("has_pairs"), "region-loads"
    )
    return stage_table(members_df.join(regions_df, "region"), "regions")


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.drop("parent_load") for df in dfs])


def _combine_with_candidates(tile: pa.Table, candidates: pa.Table, threshold: Fraction):
    """Return the combined ``ShingleSets``, tile row indices, and candidate row indices in id order."""
    set_cols = ["text_id", "size", "shingles"]
    tables = [tile.select(set_cols), candidates.select(set_cols).sort_by("text_id")]
    shingle_sets = ShingleSets(
        pa.concat_tables(tables, promote_options="default"), threshold
    )
    return shingle_sets, np.arange(len(tile)), len(tile) + np.arange(len(candidates))


def _earlier_regions(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's initial regions that precede its ``first_region``, as values and offsets."""
    regions, offsets = flatten_lists(table["first_regions"])
    row_indices = parent_indices(offsets)
    is_earlier = regions < table["first_region"].to_numpy()[row_indices]
    return regions[is_earlier], sizes_to_offsets(
        np.bincount(row_indices[is_earlier], minlength=len(table))
    )
