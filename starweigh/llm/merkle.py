"""Merkle tree manifests for datasets (Merkle 1987), with row-level inclusion proofs.

Each row is a leaf. The sorted leaves of a group are hashed in chunks, level by level, into a single
*subroot*, and the subroots are combined the same way into the *root*. Given a trusted root, any row
can be verified from a few dozen digests.

The tree is stored as a content-addressed graph: a table mapping each digest to its child digests.
Records carry no position, so identical subtrees are deduplicated and two versions of a dataset
differ only in the ancestors of changed rows. A leaf's *path* is its group's rank followed by its
rank within the group, encoded in base ``fan_out``. A proof is built by following those digits down
from the root. The siblings at each level form a *segment*, and the proof lists the segments from
leaf to root.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    count,
    explode,
    expr,
    flatten,
    get,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    reverse,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from starweigh.llm.frames import (
    join_results,
    with_row_index,
    evaluate_once,
    spread,
    store,
    temp_column_name,
)
from starweigh.operators.joins import max_broadcast_rows, lookup, shuffled_lookup
from starweigh.operators.membership import anti_join
from starweigh.session import create_small_dataframe
from starweigh.storage.scratch import scratch_scope
from starweigh.storage.versions import Version, VersionedFolder

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 8

# Each path digit is a single character from 0-9 or A-Z.
_MAX_FAN_OUT = 36
# In-memory size of a digest, in words (one word per numeric value).
_DIGEST_WORDS = 10
_SEGMENTS_TYPE = "array<struct<before: array<string>, after: array<string>>>"
_RECORD_SCHEMA = "digest string, children array<string>"


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's length-prefixed fields.

    Each field is encoded as ``<UTF-8 byte length>:<text>``, or as ``-`` if null.
    """
    string_cols = (col(name).cast("string") for name in fields)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text)
        for text in string_cols
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf digest and its proof, without needing the manifest."""
    return aggregate(
        proof,
        leaf,
        lambda digest, segment: _parent_digest(
            concat(segment.before, array(digest), segment.after)
        ),
    )


def sibling_digests(proof: Column) -> Column:
    """Flatten a proof into its sibling digests, ordered leaf to root and left to right."""
    return flatten(
        transform(proof, lambda segment: concat(segment.before, segment.after))
    )


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree's materialized tables and root digest. The root is None for an empty dataset.

    Attributes:
        leaves: (key, group, leaf, subroot, path) for every row.
        records: (digest, children) for every distinct internal node.
        depth: The length of the longest path.
        key: The input column used to sort rows within a group and to look them up.
    """

    leaves: DataFrame
    records: DataFrame
    root: str | None
    depth: int
    fan_out: int
    fields: Sequence[str]
    key: str

    def save(self, folder: VersionedFolder) -> Version:
        """Commit the manifest as the folder's next version."""
        values = {name: getattr(self, name) for name in self.__dataclass_fields__}
        return folder.commit(
            {name: values.pop(name) for name in ("leaves", "records")}, **values
        )

    @classmethod
    def load(cls, version: Version) -> Manifest:
        """Load a manifest from a committed version."""
        return cls(version.read("leaves"), version.read("records"), **version.details)

    def prove(self, requests: DataFrame) -> DataFrame:
        """Add an inclusion ``proof`` to rows with a leaf ``path``, such as a subset of ``leaves``.

        A proof has one (before, after) segment per level, from leaf to root. It is empty for a
        single-row dataset and null for a null path. Shared path prefixes are traversed together,
        so each node is expanded only once, including the root that every request passes through.
        """
        parent_path = expr("left(path, length(path) - 1)")
        last_digit = expr("right(path, 1)")
        with scratch_scope(requests.sparkSession) as scope:
            target_paths = store(
                requests.filter("path != ''")
                .select(parent_path.alias("goal"))
                .distinct()
            )
            parent_nodes = scope.keep(store(self._descend(target_paths)))
        children_col = temp_column_name()
        segments_col = temp_column_name()
        parent_nodes = parent_nodes.toDF("way", children_col, segments_col)
        joined = join_results(
            requests,
            parent_nodes,
            {"way": parent_path},
            salt=struct("*"),
            join=self._lookup,
        )
        top_down_segments = array_append(
            col(segments_col), self._segment(col(children_col), last_digit)
        )
        proof = when(col("path") == "", array()).otherwise(reverse(top_down_segments))
        return joined.withColumn("proof", proof.cast(_SEGMENTS_TYPE)).drop(
            children_col, segments_col
        )

    def verify(self, df: DataFrame) -> DataFrame:
        """Verify rows against the root, shuffling and returning digests instead of row contents.

        Each output row has the key, the manifest's ``leaf``, ``subroot``, ``path`` and ``proof``,
        the ``folded_root`` recomputed from the row's current values, and a ``verified`` flag for
        whether that equals the root. If several leaves share the key, the row is compared with one
        that has the same digest, falling back to the first. Rows with an unknown key get nulls and
        fail verification.
        """
        row_digests = df.select(
            col(self.key).alias("key"),
            leaf_digest(self.fields).alias("claim"),
            monotonically_increasing_id().alias("copy"),
        )
        first_entry = F.min(struct("path", "leaf", "subroot"))
        with scratch_scope(df.sparkSession) as scope:
            row_digests = store(row_digests)
            digest_lookup = store(
                self.leaves.groupBy(col("leaf").alias("claim")).agg(
                    first_entry.alias("same")
                )
            )
            key_lookup = store(
                self.leaves.groupBy("key").agg(first_entry.alias("first"))
            )
            joined = self._lookup(row_digests, digest_lookup, on=["claim"])
            joined = self._lookup(
                joined, key_lookup, on=["key"], null_safe=True, like=row_digests
            )
            entries = joined.withColumn("entry", coalesce("same", "first"))
            requests = scope.keep(
                store(entries.select("key", "claim", "copy", "entry.*"))
            )
        computed_root = evaluate_once(
            compute_root_from_proof(col("claim"), col("proof"))
        )
        with_root = self.prove(spread(requests, "copy")).withColumn(
            "folded_root", computed_root
        )
        is_verified = coalesce(col("folded_root") == lit(self.root), lit(False))
        results = with_root.drop("claim", "copy").withColumn("verified", is_verified)
        return results.withColumnRenamed("key", self.key)

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return (key, change, n_added, n_removed) for each key that differs from ``previous``.

        Unlike ``verify``, this also detects deleted rows. A key with both added and removed leaves
        is ``changed``; otherwise it is ``added`` or ``removed``. Duplicate rows are counted, null
        is treated as a regular key, and either manifest may be empty. Groups with the same subroot
        in both manifests are skipped.
        """
        if (tuple(self.fields), self.key) != (tuple(previous.fields), previous.key):
            raise ValueError(
                "Only manifests with the same fields and key can be compared"
            )
        new_leaves, old_leaves = (
            anti_join(left.leaves, right.leaves, "subroot").withColumn(
                "sign", lit(sign)
            )
            for left, right, sign in ((self, previous, 1), (previous, self, -1))
        )
        net_counts = (
            new_leaves.unionByName(old_leaves)
            .groupBy("key", "leaf")
            .agg(F.sum("sign").alias("net"))
        )
        changed_keys = (
            net_counts.filter("net != 0")
            .groupBy("key")
            .agg(
                expr("sum(greatest(net, 0)) AS n_added"),
                expr("-sum(least(net, 0)) AS n_removed"),
            )
        )
        change_type_sql = "IF(n_removed = 0, 'added', IF(n_added = 0, 'removed', 'changed')) AS change"
        return changed_keys.select(
            col("key").alias(self.key), expr(change_type_sql), "n_added", "n_removed"
        )

    @cached_property
    def _fits_broadcast(self) -> bool:
        """Whether the lookup tables are small enough to broadcast, estimated from the leaf count.

        Proofs repeat digests and compress well, so file size understates their in-memory size.
        """
        words_per_leaf = _DIGEST_WORDS * (self.depth + self.fan_out)
        return self.leaves.count() <= max_broadcast_rows(
            self.leaves.sparkSession, words_per_leaf
        )

    def _lookup(
        self, df: DataFrame, lookup_table: DataFrame, on: list[str], **options
    ) -> DataFrame:
        if self._fits_broadcast:
            return lookup(df, lookup_table, on=on, **options)
        return shuffled_lookup(df, lookup_table, on, **options)

    def _descend(self, target_paths: DataFrame) -> DataFrame:
        """Traverse the tree breadth-first and return (way, children, segments) per ``goal`` path."""
        root_rows = [("", self.root, [])] if self.depth else []
        schema = f"way string, digest string, segments {_SEGMENTS_TYPE}"
        frontier = create_small_dataframe(target_paths.sparkSession, root_rows, schema)
        targets_by_depth = []
        for depth in range(max(self.depth, 1)):
            # An empty digit marks a target path that ends at this node.
            digits = collect_set(substring("goal", depth + 1, 1)).alias("digits")
            active_paths = target_paths.filter(length("goal") >= depth)
            digits_by_prefix = active_paths.groupBy(
                substring("goal", 1, depth).alias("way")
            ).agg(digits)
            expanded_nodes = store(
                self._open(frontier, depth).join(digits_by_prefix, "way")
            )
            targets_by_depth.append(expanded_nodes.filter(array_contains("digits", "")))

            digit = col("digit")
            children = col("children")
            frontier = expanded_nodes.withColumn(
                "digit", explode(array_remove("digits", ""))
            ).select(
                concat("way", digit).alias("way"),
                get(children, self._index(digit)).alias("digest"),
                array_append("segments", self._segment(children, digit)).alias(
                    "segments"
                ),
            )
        return reduce(DataFrame.unionByName, targets_by_depth).select(
            "way", "children", "segments"
        )

    def _open(self, frontier: DataFrame, depth: int) -> DataFrame:
        """Add ``children`` to the frontier. Near the root it is small enough to broadcast."""
        words_per_node = _DIGEST_WORDS * (depth * self.fan_out + 1)
        if self.fan_out**depth <= max_broadcast_rows(
            frontier.sparkSession, words_per_node
        ):
            return self.records.join(broadcast(frontier), "digest")
        return self._lookup(frontier, self.records, on=["digest"])

    def _index(self, digit: Column) -> Column:
        return conv(digit, self.fan_out, 10).cast("int")

    def _segment(self, children: Column, digit: Column) -> Column:
        index = self._index(digit)
        left_siblings = F.slice(children, 1, index)
        right_siblings = F.slice(children, index + 2, self.fan_out)
        return struct(left_siblings.alias("before"), right_siblings.alias("after"))


def build_manifest(
    df: DataFrame,
    *,
    fields: Sequence[str] = LEAF_FIELDS,
    key: str = "doc_id",
    group: str = "lang",
    fan_out: int = FAN_OUT,
) -> Manifest:
    """Build a Merkle tree with one subtree per ``group`` and leaves sorted by ``key``.

    At each level, every chunk of ``fan_out`` consecutive nodes is replaced by the SHA-256 of their
    concatenated hex digests, until one node remains. A shorter final chunk is hashed too, even if
    it has only one node. A group's only leaf is its subroot, and a dataset's only subroot is its
    root. Groups are sorted bytewise. Null groups and null keys sort first.

    Null and empty fields hash differently, and text is never truncated. Ties on ``key`` are broken
    by digest, and each duplicate row gets its own leaf. Empty input has no root. Columns outside
    ``fields``, ``key`` and ``group`` are ignored, regardless of their names.
    """
    if not 2 <= fan_out <= _MAX_FAN_OUT:
        raise ValueError(f"A node has 2 to {_MAX_FAN_OUT} children, not {fan_out}")
    columns = (col(key).alias("key"), col(group).alias("group"))
    with scratch_scope(df.sparkSession) as scope:
        row_digests = df.select(*columns, leaf_digest(fields).alias("digest"))
        # Duplicate rows are interchangeable. A synthetic ID lets multiple tasks rank them.
        row_digests = store(
            row_digests.withColumn("copy", monotonically_increasing_id())
        )
        indexed_rows = with_row_index(
            row_digests, ["group", "key", "digest", "copy"], "place"
        ).drop("copy")
        group_ranges = indexed_rows.groupBy("group").agg(
            F.min("place").alias("tree"), count("*").alias("size")
        )
        groups = store(with_row_index(store(group_ranges), ["tree"], "group_rank"))
        n_groups, max_group_size = groups.selectExpr(
            "count(*)", "coalesce(max(size), 0)"
        ).first()
        leaves = lookup(indexed_rows, groups, on="group", null_safe=True)
        leaves = leaves.withColumn("rank", col("place") - col("tree"))

        subroots, lower_levels = _build_tree_levels(leaves, max_group_size, fan_out)
        ranked_subroots = subroots.join(
            groups.select("tree", col("group_rank").alias("rank")), "tree"
        )
        ranked_subroots = ranked_subroots.withColumns(
            {"tree": lit(0).cast("bigint"), "size": lit(n_groups)}
        )
        roots, upper_levels = _build_tree_levels(ranked_subroots, n_groups, fan_out)
        root = roots.agg(F.max("digest")).first()[0]

        path = concat(
            _digits("group_rank", lit(n_groups), fan_out),
            _digits("rank", col("size"), fan_out),
        )
        leaf_entries = lookup(
            leaves, subroots.toDF("tree", "subroot"), on="tree"
        ).select(
            "key", "group", col("digest").alias("leaf"), "subroot", path.alias("path")
        )
        empty_records = create_small_dataframe(df.sparkSession, [], _RECORD_SCHEMA)
        records = reduce(
            DataFrame.union, lower_levels + upper_levels, empty_records
        ).distinct()
        tables = [scope.keep(store(table)) for table in (leaf_entries, records)]
    return Manifest(
        *tables, root, len(lower_levels + upper_levels), fan_out, tuple(fields), key
    )


def _parent_digest(children: Column) -> Column:
    return sha2(array_join(children, ""), 256)


def _digits(rank_col: str, size: Column, fan_out: int) -> Column:
    """Encode a rank in base ``fan_out``, zero-padded to the depth of a tree of ``size`` leaves."""
    n_levels = length(conv((size - 1).cast("string"), 10, fan_out))
    encoded_rank = lpad(
        conv(col(rank_col).cast("string"), 10, fan_out), n_levels, lit("0")
    )
    return when(size > 1, encoded_rank).otherwise("")


def _build_tree_levels(
    nodes: DataFrame, max_tree_size: int, fan_out: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Build all trees in parallel from (tree, size, rank, digest) nodes, one level at a time.

    Returns the materialized (tree, digest) roots and the node records for each level, bottom-up.
    """
    levels = [nodes]
    while max_tree_size > 1:
        by_parent = (
            levels[-1]
            .filter("size > 1")
            .groupBy(
                "tree",
                expr(f"(size + {fan_out - 1}) DIV {fan_out}").alias("size"),
                expr(f"rank DIV {fan_out}").alias("run"),
            )
        )
        sorted_children = sort_array(collect_list(struct("rank", "digest")))["digest"]
        parents = by_parent.agg(sorted_children.alias("children")).withColumnRenamed(
            "run", "rank"
        )
        levels.append(
            store(parents.withColumn("digest", _parent_digest(col("children"))))
        )
        max_tree_size = -(-max_tree_size // fan_out)
    roots = (level.filter("size = 1").select("tree", "digest") for level in levels)
    records = [level.select("digest", "children") for level in levels[1:]]
    return store(reduce(DataFrame.union, roots)), records
