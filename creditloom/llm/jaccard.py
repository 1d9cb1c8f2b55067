"""Near-duplicate detection: an exact Jaccard self-join on word shingles with grouped prefixes (Bouros et al., 2012).

1. Exact duplicates collapse into one shingle set, and sets with the same prefix and size form one group.
2. Each prefix token is assigned its most central group as leader. Tokens with the same leader form a
   neighborhood, so any two groups that share a token also share a neighborhood.
3. Every member of a neighborhood is verified against its leader, so a cluster of near-duplicates is
   connected with one comparison per member.
4. Members that do not match the leader are joined with the whole neighborhood in tiles of bounded size: group
   pairs are filtered first, and only the remaining candidates are expanded to their members and verified.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions import columns, random_index, rows_of
from creditloom.llm.components import connected_components
from creditloom.llm.corpus import record, materialize_to_parquet
from creditloom.llm.prefix_tiles import EDGE_SCHEMA, join_tile
from creditloom.llm.shingles import TEXT_ID_EXPR, build_shingle_sets
from creditloom.operators.joins import lookup_join
from creditloom.session import materialize

BLOCK_BYTES = 4 * 2**20
BYTES_PER_TEXT = 32
SLICE_SHINGLES = 100_000


class JaccardJoin:
    """Matches rows of `docs` (doc_id, text) whose shingle sets have a Jaccard similarity of at least `percent`.

    A shingle set contains a text's distinct n-grams of `width` words, split on ASCII whitespace and with ASCII
    letters lowercased. A shorter text has one shingle. A text that is null or has no words matches nothing. Rows
    are keyed by text, so repeated rows are exact duplicates and a duplicate or null id never creates a match.
    Other columns are ignored. Block and slice sizes bound per-task memory and do not affect the result.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 75,
        block_bytes: int = BLOCK_BYTES,
        slice_shingles: int = SLICE_SHINGLES,
    ):
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("need shingles of at least one word, and 1 to 100 percent")
        self._docs = docs
        self._percent = percent
        self._slice_shingles = slice_shingles
        self._rows = materialize(
            docs.select(
                "doc_id", *columns(text_id=TEXT_ID_EXPR, bytes="octet_length(text)")
            )
        )
        total_bytes = (
            self._rows.selectExpr(
                f"sum(coalesce(bytes, 0) + {BYTES_PER_TEXT})"
            ).first()[0]
            or 0
        )
        shingle_sets = build_shingle_sets(
            docs, width, percent, total_bytes // block_bytes + 1
        )
        group_expr = "IF(centrality > 0, xxhash64(size, prefix), NULL) AS group"
        self._sets = materialize_to_parquet(
            shingle_sets.selectExpr("*", group_expr), "shingles"
        )
        self._members = self._sets.filter("group IS NOT NULL").drop("text_id")

    def components(self) -> DataFrame:
        """Return doc_id, n_shingles and component_id (the smallest id in the connected component) for every row."""
        texts = self._texts_with_keepers().selectExpr(
            "text_id", "size", "keeper.doc_id AS smallest"
        )
        return lookup_join(self._rows, texts, "text_id").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "IF(size = 0, doc_id, smallest) AS component_id",
        )

    def deduplicated(self) -> DataFrame:
        """Return the row of `docs` with the smallest id in each component, preserving all columns."""
        texts = self._texts_with_keepers()
        empty_keys = self._rows.join(
            texts.filter("size = 0"), "text_id", "semi"
        ).select(F.struct("doc_id", "text_id"))
        canonical_keys = (
            texts.filter("text_id = keeper.text_id")
            .selectExpr("keeper AS key")
            .union(empty_keys.distinct())
        )
        keyed_docs = self._docs.selectExpr(
            "struct(*) AS row", f"struct(doc_id, {TEXT_ID_EXPR} AS text_id) AS key"
        )
        return (
            keyed_docs.dropDuplicates(["key"])
            .join(canonical_keys, "key", "left_semi")
            .select("row.*")
        )

    def copies(self) -> DataFrame:
        """Return doc_id and representative_id (the smallest id with identical text) for every row."""
        return lookup_join(self._rows, self._texts(), "text_id").selectExpr(
            "doc_id", "first_id AS representative_id"
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct texts by representative id: doc_id, other_id (the larger), similarity.

        The number of pairs is quadratic in the size of a near-duplicate cluster; `components` avoids this cost.
        """
        candidates = self._neighbourhoods().selectExpr(
            "leader", "node", "size", "false AS inside"
        )
        edges = materialize_to_parquet(
            self._tile_links(
                materialize_to_parquet(candidates, "neighbours"), every_link=True
            ).distinct(),
            "links",
        )
        texts = self._texts()
        for endpoint in ("node", "other"):
            edges = lookup_join(
                edges,
                texts.selectExpr(f"node AS {endpoint}", f"first_id AS {endpoint}_id"),
                endpoint,
            )
        id_pairs = edges.selectExpr(
            "sort_array(array(node_id, other_id)) AS ids", "similarity"
        )
        return id_pairs.selectExpr(
            "ids[0] AS doc_id", "ids[1] AS other_id", "similarity"
        )

    def _texts(self) -> DataFrame:
        min_doc_ids = self._rows.groupBy("text_id").agg(
            F.min("doc_id").alias("first_id")
        )
        return min_doc_ids.join(self._sets.select("text_id", "node", "size"), "text_id")

    def _texts_with_keepers(self) -> DataFrame:
        """Return each distinct text with `keeper` (doc_id, text_id), the canonical document of its component."""
        neighbors = materialize_to_parquet(self._against_leaders(), "neighbours")
        leader_edges = neighbors.filter("inside").selectExpr("node", "leader AS other")
        edges = leader_edges.union(
            self._tile_links(neighbors, every_link=False).drop("similarity")
        )
        with_roots = self._texts().join(
            connected_components(materialize_to_parquet(edges, "links")), "node", "left"
        )
        texts = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
        min_docs = texts.groupBy("root").agg(
            *columns(first="min(struct(first_id IS NULL, first_id, text_id))")
        )
        canonical_docs = min_docs.select(
            "root",
            *columns(keeper=record(doc_id="first.first_id", text_id="first.text_id")),
        )
        return lookup_join(texts, canonical_docs, "root")

    def _neighbourhoods(self) -> DataFrame:
        """Return candidate shingle sets, once per `leader` of a prefix token on which they could match."""
        grouped = self._members.groupBy("group", "size", "prefix")
        groups = materialize_to_parquet(
            grouped.agg(*columns(centrality="max(centrality)", head="min(node)")),
            "groups",
        )
        max_overlap = (
            f"(size * {self._percent} + 99) DIV 100 + size(prefix) - place - 1"
        )
        postings = groups.selectExpr(
            "*", "posexplode(prefix) AS (place, token)"
        ).selectExpr(
            "* EXCEPT (prefix, place)",
            f"({max_overlap}) * {100 + self._percent} DIV {self._percent} - size AS reach",
        )
        token_stats = postings.groupBy("token").agg(
            *columns(
                leader="max(struct(centrality, head)).head",
                smallest="min(size)",
                farthest="max(reach)",
            )
        )
        with_stats = lookup_join(
            postings.select("token", "group", "size", "reach"), token_stats, "token"
        )
        group_leaders = (
            with_stats.filter("smallest <= reach AND size <= farthest")
            .select("group", "leader")
            .distinct()
        )
        return lookup_join(
            self._members,
            materialize_to_parquet(group_leaders, "ties"),
            "group",
            "inner",
        )

    def _against_leaders(self) -> DataFrame:
        """Return leader, node, size and `inside`, which is true if the node is the leader or matches it."""
        leaders = self._members.selectExpr(
            "node AS leader", "size AS leader_size", "shared AS leader_shared"
        )
        overlap = "size(array_intersect(shared, leader_shared))"
        is_match = f"{100 + self._percent}L * {overlap} >= {self._percent} * (size + leader_size)"
        with_leaders = lookup_join(self._neighbourhoods(), leaders, "leader")
        return with_leaders.selectExpr(
            "leader", "node", "size", f"node = leader OR {is_match} AS inside"
        )

    def _tile_links(self, neighbors: DataFrame, every_link: bool) -> DataFrame:
        """Join each slice of the sets not marked `inside` with every slice of their neighborhood."""
        slice_counts = neighbors.groupBy("leader").agg(
            *columns(
                probe_slices=f"ceil(sum(IF(inside, 0, size)) / {self._slice_shingles})",
                target_slices=f"ceil(sum(size) / {self._slice_shingles})",
            )
        )
        join_sides = rows_of(
            [
                {
                    "probe": "true",
                    "rows": f"array({random_index('node', 'probe', 'probe_slices')})",
                    "columns": "sequence(0L, target_slices - 1)",
                },
                {
                    "probe": "false",
                    "rows": "sequence(0L, probe_slices - 1)",
                    "columns": f"array({random_index('node', 'target', 'target_slices')})",
                },
            ]
        )
        tiled = (
            lookup_join(
                neighbors.drop("size"),
                slice_counts.filter("probe_slices > 0"),
                "leader",
                "inner",
            )
            .join(self._members, "node")
            .selectExpr("*", join_sides)
            .filter("NOT (probe AND inside)")
            .withColumn("tile_row", F.explode("rows"))
            .withColumn("tile_column", F.explode("columns"))
            .drop("rows", "columns", "probe_slices", "target_slices")
        )
        percent = self._percent
        tiles = tiled.groupBy("leader", "tile_row", "tile_column")
        return tiles.applyInArrow(
            lambda tile: join_tile(tile, percent, every_link), EDGE_SCHEMA
        )
