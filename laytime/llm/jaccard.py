"""Jaccard similarity self-join of documents on their word shingles, with Bayesian pruning.

1. Deduplicate documents with identical shingle sets into one representative with a MinHash signature.
2. Apply LSH banding to the signatures so that likely matches share buckets.
3. Pack representatives that share buckets into blocks of bounded size, keeping near duplicates together. Two
   blocks that share a bucket form a tile. The tile is the unit of work, so no bucket is ever truncated,
   collected in one task, or exploded into one row per pair.
4. Within each tile, compare signatures incrementally and prune a pair once it is too unlikely to reach
   the threshold.
5. Reread only the documents in the remaining candidate pairs, and verify those pairs exactly.

Exact duplicates take linear time, and the bounds in ``crowds`` extend that to near duplicates and texts that
only share a passage. Counting links in a large group whose similarities lie near the threshold remains
quadratic, distributed across its tiles. Deduplication needs no counts, and connects such a group through its hub.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    first,
    isnull,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from laytime.llm import crowds, minhash
from laytime.llm.components import roots
from laytime.llm.frames import (
    ROW_KEY_BYTES,
    ROW_KEY_TYPE,
    salted_join,
    row_key,
    lookup_texts,
    unique_column_name,
)
from laytime.llm.text import (
    Ragged,
    distinct,
    hash_ngrams,
    apply_text_udf,
    mix64,
    to_struct_array,
    tokenize,
)
from laytime.session import materialize

# A document occupies one block slot per this many shingles.
_SHINGLES_PER_SLOT = 1024
_TILES_PER_BATCH = 64
_CANDIDATE_SCHEMA = f"left_block bigint, right_block bigint, row {ROW_KEY_TYPE}, copies bigint, column int, partners binary"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Every link is exact, up to 64-bit hash collisions. A pair is pruned when its probability of being a
    link is below ``tolerance``. ``block_size`` bounds task memory and does not limit the number of matches.

    Word comparison ignores case and punctuation. A text shorter than a shingle counts as one shingle.
    A text without words, such as the empty string, matches only identical text, and a null text matches nothing.
    Long texts are not truncated. Repeated rows count as duplicates, and ids may be repeated or null.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5
    block_size: int = 512

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``links`` for each row of ``documents``.

        A class is a connected component of linked documents, identified by its smallest id (null only if all
        its ids are null). ``links`` counts the other documents whose similarity to this one meets the threshold.
        """
        sketches, representatives = self._sketch(documents)
        partial_counts = self._tallies(documents, representatives)
        link_counts = partial_counts.groupBy("row").agg(F.sum("links").alias("links"))
        assignments = representatives.join(link_counts, "row", "left")
        assignments = assignments.join(
            roots(partial_counts.select("row", "smallest")).toDF("row", "root"),
            "row",
            "left",
        ).selectExpr(
            "set_key",
            "copies",
            "coalesce(root, row).doc_id AS class_id",
            "copies - 1 + coalesce(links, 0) AS links",
        )
        return _expand_to_duplicates(sketches, materialize(assignments)).select(
            "row.doc_id", "class_id", "links"
        )

    def pairs(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between representatives and the document-to-representative mapping.

        The links have ``left_id``, ``right_id`` (at least ``left_id``) and ``similarity``. The mapping has
        ``doc_id`` and ``representative_id``, the smallest id among the documents with the same shingles.
        """

        def emit_verified_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for tile in batch["members"]:
                    left, right, similarity = self._verify(tile.values)
                    rows = tile.values.field("row")
                    yield pa.record_batch(
                        {
                            "a": rows.take(left),
                            "b": rows.take(right),
                            "similarity": similarity,
                        }
                    )

        sketches, representatives = self._sketch(documents)
        # Every link must be returned, so pairs within a core are verified like any other.
        candidates = self._with_roles(
            documents, self._followers(representatives)
        ).replace(crowds.CORE, crowds.UNSETTLED)
        tiles = self._tiles_to_verify(documents, candidates)
        links = tiles.mapInArrow(
            emit_verified_pairs,
            f"a {ROW_KEY_TYPE}, b {ROW_KEY_TYPE}, similarity double",
        )
        representative_ids = representatives.selectExpr(
            "set_key", "copies", "row.doc_id AS representative_id"
        )
        return (
            links.selectExpr(
                "least(a, b).doc_id AS left_id",
                "greatest(a, b).doc_id AS right_id",
                "similarity",
            ),
            _expand_to_duplicates(sketches, representative_ids).select(
                "row.doc_id", "representative_id"
            ),
        )

    def keep_one_per_class(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to one row per class, keeping the document with the smallest id and its columns unchanged."""
        _, representatives = self._sketch(documents)
        duplicates = roots(
            self._tallies(documents, representatives, count_links=False).select(
                "row", "smallest"
            )
        )
        key = unique_column_name(documents, "row")
        retained_keys = (
            representatives.join(duplicates, col("row") == col("node"), "left_anti")
            .select("row")
            .toDF(key)
        )
        return (
            documents.withColumn(key, row_key())
            .join(retained_keys, key, "left_semi")
            .dropDuplicates([key])
            .drop(key)
        )

    def _shingles(self, code_points: Ragged) -> Ragged:
        """Return each text's set of shingle hashes, or the hash of its characters if it has no words."""
        shingle_sets = distinct(
            hash_ngrams(
                tokenize(code_points).hashes, self.shingle_words, whole_if_short=True
            )
        )
        empty_indices = np.flatnonzero(shingle_sets.sizes == 0)
        fallback_hashes = np.array(
            [xxhash.xxh3_64_intdigest(code_points[i].tobytes()) for i in empty_indices],
            np.uint64,
        )
        values = np.insert(
            shingle_sets.values,
            shingle_sets.offsets[empty_indices],
            fallback_hashes.view(np.int64),
        )
        return Ragged.of_sizes(values, np.maximum(1, shingle_sets.sizes))

    def _sketch(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return every ``row`` with the 128-bit ``set_key`` of its shingles, and the smallest row per key."""

        def compute_sketch(code_points: Ragged) -> pa.StructArray:
            shingle_sets = self._shingles(code_points)
            return to_struct_array(
                high=np.add.reduceat(shingle_sets.values, shingle_sets.offsets[:-1]),
                low=np.add.reduceat(
                    mix64(shingle_sets.values), shingle_sets.offsets[:-1]
                ),
                shingles=shingle_sets.sizes,
                signature=pa.array(
                    [
                        values.tobytes()
                        for values in minhash.compute_signatures(shingle_sets)
                    ],
                    pa.binary(),
                ),
            )

        # Replace null text with a placeholder token that no other document contains.
        text = coalesce(
            "text", sha2(concat_ws(" ", lit("null text of"), "doc_id"), 256)
        )
        sketch_col = apply_text_udf(
            compute_sketch,
            "high bigint, low bigint, shingles bigint, signature binary",
            text,
        )
        keyed = documents.select(
            row_key().alias("row"), sketch_col.alias("sketch")
        ).select("row", "sketch.*")
        sketches = materialize(
            keyed.select(
                "row", struct("high", "low").alias("set_key"), "shingles", "signature"
            )
        )
        representatives = sketches.groupBy("set_key").agg(
            F.min("row").alias("row"),
            F.count("*").alias("copies"),
            first("shingles").alias("shingles"),
            first("signature").alias("signature"),
        )
        return sketches.select("row", "set_key"), materialize(representatives)

    def _sets_of(self, documents: DataFrame, row_keys: DataFrame) -> DataFrame:
        """Return the ``shingles`` of each ``row`` in the materialized DataFrame ``row_keys``."""
        shingles = apply_text_udf(
            lambda code_points: self._shingles(code_points).to_arrow(), "array<bigint>"
        )
        return lookup_texts(documents, row_keys).select(
            "row", shingles.alias("shingles")
        )

    def _followers(self, representatives: DataFrame) -> DataFrame:
        """Return the representatives that share enough ``buckets`` to be match candidates.

        Each is assigned a ``leader``, the smallest node in any of its buckets. Near duplicates usually share one.
        """
        band_width, min_band_matches = minhash.choose_band_params(
            self.threshold, self.tolerance
        )
        band_bytes = band_width * minhash.HASH_BYTES
        nodes = representatives.withColumn("node", col("set_key.high"))
        bands = nodes.withColumn(
            "band", explode(sequence(lit(0), lit(minhash.NUM_HASHES // band_width - 1)))
        )
        entries = bands.selectExpr(
            "node",
            f"xxhash64(band, substring(signature, 1 + band * {band_bytes}, {band_bytes})) AS bucket",
        )
        buckets = entries.groupBy("bucket").agg(
            F.min("node").alias("leader"), F.count("*").alias("members")
        )
        shared_buckets = materialize(buckets.where("members > 1"))

        collisions = salted_join(
            entries, shared_buckets, ["bucket"], members="members", spread_by="node"
        ).groupBy("node")
        collisions = collisions.agg(
            F.min("leader").alias("leader"), collect_list("bucket").alias("buckets")
        )
        candidates = nodes.join(
            collisions.where(size("buckets") >= min_band_matches), "node"
        )
        slots = ceil(col("shingles") / _SHINGLES_PER_SLOT).alias("places")
        return materialize(
            candidates.select(
                "node", "leader", "buckets", "row", "copies", "signature", slots
            )
        )

    def _with_roles(
        self, documents: DataFrame, candidates: DataFrame, around_hub: bool = False
    ) -> DataFrame:
        """Add each candidate's ``block``, and its ``role`` if its leader's group is too large for one block."""
        group_sizes = candidates.groupBy("leader").agg(
            F.count("*").alias("crowd"), F.sum("places").alias("filled")
        )
        oversized_groups = materialize(
            group_sizes.where(col("filled") > self.block_size)
        )
        if not oversized_groups.count():
            return candidates.withColumns(
                {"block": col("leader"), "role": lit(None).cast("string")}
            )

        members = salted_join(
            candidates,
            oversized_groups,
            ["leader"],
            members="crowd",
            spread_by="node",
            row_bytes=32,
        )
        shingle_sets = members.select("row", "node", "leader", "crowd").join(
            self._sets_of(documents, members), "row"
        )
        roles = crowds.assign_roles(
            materialize(shingle_sets), self.threshold, around_hub=around_hub
        )
        with_roles = materialize(candidates.join(roles, "node", "left"))
        block_counts = with_roles.dropna(subset="role").groupBy("leader", "role")
        block_counts = materialize(
            block_counts.agg(ceil(F.sum("places") / self.block_size).alias("parts"))
        )
        with_block_counts = salted_join(
            with_roles,
            block_counts,
            ["leader", "role"],
            members="parts",
            spread_by="node",
            row_bytes=48,
            how="left",
        )
        return with_block_counts.withColumn(
            "block", xxhash64("leader", "role", pmod("node", "parts"))
        ).drop("parts")

    def _tiles_to_verify(self, documents: DataFrame, placed: DataFrame) -> DataFrame:
        """Return one row per tile with unpruned pairs, listing their ``members`` with shingles, sorted by ``row``."""
        blocks = materialize(
            placed.groupBy("block").agg(
                collect_list(struct("row", "copies", "signature"))
            )
        )
        tiles = _tiles(placed).join(blocks.toDF("left_block", "left"), "left_block")
        tiles = tiles.join(blocks.toDF("right_block", "right"), "right_block")

        candidates = materialize(tiles.mapInArrow(self._prune, _CANDIDATE_SCHEMA))
        shingle_sets = self._sets_of(documents, candidates)
        members = sort_array(
            collect_list(struct("row", "copies", "column", "partners", "shingles"))
        )
        # Map-side aggregation into lists would not reduce the shuffle size, so repartition first.
        by_tile = candidates.join(shingle_sets, "row").repartition(
            "left_block", "right_block"
        )
        return (
            by_tile.groupBy("left_block", "right_block")
            .agg(members.alias("members"))
            .select("members")
        )

    def _prune(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prune pairs by signature and yield one row per tile and document in a remaining pair.

        Right-block documents get a ``column`` index; left-block documents get a ``partners`` bitmap of those columns.
        """
        min_matches = minhash.min_match_counts(self.threshold, self.tolerance)
        for batch in _split_batches(batches):
            members = pa.concat_arrays(
                [batch["left"].flatten(), batch["right"].flatten()]
            )
            signatures = np.frombuffer(
                b"".join(members.field("signature").to_pylist()), "<u2"
            )
            sizes = np.concatenate(
                [batch["left"].value_lengths(), batch["right"].value_lengths()]
            )
            blocks = Ragged.of_sizes(signatures.reshape(-1, minhash.NUM_HASHES), sizes)
            is_same_block = (
                batch["left_block"].to_numpy() == batch["right_block"].to_numpy()
            )
            columns, bitmaps, tile_by_member = {}, {}, {}
            for left in range(batch.num_rows):
                right = left if is_same_block[left] else batch.num_rows + left
                pair_mask = np.ones((sizes[left], sizes[right]), bool)
                pair_mask = minhash.prune_candidates(
                    blocks[left],
                    blocks[right],
                    np.triu(pair_mask, 1) if left == right else pair_mask,
                    min_matches,
                )
                active_columns = np.flatnonzero(pair_mask.any(axis=0))
                for column, member in enumerate(
                    (blocks.offsets[right] + active_columns).tolist()
                ):
                    columns[member], tile_by_member[member] = column, left
                for row in np.flatnonzero(pair_mask.any(axis=1)):
                    member = int(blocks.offsets[left] + row)
                    bitmaps[member], tile_by_member[member] = (
                        np.packbits(pair_mask[row, active_columns]).tobytes(),
                        left,
                    )
            if tile_by_member:
                candidates = members.take(list(tile_by_member))
                yield pa.record_batch(
                    {
                        "left_block": batch["left_block"].take(
                            list(tile_by_member.values())
                        ),
                        "right_block": batch["right_block"].take(
                            list(tile_by_member.values())
                        ),
                        "row": candidates.field("row"),
                        "copies": candidates.field("copies"),
                        "column": pa.array(
                            [columns.get(member, -1) for member in tile_by_member],
                            pa.int32(),
                        ),
                        "partners": pa.array(
                            [bitmaps.get(member) for member in tile_by_member],
                            pa.binary(),
                        ),
                    }
                )

    def _verify(
        self, members: pa.StructArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Verify a tile's candidate pairs, returning each link's two indices into ``members`` and its similarity."""
        bitmaps = members.field("partners").to_pylist()
        column_indices = members.field("column").to_numpy()
        left = np.flatnonzero([bitmap is not None for bitmap in bitmaps])
        right = np.argsort(column_indices)[np.count_nonzero(column_indices < 0) :]
        packed = np.frombuffer(
            b"".join(bitmaps[member] for member in left), np.uint8
        ).reshape(len(left), -1)
        shingle_sets = Ragged.of_arrow(members.field("shingles"))
        similarity = minhash.jaccard(shingle_sets.take(left), shingle_sets.take(right))
        rows, columns = np.nonzero(
            np.unpackbits(packed, axis=1, count=len(right))
            & (similarity >= self.threshold)
        )
        return left[rows], right[columns], similarity[rows, columns]

    def _tallies(
        self, documents: DataFrame, representatives: DataFrame, count_links: bool = True
    ) -> DataFrame:
        """Return the ``links`` count and ``smallest`` connected row of each linked ``row``, per tile or core.

        If ``count_links`` is false, only the connectivity is exact.
        """

        def count_tile_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _split_batches(batches):
                members = batch["members"].flatten()
                copies = members.field("copies").to_numpy()
                link_counts = np.zeros(len(members), np.int64)
                root_indices = np.arange(len(members))
                start = 0
                for tile in batch["members"]:
                    left, right, _ = self._verify(tile.values)
                    np.add.at(link_counts, start + left, copies[start + right])
                    np.add.at(link_counts, start + right, copies[start + left])
                    root_indices[start : start + len(tile)] = start + _label_components(
                        len(tile), left, right
                    )
                    start += len(tile)
                rows = members.field("row")
                yield pa.record_batch(
                    {
                        "row": rows,
                        "smallest": rows.take(root_indices),
                        "links": link_counts,
                    }
                ).filter(link_counts > 0)

        assignments = self._with_roles(
            documents, self._followers(representatives), around_hub=not count_links
        )
        tiles = self._tiles_to_verify(documents, assignments)
        tile_links = tiles.mapInArrow(
            count_tile_links,
            f"row {ROW_KEY_TYPE}, smallest {ROW_KEY_TYPE}, links bigint",
        )

        cores = assignments.where(col("role") == crowds.CORE)
        totals = materialize(
            cores.groupBy("leader").agg(
                F.min("row").alias("smallest"), F.sum("copies").alias("all")
            )
        )
        core_links = salted_join(
            cores,
            totals,
            ["leader"],
            members="all",
            spread_by="node",
            row_bytes=ROW_KEY_BYTES,
        )
        return materialize(
            tile_links.union(
                core_links.select("row", "smallest", col("all") - col("copies"))
            )
        )


def _expand_to_duplicates(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    return salted_join(
        sketches, representatives, ["set_key"], members="copies", spread_by="row"
    )


def _tiles(placed: DataFrame) -> DataFrame:
    """Return block pairs that share a bucket, without generating pairs whose roles already determine the result."""
    subgroup_key = xxhash64("leader", "role").alias("party")
    bucket_blocks = materialize(
        placed.select(
            explode("buckets").alias("bucket"), subgroup_key, "role", "block"
        ).distinct()
    )
    other_subgroups = (
        bucket_blocks.drop("block")
        .distinct()
        .toDF("bucket", "other_party", "other_role")
    )
    is_same_core = (col("role") == crowds.CORE) & (col("party") == col("other_party"))
    either_isolated = (col("role") == crowds.LONER) | (
        col("other_role") == crowds.LONER
    )
    needs_comparison = (
        isnull("role") | isnull("other_role") | ~(is_same_core | either_isolated)
    )
    left_blocks = (
        bucket_blocks.withColumnRenamed("block", "left_block")
        .join(other_subgroups, "bucket")
        .where(needs_comparison)
    )
    block_pairs = left_blocks.join(
        bucket_blocks.drop("role").toDF("bucket", "other_party", "right_block"),
        ["bucket", "other_party"],
    )
    return (
        block_pairs.where("left_block <= right_block")
        .select("left_block", "right_block")
        .distinct()
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TILES_PER_BATCH):
            yield batch.slice(start, _TILES_PER_BATCH)


def _label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node in its connected component."""
    parents = np.arange(count)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents[parents], parents):
            parents = parents[parents]
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    return parents
