"""Split paths into bounded-length segments (numbered by ``leg``), so no row or task holds a whole conversation.

All paths are split at the same depths. Each segment starts with an *anchor*, a zero-token step that represents
the preceding prefix. In the trie of all segments, each anchor is the root of a fragment of the full trie, and
is the same node as a *boundary* node at the maximum depth of the parent fragment. A full segment is always
followed by another, possibly empty, so the root and the boundary node contain the same conversations.

A fragment's contribution to its ancestors' subtree totals is attributed to its minimum conversation id. A reverse
cumulative sum over each conversation then adds it to every ancestor exactly once, without a pass per level.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicewright.operators.lookup import lookup
from slicewright.operators.sequences import Sequences
from slicewright.scratch import materialize

KEY_BYTES = 16

_SEGMENT_COLUMNS = ["conv_id", "leg", "path", "n_tokens"]


def hash_key(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, KEY_BYTES)


def concat_keys(keys: Column) -> Column:
    """Concatenate an array of binary keys into a single ``path`` value."""
    return F.array_join(keys.cast("array<string>"), "").cast("binary").alias("path")


@dataclass(frozen=True)
class PathSegments:
    """Segments of ``n_turns`` turns. Their trie nodes have a segment index ``leg`` and a ``depth`` (1 at the anchor)."""

    n_turns: int

    def is_long(self) -> Column:
        """Check whether a ``conv_id, part, path, n_tokens`` row indicates that its conversation must be split."""
        return (F.col("part") > 0) | (F.size("n_tokens") >= self.n_turns)

    def cut(self, paths: DataFrame) -> DataFrame:
        """Split paths, given in parts of any length, into one ``conv_id, leg, path, n_tokens`` row per segment."""
        long_conversations = (
            paths.where(self.is_long())
            .select("conv_id", F.lit(True).alias("is_long"))
            .distinct()
        )
        flagged = lookup(paths, long_conversations, ["conv_id"])
        segments = materialize(self._regrouped(flagged.where("is_long")))

        # Digests include the segment index so they can be summed, and a running sum can be distributed across tasks.
        digest = F.sha2(
            F.concat(F.format_string("%d:", "leg").cast("binary"), "path"), 256
        )
        digest_parts = {
            "high": F.substring(digest, 1, 16),
            "low": F.substring(digest, 17, 16),
        }
        digest_parts = {
            name: F.conv(part, 16, 10).cast("decimal(20)")
            for name, part in digest_parts.items()
        }
        segments = (
            _conversation_sequences(segments, "leg")
            .sums_before(**digest_parts)
            .select(*_SEGMENT_COLUMNS, *digest_parts)
        )

        short_paths = flagged.where(F.isnull("is_long")).withColumns(
            dict.fromkeys(["leg", *digest_parts], F.lit(0))
        )
        anchor = hash_key(F.concat_ws(":", "leg", *digest_parts))
        anchored_cols = {
            "path": F.concat(anchor, "path"),
            "n_tokens": F.array_prepend("n_tokens", F.lit(0).cast("long")),
        }
        return (
            segments.union(short_paths.select(segments.columns))
            .withColumns(anchored_cols)
            .select(_SEGMENT_COLUMNS)
        )

    def with_amounts_beyond(
        self, segments: DataFrame, later_nodes: DataFrame
    ) -> DataFrame:
        """Add ``more_leaves`` and ``more_saved``: the totals attributed to the conversation's subsequent segments.

        ``later_nodes`` is the trie of all segments with ``leg > 0``. Each fragment replaces one leaf of its parent.
        """
        roots = later_nodes.where(F.col("depth") == 1).select(
            "conv_id", "leg", "n_leaves", "saved_tokens"
        )
        contributions = (
            segments.where(F.col("leg") > 0)
            .select("conv_id", "leg")
            .join(roots.hint("merge"), _SEGMENT_COLUMNS[:2], "left")
        )
        deltas = {
            "more_leaves": F.zeroifnull(F.col("n_leaves") - 1),
            "more_saved": F.zeroifnull("saved_tokens"),
        }
        suffix_sums = Sequences.of(materialize(contributions), ["conv_id"], ["leg"])
        suffix_sums = suffix_sums.after(
            **{name: (F.sum, delta) for name, delta in deltas.items()}
        )
        totals = (
            (F.zeroifnull(name) + delta).alias(name) for name, delta in deltas.items()
        )
        totals = suffix_sums.select("conv_id", (F.col("leg") - 1).alias("leg"), *totals)
        return lookup(segments, totals, ["conv_id", "leg"]).fillna(0, list(deltas))

    def stitched(self, nodes: DataFrame) -> DataFrame:
        """Merge fragments into the full trie. Each root takes its parent-dependent columns from its boundary node."""
        boundary_cols = ["parent_conv_id", "turn_key", "saved_tokens"]
        boundaries = self._at_true_depth(nodes.where(F.col("depth") > self.n_turns))
        boundaries = boundaries.select(
            "conv_id", "depth", F.struct(*boundary_cols).alias("bottom")
        )
        roots = self._at_true_depth(nodes.where(F.col("depth") == 1))
        updates = {name: F.col("bottom")[name] for name in boundary_cols}
        updates["saved_tokens"] = F.coalesce(updates["saved_tokens"], "saved_tokens")
        roots = (
            roots.join(boundaries.hint("merge"), ["conv_id", "depth"], "left")
            .withColumns(updates)
            .drop("bottom")
        )
        return self._at_true_depth(
            nodes.where(F.col("depth").between(2, self.n_turns))
        ).unionByName(roots)

    def true_ends(self, end_runs: DataFrame) -> DataFrame:
        """Return the runs where conversations end, excluding those where only a segment ends."""
        return self._at_true_depth(end_runs.where(F.col("depth") <= self.n_turns))

    def _at_true_depth(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn(
            "depth", F.col("leg") * self.n_turns + F.col("depth") - 1
        ).drop("leg")

    def _regrouped(self, parts: DataFrame) -> DataFrame:
        """Split each part at segment boundaries, then concatenate the slices of each segment."""
        size, start = F.size("n_tokens"), F.col("start")
        parts = _conversation_sequences(parts, "part").sums_before(start=size)
        segment_indices = F.sequence(
            F.floor(start / self.n_turns), F.floor((start + size) / self.n_turns)
        )
        offset = F.greatest(F.col("leg") * self.n_turns - start, F.lit(0)).cast("int")
        length = (
            F.least((F.col("leg") + 1) * self.n_turns - start, size).cast("int")
            - offset
        )
        keys = F.substring("path", offset * KEY_BYTES + 1, length * KEY_BYTES).alias(
            "path"
        )
        part_slice = F.struct(
            "part", keys, F.slice("n_tokens", offset + 1, length).alias("n_tokens")
        )
        slices = parts.withColumn("leg", F.explode(segment_indices)).select(
            "conv_id", "leg", part_slice.alias("piece")
        )
        segments = slices.groupBy("conv_id", "leg").agg(
            F.sort_array(F.collect_list("piece")).alias("pieces")
        )
        return segments.select(
            "conv_id",
            "leg",
            concat_keys(F.col("pieces.path")),
            F.flatten("pieces.n_tokens"),
        ).toDF(*_SEGMENT_COLUMNS)


def _conversation_sequences(df: DataFrame, order_col: str) -> Sequences:
    return Sequences.of(df, ["conv_id"], [order_col], n_bytes=F.octet_length("path"))
