"""Change the number or sizes of shards with minimal data movement."""

import logging
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, octet_length, zeroifnull

from acquaint.llm.documents import unique_column_name
from acquaint.llm.lookups import create_lookup_table
from acquaint.llm.min_cost_flow import Arc, find_min_cost_routes
from acquaint.llm.shards import ShardFile, Shards, list_files
from acquaint.operators.ordered import with_running_totals
from acquaint.sources.files import HadoopFolder
from acquaint.sources.workspace import stage_as_parquet

logger = logging.getLogger(__name__)

ROW_OVERHEAD_BYTES = 16
BLOCKS_SCHEMA = "blocks array<struct<start: bigint, shard: int>>"


class Transfer(NamedTuple):
    """A transfer of ``size`` bytes from shard ``old`` to shard ``new``; no move if they are equal."""

    old: int
    new: int
    size: int


class Block(NamedTuple):
    """A file range assigned to ``shard``, from byte or row offset ``start`` to the next block."""

    start: int
    shard: int


def document_size(text: Column) -> Column:
    """Return the text's size in UTF-8 bytes (0 for null) plus a fixed per-row overhead."""
    return zeroifnull(octet_length(text)).cast("bigint") + ROW_OVERHEAD_BYTES


def reshard(
    old_shards: Shards,
    capacities: Sequence[float],
    output_dir: str,
    sites: Mapping[int, str] | None = None,
) -> Shards:
    """Redistribute the documents in ``old_shards`` into shards sized in proportion to ``capacities``.

    ``plan_transfers`` decides how many bytes go to each shard, and each transfer is a block of
    contiguous rows. A row is assigned to the block containing its midpoint, so each block boundary
    is off by at most half a document. Only files that lose rows are rewritten, into the empty
    directory ``output_dir``, and no text is shuffled. Other files stay in place unless they are
    ``temporary``, and no existing file is modified or deleted. The result is saved to
    ``output_dir`` as the last step, so an interrupted run publishes nothing.

    Every row goes to exactly one shard with all its columns, regardless of column names, nulls or
    duplicates. Documents are never split, so one that is larger than a shard leaves other shards
    undersized or empty. Empty input produces empty shards.
    """
    if HadoopFolder(old_shards.spark, output_dir).entries():
        raise FileExistsError(f"{output_dir} is not empty")
    rows_df = old_shards.scan(file.uri for shard in old_shards.files for file in shard)
    sizes_df = stage_as_parquet(
        rows_df.select("uri", "index", document_size(col("row.text")).alias("size"))
    )
    file_sizes = dict(sizes_df.groupBy("uri").sum("size").collect())
    shard_sizes = [
        sum(file_sizes[file.uri] for file in shard) for shard in old_shards.files
    ]
    transfers = plan_transfers(shard_sizes, capacities, sites)
    moved_bytes = sum(
        transfer.size for transfer in transfers if transfer.old != transfer.new
    )
    logger.info("moving %d of %d bytes", moved_bytes, sum(shard_sizes))
    blocks = _align_blocks_to_rows(
        _plan_byte_blocks(old_shards, file_sizes, transfers), sizes_df, file_sizes
    )

    files = [[] for _ in capacities]
    for shard_id, shard in enumerate(old_shards.files):
        for file in shard:
            if blocks[file.uri] == [Block(0, shard_id)] and not old_shards.temporary:
                files[shard_id].append(file)
                del blocks[file.uri]
    for shard_id, file in _write_blocks(old_shards, blocks, f"{output_dir}/data"):
        files[shard_id].append(file)
    new_shards = Shards(old_shards.spark, old_shards.schema, files)
    new_shards.save(output_dir)
    return new_shards


def plan_transfers(
    sizes: Sequence[int],
    capacities: Sequence[float],
    sites: Mapping[int, str] | None = None,
) -> list[Transfer]:
    """Plan the byte transfers from shards of the given ``sizes`` by solving a minimum-cost flow.

    Keeping a byte in its shard costs 0. Moving it costs 1, plus 1 if it crosses ``sites``, such as
    the shards' hosts or regions. Moves are routed through one hub node per site, which keeps the
    network size linear in the number of shards.
    """
    if not capacities or min(capacities) < 0 or not sum(capacities):
        raise ValueError("capacities cannot be negative, and one must be positive")
    total_bytes, sites = sum(sizes), sites or {}
    cumulative_capacities = list(accumulate(map(Fraction, capacities), initial=0))
    boundaries = [
        total_bytes * capacity // cumulative_capacities[-1]
        for capacity in cumulative_capacities
    ]
    hubs = {n: ("site", sites.get(n)) for n in range(max(len(sizes), len(capacities)))}
    arcs = [
        Arc(("old", n), ("new", n), total_bytes)
        for n in range(min(len(sizes), len(capacities)))
    ]
    for n, size in enumerate(sizes):
        arcs += [
            Arc("source", ("old", n), size),
            Arc(("old", n), hubs[n], total_bytes, cost=1),
        ]
    for n, (start, end) in enumerate(pairwise(boundaries)):
        arcs += [
            Arc(hubs[n], ("new", n), total_bytes),
            Arc(("new", n), "sink", end - start),
        ]
    for site in dict.fromkeys(hubs.values()):
        arcs += [
            Arc(site, "network", total_bytes, cost=1),
            Arc("network", site, total_bytes),
        ]
    routes = find_min_cost_routes(arcs, "source", "sink")
    return sorted(Transfer(route[0][1], route[-1][1], size) for route, size in routes)


def _plan_byte_blocks(
    old_shards: Shards, file_sizes: dict[str, int], transfers: list[Transfer]
) -> dict[str, list[Block]]:
    """Map transfers to byte ranges in each shard's files, retained bytes first to keep files whole."""
    transfers_by_source = defaultdict(list)
    for transfer in sorted(transfers, key=lambda t: t.new != t.old):
        transfers_by_source[transfer.old].append(transfer)
    blocks = {}
    for shard_id, shard in enumerate(old_shards.files):
        shard_transfers, offset = transfers_by_source[shard_id], 0
        starts = list(
            accumulate((transfer.size for transfer in shard_transfers), initial=0)
        )
        for file in shard:
            end = offset + file_sizes[file.uri]
            overlapping = range(
                bisect_right(starts, offset) - 1, bisect_left(starts, end)
            )
            blocks[file.uri] = [
                Block(max(starts[i] - offset, 0), shard_transfers[i].new)
                for i in overlapping
            ]
            offset = end
    return blocks


def _align_blocks_to_rows(
    blocks: dict[str, list[Block]], sizes_df: DataFrame, file_sizes: dict[str, int]
) -> dict[str, list[Block]]:
    """Convert block starts from byte offsets to row indices, dropping blocks that contain no rows."""
    split_uris = [uri for uri, file_blocks in blocks.items() if len(file_blocks) > 1]
    if not split_uris:
        return blocks
    file_offsets = accumulate((file_sizes[uri] for uri in split_uris), initial=0)
    lookup_rows = [
        (uri, file_id, start, blocks[uri])
        for file_id, (uri, start) in enumerate(zip(split_uris, file_offsets))
    ]
    blocks_df = create_lookup_table(
        sizes_df.sparkSession,
        lookup_rows,
        f"uri string, file int, before long, {BLOCKS_SCHEMA}",
    )
    indexed_df = sizes_df.join(blocks_df, "uri").select("file", "index", "size")
    midpoint = col("running_total") - col("before") - col("size") / 2
    first_rows_df = (
        with_running_totals(indexed_df, ["file", "index"], "size")
        .join(blocks_df, "file")
        .groupBy("file", _get_target_shard(midpoint))
        .agg(F.min("index"))
    )
    row_blocks = defaultdict(list)
    for file_id, shard_id, first_row in first_rows_df.collect():
        row_blocks[split_uris[file_id]].append(Block(first_row, shard_id))
    return blocks | {
        uri: sorted(file_blocks) for uri, file_blocks in row_blocks.items()
    }


def _write_blocks(
    old_shards: Shards, blocks: dict[str, list[Block]], path: str
) -> list[tuple[int, ShardFile]]:
    """Write the blocks partitioned by target shard and return the new ``(shard_id, file)`` pairs."""
    if not blocks:
        return []
    rows_df = old_shards.scan(blocks)
    shard_col = unique_column_name(rows_df.select("row.*"), "shard")
    joined_df = rows_df.join(
        create_lookup_table(
            old_shards.spark, blocks.items(), f"uri string, {BLOCKS_SCHEMA}"
        ),
        "uri",
    )
    assigned_df = joined_df.select(
        "row", _get_target_shard(col("index")).alias(shard_col)
    )
    assigned_df.select("row.*", shard_col).write.parquet(path, partitionBy=shard_col)
    written_files = list_files(
        old_shards.spark.read.schema(old_shards.schema).parquet(path)
    )
    return [
        (int(file.uri.split("/")[-2].removeprefix(f"{shard_col}=")), file)
        for file in written_files
    ]


def _get_target_shard(position: Column) -> Column:
    return element_at(F.filter("blocks", lambda block: block["start"] <= position), -1)[
        "shard"
    ]
