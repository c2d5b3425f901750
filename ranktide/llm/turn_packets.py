"""Group conversation turns in a single shuffle, compressing their text to reduce shuffle size.

Spark's default shuffle codec compresses prose poorly and cannot be changed in a running session.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, octet_length, struct, when

from ranktide.llm.arrays import (
    bounded_slices,
    from_byte_buffer,
    lists,
    lengths_to_offsets,
    to_byte_buffer,
)
from ranktide.llm.columns import SLICE_BYTES, limit_arrow_batches

_CODEC, _LEVEL = "zstd", 5


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress consecutive turns with the same pair and side into one packet."""
    codec = pa.Codec(_CODEC, _LEVEL)
    for batch in batches:
        pairs, sides, headers, texts = batch.columns
        run_offsets = lengths_to_offsets(
            np.array([len(list(run)) for _, run in groupby(zip(pairs, sides))])
        )
        data, offsets = to_byte_buffer(texts)
        bounds = offsets[run_offsets]
        frames = [
            codec.compress(data[start:end], asbytes=True)
            for start, end in pairwise(bounds.tolist())
        ]
        yield pa.record_batch(
            {
                "pair": pairs.take(run_offsets[:-1]),
                "side": sides.take(run_offsets[:-1]),
                "heads": lists(run_offsets, headers),
                "frame": pa.array(frames, pa.binary()),
                "n_bytes": np.diff(bounds),
            }
        )


def _unpack_turns(packets: pa.ListArray) -> pa.ListArray:
    """Decompress each list of packets into a list of turns with their text restored."""
    headers, frames = packets.flatten().flatten()
    fields = dict(zip(headers.type.value_type.names, headers.flatten().flatten()))
    offsets = lengths_to_offsets(fields["text"].to_numpy())
    # Concatenated frames decompress to the concatenation of their contents.
    data = pa.decompress(to_byte_buffer(frames)[0], int(offsets[-1]), _CODEC)
    fields["text"] = from_byte_buffer(data, offsets).view(pa.large_string())
    row_offsets, packet_offsets = (
        lengths_to_offsets(arr.value_lengths().to_numpy()) for arr in (packets, headers)
    )
    return lists(
        packet_offsets[row_offsets],
        pa.StructArray.from_arrays(fields.values(), list(fields)),
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decompress pairs in bounded slices, since a small batch can expand to any amount of text."""
    for batch in batches:
        rows = batch.drop_columns("n_bytes")
        for batch_slice in bounded_slices(batch["n_bytes"].to_numpy(), SLICE_BYTES):
            pairs, *sides = rows[batch_slice].columns
            yield pa.record_batch(
                [pairs, *map(_unpack_turns, sides)], names=rows.schema.names
            )


def collect_turns(turns: DataFrame, sides: Sequence[str]) -> DataFrame:
    """Return one row per ``pair``, with an unordered array of ``turn`` values for each ``side``.

    A turn is a struct with a non-null ``text``. Turns with the same pair and side are compressed
    together within each input partition, so turns spread across partitions compress less well.
    """
    limit_arrow_batches(turns.sparkSession)
    keys, text = ("pair", "side"), col("turn.text")
    # The header is the turn struct with its text replaced by the text's byte length.
    header = col("turn").withField("text", octet_length(text)).alias("head")
    sorted_turns = turns.sortWithinPartitions(*keys).select(*keys, header, text)
    packet_template = sorted_turns.selectExpr(
        *keys, "array(head) AS heads", "X'' AS frame", "0L AS n_bytes"
    )
    # Packets already combine a partition's turns; partial aggregation would only add shuffle bytes.
    packets = sorted_turns.mapInArrow(
        _pack_batches, packet_template.schema
    ).repartition("pair")

    packet_by_side = {
        side: when(col("side") == side, struct("heads", "frame")) for side in sides
    }
    grouped = packets.groupBy("pair").agg(
        *(collect_list(packet_by_side[side]).alias(side) for side in sides),
        F.sum("n_bytes").alias("n_bytes"),
    )
    output_template = turns.select(
        "pair", *(array("turn").alias(side) for side in sides)
    )
    return grouped.mapInArrow(_unpack_batches, output_template.schema)
