"""Token ids of whole documents in Parquet files that can be read by column, page and row group.

``tokens`` is a list column with dictionary encoding (17 bits an id for 50,000 entries), the other
columns are delta encoded.  Small pages with their index let a reader fetch a few documents' ids, and
the metadata columns can be read without any ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm import arrow
from tunestar.llm.tokenizer import ENCODED_BYTES, encoder, forget_pieces, share_tokenizer, with_end
from tunestar.session import read_table, work_dir

END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
TEXT_BYTES_PER_FILE = 64 << 20

FILE_SCHEMA = "part int, doc_id long, part_start long, n_tokens int, tokens array<int>"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str | None = None,
    end_id: int = END_ID,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_bytes: int = PAGE_BYTES,
) -> None:
    """Encode every document and write its ids in ascending ``doc_id`` order to a new folder.

    A null text is empty and gets the end id alone.  A null ``doc_id`` comes first; rows that share an
    id are all kept, in the order of a hash of their text.  Other columns are ignored.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = ("doc_id", F.xxhash64("text"))
    ordered = rows.repartitionByRange(size // TEXT_BYTES_PER_FILE + 1, *order).sortWithinPartitions(*order)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        encode_texts = encoder(shared.value).encode
        for batch in arrow.bounded(batches, "text", ENCODED_BYTES):
            ids, counts = with_end(*encode_texts(batch["text"]), end_id)
            starts = start + np.cumsum(counts) - counts
            start += len(ids)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(counts), part, np.int32)),
                    batch["doc_id"],
                    pa.array(starts),
                    pa.array(counts.astype(np.int32)),
                    arrow.spans_to_lists(counts, ids.view(np.int32), pa.int32()),
                ],
                names=["part", "doc_id", "part_start", "n_tokens", "tokens"],
            )

    (
        ordered.mapInArrow(encode, FILE_SCHEMA)
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in a token folder with ``start``, the number of ids in all documents before."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    # One row for each file, of which there is one for every 64 MB of text.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("part_tokens").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forget_pieces()
    for batch in batches:
        tokens = batch["tokens"]
        ends = tokens.offsets.to_numpy()
        values = tokens.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["start"], batch["n_tokens"].cast(pa.int64()), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"],
        )
        del batch, tokens, values  # before the next batch arrives


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' ids to a new token folder and report what reading it back gives.

    One row per document: its id, the number of ids before it, its own number of ids with the end id,
    and the checksum of those ids as little-endian unsigned 32-bit integers.
    """
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
