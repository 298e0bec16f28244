"""Token counts of the documents in flat token files that have no index.

A token file is nothing but token ids of fixed width, with a separator id after every document. The files are read
in blocks of equal size, wherever documents begin and end. Each block finds its separators in one vectorised search.
Running sums over the blocks, a prefix scan, then tell how many documents came before a block and how many tokens of
an unfinished document it takes over. So a file of any size is counted by many tasks, and a document may span many
blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.storage import list_files, open_store
from farebox.session import checkpoint_root

BLOCK_TOKENS = 1 << 21


def scan_blocks(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", suffix: str = ".tokens", files: list[str] | None = None, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per block: ``file``, ``block``, ``lengths`` of the documents that end in it, counted from the start of
    the block for the first, and ``open_tokens`` after its last separator.

    ``files`` names the files to read; without it, all with the suffix are. A file whose size is not a whole number
    of tokens is an error.
    """
    width = np.dtype(dtype).itemsize
    wanted = None if files is None else set(files)
    files = [(name, size) for name, size in list_files(folder, suffix) if wanted is None or name in wanted]
    if broken := [name for name, size in files if size % width]:
        raise ValueError(f"not a whole number of tokens: {broken[:3]}")
    table = spark.createDataFrame([(name, size // width) for name, size in files], "file string, tokens long")
    blocks = table.select("file", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("tokens") / block_tokens) - 1, F.lit(0)))).alias("block"))
    n_blocks = sum(-(-size // width // block_tokens) for _, size in files)

    def scan(batches):
        store, root = open_store(folder)
        for batch in batches:
            for file, block in zip(batch["file"].to_pylist(), batch["block"].to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{file}") as f:
                    f.seek(block * block_tokens * width)
                    tokens = np.frombuffer(f.read(block_tokens * width), dtype)
                ends = np.flatnonzero(tokens == separator)
                lengths = np.diff(ends, prepend=-1) - 1
                yield pa.RecordBatch.from_pydict({
                    "file": [file], "block": pa.array([block], pa.int64()), "lengths": pa.array([lengths], pa.list_(pa.int64())),
                    "open_tokens": pa.array([len(tokens) - (int(ends[-1]) + 1 if len(ends) else 0)], pa.int64()),
                })

    spread = blocks.repartition(max(1, min(n_blocks, 100_000)), "file", "block")
    return spread.mapInArrow(scan, "file string, block bigint, lengths array<bigint>, open_tokens bigint")


def count_tokens(spark: SparkSession, folder: str, separator: int, **options) -> DataFrame:
    """``file``, ``position`` (from 0) and ``n_tokens`` of every document, separators not counted.

    Tokens after the last separator of a file are a document that has not ended; it counts too.
    """
    checkpoint_root(spark)
    blocks = scan_blocks(spark, folder, separator, **options).checkpoint()
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.select("file", "block", "open_tokens", F.size("lengths").cast("long").alias("n_ends"))
    sums = sums.select(
        "file", "block", F.coalesce(F.sum("n_ends").over(before), F.lit(0)).alias("first_position"),
        F.sum("open_tokens").over(before).alias("open_before"),
        "n_ends", "open_tokens",
    )
    # Open tokens since the last block with a separator: running sum now less the running sum up to that block.
    total = Window.partitionBy("file").orderBy("block")
    sums = sums.withColumn("upto", F.sum("open_tokens").over(total)).withColumn("mark", F.when(F.col("n_ends") > 0, F.col("upto") - F.col("open_tokens")))
    sums = sums.withColumn("carried", F.coalesce(F.col("open_before"), F.lit(0)) - F.coalesce(F.last("mark", ignorenulls=True).over(before), F.lit(0)))
    ended = (
        blocks.select("file", "block", F.posexplode("lengths").alias("k", "length")).join(sums.select("file", "block", "first_position", "carried"), ["file", "block"])
        .select("file", (F.col("first_position") + F.col("k")).alias("position"), (F.col("length") + F.when(F.col("k") == 0, F.col("carried")).otherwise(0)).alias("n_tokens"))
    )
    tail = sums.groupBy("file").agg(F.max_by(F.struct((F.col("first_position") + F.col("n_ends")).alias("position"), (F.when(F.col("n_ends") > 0, 0).otherwise(F.col("carried")) + F.col("open_tokens")).alias("n_tokens")), "block").alias("t"))
    return ended.unionByName(tail.where("t.n_tokens > 0").select("file", "t.*"))
