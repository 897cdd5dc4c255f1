"""Size-bounded sharding with extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A document's address is a hash of its id, and a bucket holds all addresses with a given bit prefix.
All documents start in one bucket, and a bucket splits on the next bit only when it exceeds the size
limit. Adding documents therefore moves existing ones only within the shards that split as a result.

Splits are computed from per-prefix aggregates of addresses and sizes, covering many bits per pass.
The documents themselves are shuffled only once, for the write.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from tierlake.operators.joins import broadcast_if_small, semi_join
from tierlake.scratch import materialize, materialize_with_metrics

MAX_SHARD_BYTES = 64 << 20
ADDRESS_BITS = 60
BITS_PER_PASS = 12


def _hash_key(key: Column) -> Column:
    return shiftrightunsigned(xxhash64(key), 64 - ADDRESS_BITS)


def _hash_prefix(address_col: str, depth: Column | int) -> Column:
    return call_function("shiftright", col(address_col), ADDRESS_BITS - lit(depth))


def _must_split(
    n_bytes: Column, lowest: Column, highest: Column, max_bytes: int
) -> Column:
    return (n_bytes > max_bytes) & (lowest != highest)


def _candidate_buckets(sizes: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Return the buckets that splitting creates at `depths`, and whether each `splits` further."""
    aggregates = [
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_rows").alias("n_rows"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    sibling_aggregates = [F.sum("n_bytes"), F.min("lowest"), F.max("highest")]
    parent_stats = [aggregate.over(sibling_window) for aggregate in sibling_aggregates]
    bucket_stats = [col("n_bytes"), col("lowest"), col("highest")]
    address = col("address")
    return (
        sizes.withColumns({"n_rows": lit(1), "lowest": address, "highest": address})
        .groupBy(_hash_prefix("address", depths[-1]))
        .agg(*aggregates)
        .withColumn("depth", explode(lit(list(depths))))
        .groupBy("depth", _hash_prefix("lowest", col("depth")).alias("prefix"))
        .agg(*aggregates)
        .withColumn(
            "reached", _must_split(*parent_stats, max_bytes) | (col("depth") == 0)
        )
        .filter("reached")
        .withColumn("splits", _must_split(*bucket_stats, max_bytes))
    )


def _split_oversized_buckets(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return the leaf buckets, each with its `depth`, `prefix`, `n_bytes` and `n_rows`."""
    leaf_buckets, min_depth = [], 0
    for max_depth in range(BITS_PER_PASS, ADDRESS_BITS + 1, BITS_PER_PASS):
        needs_next_pass = col("splits") & (col("depth") == max_depth)
        candidates = _candidate_buckets(
            sizes, range(min_depth, max_depth + 1), max_bytes
        )
        candidates, metrics = materialize_with_metrics(
            candidates, unfinished=count_if(needs_next_pass)
        )
        leaf_buckets.append(candidates.filter(~col("splits")))
        if not metrics["unfinished"]:
            break
        sizes = sizes.withColumn("prefix", _hash_prefix("address", max_depth))
        sizes = semi_join(sizes, candidates.filter(needs_next_pass), ["prefix"])
        min_depth = max_depth + 1
    return reduce(DataFrame.union, leaf_buckets)


def _build_bucket_directory(
    buckets: DataFrame, global_depth: int, shard_prefix: str
) -> DataFrame:
    """Map each directory `slot` (the first `global_depth` bits of an address) to its buckets."""
    span = call_function("shiftleft", lit(1).cast("long"), ADDRESS_BITS - col("depth"))
    prefix_bits = lpad(F.bin("prefix"), col("depth"), lit("0"))
    return buckets.select(
        (col("prefix") * span).alias("first"),
        ((col("prefix") + 1) * span - 1).alias("last"),
        concat(lit(shard_prefix), prefix_bits).alias("shard"),
        col("n_bytes").alias("shard_bytes"),
        "n_rows",
    ).withColumn(
        "slot",
        explode(
            sequence(
                _hash_prefix("first", global_depth), _hash_prefix("last", global_depth)
            )
        ),
    )


def _place(df: DataFrame, max_bytes: int, shard_prefix: str) -> tuple[DataFrame, int]:
    """Assign each `doc` a bucket by `address` and `n_bytes`; return the rows and bucket count."""
    buckets = _split_oversized_buckets(
        materialize(df.select("address", "n_bytes")), max_bytes
    )
    n_buckets, max_depth, n_overflowing = buckets.agg(
        count("*"),
        F.max("depth"),
        count_if((col("n_bytes") > max_bytes) & (col("n_rows") > 1)),
    ).first()
    # Cap the depth so a huge document can't inflate the directory. The few deeper buckets share slots.
    global_depth = min(max_depth or 0, n_buckets.bit_length())
    directory = broadcast_if_small(
        _build_bucket_directory(buckets, global_depth, shard_prefix)
    )
    in_slot = _hash_prefix("address", global_depth) == col("slot")
    assigned = df.join(
        directory, in_slot & col("address").between(col("first"), col("last"))
    )
    columns = ["doc", "n_bytes", "shard", "shard_bytes", "first"]
    if not n_overflowing:
        return assigned.select(columns), n_buckets

    # Splitting can't separate rows with the same address, so give them new addresses. These are
    # nondeterministic and must be materialized to stay stable across retries.
    is_overflow = (col("shard_bytes") > max_bytes) & (col("n_rows") > 1)
    new_address = _hash_key(monotonically_increasing_id()).alias("address")
    overflow_rows = materialize(
        assigned.filter(is_overflow).select("doc", new_address, "n_bytes")
    )
    reassigned, n_overflow_buckets = _place(
        overflow_rows, max_bytes, f"{shard_prefix}x"
    )
    return (
        assigned.filter(~is_overflow).select(columns).union(reassigned),
        n_buckets + n_overflow_buckets,
    )


def _compute_shard_assignments(
    docs: DataFrame, max_bytes: int
) -> tuple[DataFrame, int]:
    """Return each `doc` with its shard fields and its shard's `first` address, and the shard count."""
    hashed_docs = docs.select(
        struct("*").alias("doc"),
        _hash_key(col("doc_id")).alias("address"),
        (octet_length(to_json(struct("*"))).cast("long") + 1).alias("n_bytes"),
    )
    assigned, n_shards = _place(hashed_docs, max_bytes, "h")
    doc = col("doc")
    for name in ("n_bytes", "shard", "shard_bytes"):
        doc = doc.withField(name, col(name))
    return assigned.select(doc.alias("doc"), "first"), n_shards


def assign_shards(docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Add each document's size (`n_bytes`), its `shard` and the shard's size (`shard_bytes`).

    A row's size is its serialized size in JSON Lines, so it is nonzero even for null or empty text.
    Shard names are `h` followed by the prefix bits. Only a single-row shard can exceed `max_bytes`.
    Rows with the same id, or a null id, stay together if they fit, and otherwise go to overflow
    shards named `hx` followed by prefix bits. Duplicate rows are preserved, existing columns with
    these three names are overwritten, and empty input produces empty output.
    """
    assigned, _ = _compute_shard_assignments(docs, max_bytes)
    return assigned.select("doc.*")


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Write the `assign_shards` output to a new folder, one Parquet file per shard, and read it back.

    The write uses one task per directory slot, so the load per task doesn't grow with the data.
    """
    assigned, n_shards = _compute_shard_assignments(docs, max_bytes)
    depth = n_shards.bit_length()
    repartitioned = assigned.repartitionById(
        1 << depth, _hash_prefix("first", depth).cast("int")
    ).select("doc.*")
    repartitioned.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(repartitioned.schema).parquet(path)
