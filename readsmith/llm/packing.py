"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut, so only the remainders need packing.  A
grouping genetic algorithm packs them: a solution is a set of bins, and crossover
injects well-filled bins of one parent whole into the other, removes the bins that
hold the same pieces again, and puts displaced pieces where they fit best.

The pieces are dealt into blocks that a task can hold.  Several islands evolve
each block apart from each other and then exchange their elites.  Bins that end up
(nearly) full are final; pieces of the others are dealt anew among fewer blocks,
until one block holds what is left.  Where few bins can be filled, as when all pieces are equally
long, only the emptiest bins of each block are dealt anew.

The ids are stored once, compressed, while lengths alone are packed, and are then
gathered into their sequences.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from readsmith.llm.encoding import shared_encoder
from readsmith.llm.words import slices
from readsmith.tables import checkpointed, new_work_dir

#: Pieces that one island packs together.
BLOCK = 4096
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
CROSSOVERS = 8
#: A bin is final if it wastes no more than this share of its capacity.
FINAL_WASTE = 0.002
#: A block fills so many bins at least, so that its emptiest ones are a small part of it.
LEAST_BINS = 16
#: Sequences handed on at once.
SEQUENCES = 512

Bins = list[tuple[int, list[int]]]  # free room and the items of each bin


def best_fit(lengths: list[int], items: list[int], bins: Bins, capacity: int) -> Bins:
    """Put each item, longest first, into the bin that it leaves with least room."""
    bins = list(bins)
    order = sorted((free, b) for b, (free, _) in enumerate(bins))
    grown: dict[int, list[int]] = {}
    for i in sorted(items, key=lambda i: -lengths[i]):
        at = bisect_left(order, (lengths[i],))
        if at < len(order):
            free, b = order.pop(at)
        else:
            free, b = capacity, len(bins)
            bins.append((capacity, []))
        if b not in grown:
            grown[b] = list(bins[b][1])
        grown[b].append(i)
        bins[b] = (free - lengths[i], grown[b])
        insort(order, bins[b][:1] + (b,))
    return bins


def fitness(bins: Bins, capacity: int) -> float:
    """Falkenauer's measure: the mean square of the bins' fill; it rewards full bins beside empty ones."""
    return sum((1 - free / capacity) ** 2 for free, _ in bins) / max(1, len(bins))


def crossover(lengths: list[int], a: Bins, b: Bins, capacity: int, rng: random.Random) -> Bins:
    """A child of ``a`` with some of the better filled bins of ``b``."""
    fullest = sorted(b, key=lambda x: x[0])[:max(1, len(b) // 2)]
    injected = rng.sample(fullest, max(1, len(fullest) // 3))
    taken = {i for _, items in injected for i in items}
    kept, displaced = [], []
    worst = sorted(free for free, _ in a)[-max(1, len(a) // 20)]
    for free, items in a:
        if not taken.isdisjoint(items) or (free and free >= worst):
            displaced += [i for i in items if i not in taken]
        else:
            kept.append((free, items))
    return best_fit(lengths, displaced, injected + kept, capacity)


def evolve(lengths: list[int], parents: list[Bins], capacity: int, rng: random.Random) -> Bins:
    """The fittest solution after some crossovers among ``parents`` and random newcomers."""
    population = list(parents)
    if not population:
        population.append(best_fit(lengths, list(range(len(lengths))), [], capacity))
    while len(population) < POPULATION:  # the longest items first, in an order blurred at random
        blurred = [n * rng.uniform(0.9, 1) for n in lengths]
        newcomer, order = [], sorted(range(len(lengths)), key=lambda i: -blurred[i])
        for at in range(0, len(order), max(1, len(order) // 8)):
            newcomer = best_fit(lengths, order[at:at + max(1, len(order) // 8)], newcomer, capacity)
        population.append(newcomer)
    scored = sorted(((fitness(p, capacity), i, p) for i, p in enumerate(population)), reverse=True)
    bound = -(-sum(lengths) // capacity)
    for n in range(CROSSOVERS):
        if len(scored[0][2]) <= bound and scored[0][2] and sorted(f for f, _ in scored[0][2])[-1] == bound * capacity - sum(lengths):
            break  # all but one bin are full
        (_, _, a), (_, _, b) = scored[0], scored[rng.randrange(1, len(scored))]
        if rng.random() < 0.5:
            a, b = b, a
        child = crossover(lengths, a, b, capacity, rng)
        scored = sorted([*scored[:-1], (fitness(child, capacity), POPULATION + n, child)], reverse=True)
    return scored[0][2]


def _labels(bins: Bins, n: int) -> list[int]:
    out = [0] * n
    for b, (_, items) in enumerate(bins):
        for i in items:
            out[i] = b
    return out


def _bins(labels: list[int], lengths: list[int], capacity: int) -> Bins:
    items: dict[int, list[int]] = {}
    for i, b in enumerate(labels):
        items.setdefault(b, []).append(i)
    return [(capacity - sum(lengths[i] for i in x), x) for x in items.values()]


_STATE = "block long, island int, items array<struct<key:long,length:int>>, labels array<int>, fitness double"


def _epoch(state: DataFrame, capacity: int, seed: int) -> DataFrame:
    """Evolve each island of ``state`` from its own solution and the migrant of its neighbour."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.to_pylist()):
                lengths = [x["length"] for x in row["items"]]
                parents = [_bins(x, lengths, capacity) for x in (row["labels"], row["migrant"]) if x]
                best = evolve(lengths, parents, capacity, random.Random(f"{seed} {row['block']} {row['island']}"))
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["block"]], pa.int64()), pa.array([row["island"]], pa.int32()), batch.column("items").slice(at, 1),
                    pa.array([_labels(best, len(lengths))], pa.list_(pa.int32())), pa.array([fitness(best, capacity)])], names=["block", "island", "items", "labels", "fitness"])

    return state.mapInArrow(run, _STATE)


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Bins for ``pieces`` (``key`` long and unique, ``length`` int from 1 to ``capacity``): ``key, bin, offset``."""
    spark = pieces.sparkSession
    packed, left, tour = [], pieces.select("key", F.col("length").cast("int").alias("length")), 0
    size = lambda of: of.agg(F.count("key"), F.coalesce(F.sum("length"), F.lit(0))).first()
    count, total = size(left)
    while count:
        blocks = max(1, min(-(-count // BLOCK), total // (LEAST_BINS * capacity)))
        state = left.groupBy(F.pmod(F.xxhash64("key", F.lit(seed + tour)), F.lit(blocks)).alias("block")) \
            .agg(F.sort_array(F.collect_list(F.struct("key", "length"))).alias("items"))
        none = F.lit(None).cast("array<int>")
        state = state.select("block", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), "items", none.alias("labels"), none.alias("migrant"))
        state = state.repartition(min(2 * blocks, 4096), "block", "island")
        for epoch in range(EPOCHS):
            state = checkpointed(_epoch(state, capacity, seed + epoch))
            if epoch < EPOCHS - 1:
                elite = state.select("block", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("labels").alias("migrant"))
                state = state.join(elite, ["block", "island"])
        best = state.groupBy("block").agg(F.max_by(F.struct("items", "labels"), "fitness").alias("best"))
        placed = best.select("block", F.inline(F.arrays_zip(F.col("best.items").alias("item"), F.col("best.labels").alias("label"))))
        bins = placed.groupBy("block", "label").agg(F.sort_array(F.collect_list("item")).alias("items")).select(
            "block", "label", "items", F.aggregate("items", F.lit(0), lambda a, x: a + x["length"]).alias("used"))
        bins = checkpointed(bins.select(F.struct(F.lit(tour).alias("tour"), "block", "label").alias("id"), "items", "used"))
        if blocks == 1:
            packed.append(bins)
            break
        is_open = F.col("used") < capacity * (1 - FINAL_WASTE)
        rest, used = size(bins.where(is_open).select(F.inline("items")))
        if rest > count / 2:
            emptiest = F.row_number().over(Window.partitionBy("id.block").orderBy("used", "id.label"))
            bins, is_open = bins.withColumn("place", emptiest), is_open & (F.col("place") <= 2)
            rest, used = size(bins.where(is_open).select(F.inline("items")))
        packed.append(bins.where(~is_open).select("id", "items", "used"))
        left, count, total, tour = bins.where(is_open).select(F.inline("items")), rest, used, tour + 1
    if not packed:
        return spark.createDataFrame([], "key long, bin long, offset long")
    out = packed[0]
    for more in packed[1:]:
        out = out.unionByName(more)
    # A bin is named by its first piece, so names are unique and need no count over all bins.
    places = out.select(F.col("items")[0]["key"].alias("bin"), F.posexplode("items").alias("at", "item")).select("bin", "at", "item.*")
    before = F.sum("length").over(Window.partitionBy("bin").orderBy("at")) - F.col("length")
    return places.select("key", "bin", before.cast("long").alias("offset"))


def squeezed(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids compressed, first bytes first: the upper bytes are mostly zero."""
    return pa.compress(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def unsqueezed(data: bytes, length: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * length, codec="zstd"), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(4, length).T).view("<u4").ravel()


def cut_documents(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The ids of each text and ``end_id``, cut to ``capacity``: ``doc_id, piece, start, length, squeezed``.

    Only the first piece may be shorter.
    """
    content = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = shared_encoder(content.value), np.array([end_id], dtype="<u4")
        for batch in slices(batches, "text"):
            found = []
            for row, ids in enumerate(encoder.many(batch.column("text"))):
                ids = np.concatenate([ids, end])
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                found += [(row, i, a, b - a, squeezed(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, start, length, data = zip(*found)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int32()),
                pa.array(data, pa.binary())], names=["doc_id", "piece", "start", "length", "squeezed"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, piece int, start long, length int, squeezed binary")


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Sequences of at most ``capacity`` token ids that hold every token of ``documents`` (``doc_id``, ``text``) once.

    Returns a row for each sequence: ``sequence_id, token_ids, pieces``.  ``pieces`` tells in order whose ids these are:
    ``doc_id``, the number of the ``piece`` of that document, its ``start`` among the document's ids and its ``offset`` in
    the sequence, where it reaches to the next piece.  Null and empty texts hold only the end id.  Rows with a repeated or
    null doc_id are packed each on their own.  Other columns are not read.
    """
    spark, path = documents.sparkSession, new_work_dir(documents.sparkSession, "pieces")
    pieces = cut_documents(documents, tokenizer, end_id, capacity).withColumn("key", F.monotonically_increasing_id())
    pieces.write.parquet(path)
    pieces = spark.read.schema(pieces.schema).parquet(path)
    packed = pack_pieces(pieces.where(F.col("length") < capacity), capacity, seed)
    item = lambda offset: F.struct(offset.cast("int").alias("offset"), "doc_id", "piece", "start", "length", "squeezed")
    full = pieces.where(F.col("length") == capacity).select(F.col("key").alias("sequence_id"), F.array(item(F.lit(0))).alias("items"))
    shared = pieces.where(F.col("length") < capacity).join(packed, "key").groupBy(F.col("bin").alias("sequence_id")).agg(
        F.sort_array(F.collect_list(item(F.col("offset")))).alias("items"))
    gathered = full.unionByName(shared).select(  # full pieces are sequences where they stand
        "sequence_id", F.col("items.length").alias("lengths"), F.col("items.squeezed").alias("squeezed"),
        F.transform("items", lambda x: F.struct(x["doc_id"].alias("doc_id"), x["piece"].alias("piece"), x["start"].alias("start"), x["offset"].alias("offset"))).alias("pieces"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, SEQUENCES):
                batch = whole.slice(at, SEQUENCES)
                ids = [np.concatenate([unsqueezed(x, n) for x, n in zip(data, lengths)])
                       for data, lengths in zip(batch.column("squeezed").to_pylist(), batch.column("lengths").to_pylist())]
                ends = np.cumsum([0, *map(len, ids)])
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view("<i4")))
                yield pa.RecordBatch.from_arrays([batch.column("sequence_id"), tokens, batch.column("pieces")], names=["sequence_id", "token_ids", "pieces"])

    kind = gathered.schema["pieces"].dataType.simpleString()
    return gathered.mapInArrow(join, f"sequence_id long, token_ids array<int>, pieces {kind}")


def placed_pieces(sequences: DataFrame) -> DataFrame:
    """Each piece as it stands in ``sequences``: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    The checksum covers the piece's ids as little-endian unsigned 32-bit integers.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, pieces = batch.column("token_ids"), batch.column("pieces")
            ids, sizes, counts = tokens.flatten().to_numpy().astype("<i4"), tokens.value_lengths().to_numpy(), pieces.value_lengths().to_numpy()
            doc_id, piece, start, offset = pieces.flatten().flatten()
            # The pieces of a sequence follow each other up to its end, and so do the sequences.
            first = np.repeat(np.cumsum(sizes, dtype=np.int64) - sizes, counts) + offset.to_numpy()
            cuts = np.append(first, len(ids))
            checksums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([
                doc_id, piece, start, pa.array(np.diff(cuts)), pa.array(checksums, pa.int64()), pa.array(np.repeat(batch.column("sequence_id").to_numpy(), counts)),
                offset.cast(pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    kind = sequences.schema["pieces"].dataType.elementType["doc_id"].dataType.simpleString()
    return sequences.select("sequence_id", "token_ids", "pieces").mapInArrow(
        scan, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
