"""Near-duplicate documents by Jaccard similarity of word shingles, found with parity sketches.

Every shingle of a document flips one bit of a long vector, so two vectors differ in at most as
many bits as their shingle sets have elements in one set only.  The vector is divided into
words; a word is kept as the XOR of 64-bit codes of its set bits.  A required similarity limits
the symmetric difference to ``d`` shingles for sets of a given size, and among more than ``d``
words at least one must then agree (pigeonhole).  Documents are joined on their words within
bands of similar size, and the pairs found are verified on whole texts.

Words without any set bit would agree between unrelated documents.  Spare words make up for
them, as many as the smallest sets of a band hardly ever leave empty; a document with more empty
words than that lists them too.

Documents with the same set are handled once.  Many that share a sketch word are not alike, because
a common phrase is enough.  So those of a word are first compared by their parities folded to about
as many bits as they have shingles; what is left forms families, mostly of documents that are linked.
A family is sorted by set size and cut into blocks, and two blocks meet in one task if their
sizes allow a link, so every pair that could be linked is seen and no task grows with a family.
There a short bit sketch rules out most pairs, exact set sizes decide the others, and documents
that are already connected are not compared again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.core import ordered_positions, stored
from quarry.llm.shared import possibly_listed
from quarry.llm.textbytes import mix, utf8_blocks
from quarry.operators.graph import connected_components

#: Words of sketches that one task sorts at a time.
KEYS_PER_TASK = 1_500_000
#: Sketch words that a task gathers before it hands them on.
KEYS_PER_ROW = 3_000_000
#: Members of groups with a shared sketch word that one task compares by their parities.
MEMBERS_PER_TASK = 50_000
#: Documents of a family that are compared in one block.
BLOCK_DOCUMENTS = 1500
SKETCH_BITS = 2048
MARGIN = 5
HASH_BITS = 52  # the bits above number the document within its block
#: Bytes of text hashed at a time; their arrays fit into a processor's cache.
TEXT_BYTES = 250_000
#: Multiplier of the place of a byte group in its word, and of a word in its shingle.
PLACE = 0x9E3779B97F4A7C15


def _word_hashes(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z in lower case, and the row that it belongs to."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 0x20) & (data - np.uint8(0x09) > 4)
    opens = inside[1:] & ~inside[:-1]
    opens[edges] = inside[edges + 1]
    starts = np.flatnonzero(opens)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    closes = inside[:-1] & ~inside[1:]
    closes[edges] = inside[edges]
    lengths = np.flatnonzero(closes) - starts
    lower = np.zeros(len(data) + 8, np.uint8)
    lower[:-8] = data + ((data - np.uint8(65) < 26).view(np.uint8) << np.uint8(5))
    eights = np.ndarray(len(data) + 1, "<u8", lower, strides=(1,))  # the 8 bytes from each place on
    groups = (lengths + 7) >> 3
    first = np.cumsum(groups) - groups
    place = np.arange(groups.sum()) - np.repeat(first, groups)
    unused = np.maximum(8 * (place + 1) - np.repeat(lengths, groups), 0).astype(np.uint64)
    eight = eights[np.repeat(starts, groups) + 8 * place] << (unused * np.uint64(8))
    powers = np.cumprod(np.full(int(groups.max()), PLACE, np.uint64))
    words = np.add.reduceat(mix(eight) * powers[place], first) + lengths.astype(np.uint64)
    return mix(words), np.searchsorted(edges, starts, "right") - 1


def shingle_sets(data: np.ndarray, edges: np.ndarray, words: int) -> np.ndarray:
    """Distinct ``words``-word shingles of all rows of a block, sorted by row, then by hash.

    The row is in the bits above ``HASH_BITS``.  A row with fewer words has its whole sequence
    as one shingle, a row without words none.
    """
    hashes, owner = _word_hashes(data, edges)
    count = np.bincount(owner, minlength=len(edges) - 1)
    left = np.repeat(np.cumsum(count), count) - np.arange(len(hashes))  # words up to the row's end
    out = hashes.copy()
    for i in range(1, words):
        out[:-i] = np.where(left[:-i] > i, out[:-i] * np.uint64(PLACE) + hashes[i:], out[:-i])
    start = np.flatnonzero(left >= np.minimum(words, count)[owner])
    tag = owner[start].astype(np.uint64) << np.uint64(HASH_BITS)
    found = np.sort(tag | (mix(out[start]) >> np.uint64(64 - HASH_BITS)))
    return found[np.diff(found, prepend=~found[:1]) != 0]


def _blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Blocks with no more rows than the bits of ``shingle_sets`` can tell apart."""
    most = 1 << (64 - HASH_BITS)
    for at in range(0, len(column), most):
        for first, end, data, edges in utf8_blocks(column.slice(at, most), TEXT_BYTES):
            yield at + first, at + end, data, edges


class Bands:
    """Size bands of a similarity of ``percent``, and the sketch words each band needs."""

    def __init__(self, percent: int):
        self.step = math.log(100 / percent)
        self.ratio = (100 - percent) / percent
        self.spares: dict[int, int] = {}

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(sizes, 1)) / self.step + 1e-9).astype(np.int64)

    def words(self, band: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words and spare words for pairs whose smaller set is in ``band``; 0 if such sets
        can only be linked when they are equal."""
        largest = np.ceil(np.exp((band + 1) * self.step) + 1e-6)
        apart = np.floor(largest * self.ratio + 1e-9).astype(np.int64)
        used = (apart > 0) & (band >= 0)
        for b, a in set(zip(band[used].tolist(), apart[used].tolist())):
            if b not in self.spares:
                self.spares[b] = self._spare(b, a)
        spare = np.array([self.spares.get(b, 0) for b in band.tolist()], np.int64)
        return np.where(used, apart + 1 + spare, 0), spare

    def _spare(self, band: int, apart: int) -> int:
        """The fewest spare words that exceed the expected empty ones by ``MARGIN`` deviations."""
        spare = np.arange(1, 2 * apart + 200)
        words = apart + 1 + spare
        load = math.ceil(math.exp(band * self.step) - 1e-6) / words
        empty = words * np.exp(-load)
        enough = spare >= empty + MARGIN * np.sqrt(empty * (1 - (1 + load) * np.exp(-load)))
        return int(spare[enough.argmax()]) if enough.any() else apart // 50 + 1


def sketch_words(sets: np.ndarray, rows: int, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of all rows of a block, and the row of each key.

    A set joins the sets of its own band and the one above, and those of the band below.
    """
    hashes = sets & np.uint64((1 << HASH_BITS) - 1)
    owner = (sets >> np.uint64(HASH_BITS)).astype(np.int64)
    sizes = np.bincount(owner, minlength=rows)
    codes, high = mix(hashes + np.uint64(1)), hashes >> np.uint64(HASH_BITS - 32)
    keys, owners = [], []
    for below in (0, 1):
        band = bands.of(sizes) - below
        words, spare = bands.words(band)
        used = np.flatnonzero(words[owner] > 0)
        if not len(used):
            continue
        row = owner[used]
        word = ((high[used] * words[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        starts = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(word, prepend=-1) != 0))
        value = np.bitwise_xor.reduceat(codes[used], starts)
        row, word = row[starts], word[starts]
        empty = np.where(sizes > 0, words - np.bincount(row, minlength=rows), 0)
        for r in np.flatnonzero(empty > spare):
            missing = np.setdiff1d(np.arange(words[r]), word[row == r])
            row, word = np.append(row, np.full(len(missing), r)), np.append(word, missing)
            value = np.append(value, np.zeros(len(missing), np.uint64))
        place = band[row].astype(np.uint64) * np.uint64(1 << 40) + word.astype(np.uint64)
        keys.append(mix(value ^ mix(place + np.uint64(1))))
        owners.append(row)
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def document_sets(docs: DataFrame, words: int, bands: Bands, id_col: str,
                  text_col: str) -> DataFrame:
    """``id, n_shingles, set_id, parities, sketch``: what is kept of every shingle set.

    These are its size, its fingerprint (null for a document without words), its parities and the
    join keys of its sketch words, 8 bytes each.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, edges in _blocks(batch.column(1)):
                sets = shingle_sets(data, edges, words)
                sizes, marks = _fingerprints(sets, end - first)
                keys, row = sketch_words(sets, end - first, bands)
                keys = keys[np.argsort(row, kind="stable")]
                ends = np.cumsum(np.bincount(row, minlength=end - first))
                sketches = [x.tobytes() for x in np.split(keys, ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sizes),
                     pa.array(marks, mask=sizes == 0), pa.array(_parities(sets, sizes), pa.binary()),
                     pa.array(sketches, pa.binary())],
                    ["id", "n_shingles", "set_id", "parities", "sketch"])

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        describe, "id bigint, n_shingles bigint, set_id bigint, parities binary, sketch binary")


def _fingerprints(sets: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    owner = (sets >> np.uint64(HASH_BITS)).astype(np.int64)
    sizes = np.bincount(owner, minlength=rows)
    codes = mix((sets & np.uint64((1 << HASH_BITS) - 1)) ^ np.uint64(0x5851F42D4C957F2D))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
    last = np.cumsum(sizes)
    return sizes, mix(sums[last] - sums[last - sizes]).view(np.int64)


def _parities(sets: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """Parity of the shingles at each of two to four times as many places as a set has shingles.

    The number of places is a power of 2, at least 64.  The XOR of both halves is what half as many
    places would give.
    """
    bits = np.left_shift(1, np.maximum(np.ceil(np.log2(np.maximum(sizes, 1) * 2)), 6).astype(np.int64))
    ends = np.cumsum(bits)
    owner = (sets >> np.uint64(HASH_BITS)).astype(np.int64)
    place = (mix(sets & np.uint64((1 << HASH_BITS) - 1)).view(np.int64) & (bits[owner] - 1)) + (ends - bits)[owner]
    flips = np.packbits((np.bincount(place, minlength=ends[-1]) & 1).astype(np.uint8)).tobytes()
    return [flips[(end - n) // 8:end // 8] for end, n in zip(ends.tolist(), bits.tolist())]


def _folded(parities: list[bytes]) -> np.ndarray:
    """Parities of all sets at as many places as the smallest has, as 64-bit words per row."""
    least = min(map(len, parities))
    rows = np.empty((len(parities), least // 8), np.uint64)
    lengths = np.array([len(x) for x in parities])
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        words = np.frombuffer(b"".join([parities[i] for i in at]), np.uint64)
        rows[at] = np.bitwise_xor.reduce(words.reshape(len(at), n // least, least // 8), axis=1)
    return rows


def _alike(ids: np.ndarray, sizes: np.ndarray, parities: np.ndarray,
           percent: int) -> list[tuple[int, int]]:
    """Pairs that connect all documents whose parities allow a similarity of ``percent``."""
    found, left = [], np.arange(len(ids))
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            a = reached.pop()
            apart = np.bitwise_count(parities[left] ^ parities[a]).sum(axis=1, dtype=np.int64)
            near = ((apart * (100 + percent) <= (sizes[left] + sizes[a]) * (100 - percent))
                    & (sizes[left] * 100 >= sizes[a] * percent) & (sizes[left] * percent <= sizes[a] * 100))
            if near.any():
                found.extend((ids[b], ids[a]) for b in left[near])
                reached.extend(left[near])
                left = left[~near]
    return found


def _stars(pairs: list[tuple[int, int]]) -> pa.Table:
    """``src, dst``: every id that ``pairs`` connect with a smaller one, and the smallest of these.

    Without chains, few rounds are left for the search for components across tasks.
    """
    ids, ends = np.unique(np.array(pairs, np.int64), return_inverse=True)
    ends, least = ends.reshape(-1, 2), np.arange(len(ids))
    while (least[ends[:, 0]] != least[ends[:, 1]]).any():
        np.minimum.at(least, least[ends], least[ends].min(axis=1, keepdims=True))
        while (least[least] != least).any():
            least = least[least]
    outer = least != np.arange(len(ids))
    return pa.table({"src": ids[outer], "dst": ids[least[outer]]})


def _candidates(groups: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """``src, dst``: connects the documents of each group that could be linked."""
    def compare(table: pa.Table) -> pa.Table:
        group = table["group_id"].to_numpy()
        order = np.argsort(group, kind="stable")
        ids, sizes = table["id"].to_numpy()[order], table["n_shingles"].to_numpy()[order]
        parities = table["parities"].to_pylist()
        starts = np.flatnonzero(np.diff(group[order], prepend=~group[order[:1]]) != 0)
        found = []
        for a, b in zip(starts, [*starts[1:], len(order)]):
            found += _alike(ids[a:b], sizes[a:b], _folded([parities[i] for i in order[a:b]]), percent)
        return _stars(found)

    tasks = max(1, math.ceil(groups.count() / MEMBERS_PER_TASK))
    return (groups.join(described.select("id", "n_shingles", "parities"), "id")
            .groupBy(F.pmod(F.xxhash64("group_id"), F.lit(tasks)).alias("task"))
            .applyInArrow(compare, "src bigint, dst bigint"))


def _shared_words(described: DataFrame, tasks: int) -> DataFrame:
    """``group_id, set_id``: sets that agree in a sketch word, each group listed once a task."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in batches:
            sketches = batch.column(1).to_pylist()
            keys = np.frombuffer(b"".join(sketches), np.uint64)
            lengths = [len(x) // 8 for x in sketches]
            gathered.append((keys, np.repeat(batch.column(0).to_numpy(), lengths)))
            size += len(keys)
            if size >= KEYS_PER_ROW:
                yield _dealt(gathered, tasks)
                gathered, size = [], 0
        if size:
            yield _dealt(gathered, tasks)

    def match(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        sets = np.frombuffer(b"".join(table["sets"].to_pylist()), np.int64)
        order = np.argsort(keys)
        keys, sets = keys[order], sets[order]
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
        sizes = np.diff(starts, append=len(keys))
        several = np.repeat(sizes > 1, sizes)
        run = np.repeat(np.arange(len(starts)), sizes)[several]
        sets = sets[several]
        order = np.lexsort((sets, run))
        run, sets = run[order], sets[order]
        new = (np.diff(run, prepend=-1) != 0) | (np.diff(sets, prepend=0) != 0)
        run, sets = run[new], sets[new]
        starts = np.flatnonzero(np.diff(run, prepend=-1) != 0)
        if not len(starts):
            return _groups(np.zeros(0, np.int64), np.zeros(0, np.int64))
        sizes = np.diff(starts, append=len(run))
        members = np.add.reduceat(mix(sets.view(np.uint64)), starts)  # names a group
        _, once = np.unique(members, return_index=True)
        chosen = np.zeros(len(starts), bool)
        chosen[once] = True
        chosen = np.repeat(chosen & (sizes > 1), sizes)
        return _groups(np.repeat(members, sizes)[chosen].view(np.int64), sets[chosen])

    return (described.where("length(sketch) > 0").select("set_id", "sketch")
            .mapInArrow(deal, "task int, keys binary, sets binary")
            .groupBy("task").applyInArrow(match, "group_id bigint, set_id bigint").distinct())


def _groups(group: np.ndarray, sets: np.ndarray) -> pa.Table:
    return pa.table({"group_id": group, "set_id": sets})


def _dealt(gathered: list[tuple[np.ndarray, np.ndarray]], tasks: int) -> pa.RecordBatch:
    """One row per receiving task, with its share of the gathered keys."""
    keys, sets = (np.concatenate(x) for x in zip(*gathered))
    task = ((keys >> np.uint64(32)) * np.uint64(tasks)) >> np.uint64(32)
    order = np.argsort(task, kind="stable")
    keys, sets, task = keys[order], sets[order], task[order]
    starts = np.flatnonzero(np.diff(task.astype(np.int64), prepend=-1) != 0)
    ends = np.append(starts[1:], len(task))
    return pa.RecordBatch.from_arrays(
        [pa.array(task[starts].astype(np.int32)),
         pa.array([keys[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary()),
         pa.array([sets[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
        ["task", "keys", "sets"])


def _tiles(families: DataFrame, percent: int) -> DataFrame:
    """``id, component, low, high``: the pairs of blocks in which each document takes part."""
    ordered = stored(ordered_positions(families, ["component", "n_shingles", "id"], "place"), "ordered")
    opening = ordered.groupBy("component").agg(F.min("place").alias("opening"))
    placed = stored(ordered.join(opening, "component").select(*families.columns, F.floor(
        (F.col("place") - F.col("opening")) / BLOCK_DOCUMENTS).cast("int").alias("block")), "families")
    blocks = placed.groupBy("component", "block").agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    low = blocks.select("component", F.col("block").alias("low"), "most")
    high = blocks.select("component", F.col("block").alias("high"), "least")
    tiles = (low.join(high, "component")
             .where((F.col("low") <= F.col("high"))
                    & ((F.col("low") == F.col("high"))
                       | (F.col("least") * percent <= F.col("most") * 100)))
             .select("component", "low", "high",
                     F.explode(F.array_distinct(F.array("low", "high"))).alias("block")))
    return placed.select("id", "component", "block").join(tiles, ["component", "block"])


def _bit_sketches(sets: np.ndarray, rows: int) -> np.ndarray:
    """Parity of the shingles at each of ``SKETCH_BITS`` places, as 64-bit words per row."""
    place = ((sets >> np.uint64(HASH_BITS)) * np.uint64(SKETCH_BITS)
             + (mix(sets & np.uint64((1 << HASH_BITS) - 1)) % np.uint64(SKETCH_BITS)))
    flips = np.bincount(place.astype(np.int64), minlength=rows * SKETCH_BITS) & 1
    return np.packbits(flips.astype(np.uint8).reshape(rows, SKETCH_BITS), axis=1).view(np.uint64)


def _links(ids: np.ndarray, sets: list[np.ndarray], sketches: np.ndarray,
           percent: int) -> list[tuple[int, int]]:
    """Links that connect the same documents as all links of similarity ``percent`` do."""
    sizes, fresh, found = np.array([len(s) for s in sets]), np.ones(len(ids), bool), []
    for seed in range(len(ids)):
        reached = [seed] if fresh[seed] else []
        fresh[seed] = False
        while reached:
            a = reached.pop()
            near = np.flatnonzero(fresh & (sizes * 100 >= sizes[a] * percent)
                                  & (sizes * percent <= sizes[a] * 100))
            apart = np.bitwise_count(sketches[near] ^ sketches[a]).sum(axis=1, dtype=np.int64)
            both = sizes[near] + sizes[a]
            for b in near[apart * (100 + percent) <= both * (100 - percent)]:
                common = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * common >= percent * (sizes[a] + sizes[b] - common):
                    fresh[b] = False
                    reached.append(b)
                    found.append((ids[b], ids[a]))
    return found


def _linked(tiles: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified links ``(src, dst)`` within every tile."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets, sketches = [], []
        for chunk in table["text"].chunks:
            for first, end, data, edges in _blocks(chunk):
                block = shingle_sets(data, edges, words)
                sketches.append(_bit_sketches(block, end - first))
                sizes = np.bincount((block >> np.uint64(HASH_BITS)).astype(np.int64),
                                    minlength=end - first)
                hashes = block & np.uint64((1 << HASH_BITS) - 1)
                sets.extend(np.split(hashes, np.cumsum(sizes)[:-1]))
        return _stars(_links(table["id"].to_numpy(), sets, np.concatenate(sketches), percent))

    return (tiles.join(texts, "id").select("component", "low", "high", "id", "text")
            .groupBy("component", "low", "high").applyInArrow(compare, "src bigint, dst bigint"))


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id`` per document.

    Two documents are linked when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` per cent; ``component_id`` is the smallest id reachable by
    links.  Ids must be integers.  A text with fewer words is one shingle; a null text or one
    without words has none and is linked with nothing.  Other columns are ignored.
    """
    bands = Bands(percent)
    described = stored(document_sets(docs, words, bands, id_col, text_col), "shingle-sets")
    owners = (described.where("set_id is not null").groupBy("set_id")
              .agg(F.min("id").alias("owner")))
    total = described.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    tasks = max(1, math.ceil(total * 2.1 * bands.ratio / KEYS_PER_TASK))
    groups = stored(_shared_words(described, tasks).join(owners, "set_id")
                    .select("group_id", F.col("owner").alias("id")), "shared-words")
    alike = stored(_candidates(groups, described, percent), "alike")
    families = (connected_components(alike.select(F.col("src").alias("id")), alike)
                .join(described.select("id", "n_shingles"), "id"))
    tiles = stored(_tiles(families, percent), "tiles")
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    texts = possibly_listed(texts, tiles).where("listed").drop("listed")
    links = stored(_linked(tiles, texts, words, percent), "links")
    found = connected_components(links.select(F.col("src").alias("id")), links)
    return (described.join(owners, "set_id", "left")
            .join(found.withColumnRenamed("id", "owner"), "owner", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component", "owner", "id").alias("component_id")))
