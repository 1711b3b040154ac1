"""Passages that repeat across documents, word for word or with small changes.

1. Seeds: runs of ``SEED_WORDS`` words whose hash is the smallest in some window of
   ``WINDOW`` runs. Equal passages choose equal seeds. A run that comes again in its text is
   a seed of its own too, so texts full of repetition match place by place, and every copy in a
   text that quotes one passage many times is found.
2. Join: every seed, and every run of ``SEED_RUNS`` neighbours among the seeds that other
   documents have too, is matched with its first occurrence, in the document of the smallest id.
   Single seeds of a passage may have come first in unrelated texts; its longer runs still lead
   to one common source. Runs whose seeds came first side by side have it already and are not sent.
   A passage in thousands of documents so gives one match per run and document, never all pairs.
3. Chain: the matches of a document with one earlier document are chained in the order of
   both texts. A chain scores its seeds less a cost for the text skipped; the best
   predecessor of each match is a prefix maximum in a Fenwick tree.
4. Align: between the seeds of a chain and beyond its ends words are aligned with the fewest
   edits, over changed, added and missing words, until the texts no longer resemble each other.
   The longest stretches of at least ``MIN_WORDS`` words, ``MIN_SIMILARITY`` or more of them matched,
   are repeated passages. The first occurrence stays.

Defined results: null and empty texts, and texts of fewer than ``MIN_WORDS`` words, have no
repeated passage; equal rows (same id and text) are one document, so neither loses anything to
the other; rows without an id are left alone; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm.text_arrays import SLICE_BYTES, Texts, local_minima, mix, shingle_hashes, slices
from threadscope.sources.tables import read_table

SEED_WORDS = 5
WINDOW = 16
# Lengths of the runs of neighbouring seeds that are matched besides single seeds.
SEED_RUNS = (2, 4)
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
# Cost per skipped byte, in seeds.
GAP_COST = 0.001
# Bytes aligned beyond the ends of a chain: seeds are at most WINDOW runs apart.
MARGIN = 400
# A stretch ends where so many words in a row are not matched.
MAX_GAP_WORDS = 12
# Seeds that start fewer bytes apart are noted as side by side.
NEAR = 1 << 16
# Words around chains that are aligned together; a longer chain is aligned alone, and whole.
WORDS_AT_A_TIME = 1 << 19


def occurrence(h: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How many equal hashes stand before each one in the same text."""
    order = np.lexsort((h, owner))
    new = np.ones(len(h), bool)
    new[1:] = (h[order][1:] != h[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    place = np.arange(len(h))
    out = np.zeros(len(h), np.uint64)
    out[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return out


def keys_of(h: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys to match hashes by, each with the index of its hash. Even keys name the hash alone; a
    hash that comes again in its text has an odd key too, which says the how-manieth it is."""
    earlier = occurrence(h, owner)
    again = np.flatnonzero(earlier)
    one = np.uint64(1)
    keys = np.concatenate([mix(h) & ~one, mix(h[again] + earlier[again]) | one])
    return keys.view(np.int64), np.concatenate([np.arange(len(h)), again])


def seeds(docs: DataFrame) -> DataFrame:
    """(seed, doc_id, place): chosen word runs. ``place`` holds the byte where one starts, times
    ``NEAR``, and the bytes from there to the next seed of the text (0 if that is further away)."""

    def run(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for t in slices(batch.column("text")):
                starts, ends, owner = t.words()
                words = t.span_hash(t.running(fold_case=True), starts, ends)
                h, first = shingle_hashes(words, owner, SEED_WORDS)
                h, first = (x[local_minima(h, WINDOW)] for x in (h, first))
                of = owner[first]
                gap = np.append(np.where(of[1:] == of[:-1], np.diff(starts[first]), 0), 0)[: len(first)]
                place = (starts[first] - t.bounds[of]) * NEAR + np.where(gap < NEAR, gap, 0)
                keys, which = keys_of(h, of)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(ids[t.first + of[which]]), pa.array(place[which])], ["seed", "doc_id", "place"]
                )

    return docs.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(
        run, "seed long, doc_id long, place long"
    )


def seed_runs(found: DataFrame) -> DataFrame:
    """(seed, doc_id, at, last_at): runs of neighbours among the seeds that other documents have too, with
    the bytes where the first and the last seed of each start.

    A seed is named by the place where it came first. Where the seeds of a run came first side by side,
    that is where the run came first too. Their own matches say all of it, so such runs are left out.
    """

    def run(batches):
        for batch in batches:
            lists = batch.column("seeds")
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            place, source, source_place = (lists.flatten().field(c).to_numpy(zero_copy_only=False) for c in ("place", "source_id", "source_place"))
            order = np.lexsort((place, owner))
            at, owner, source, source_place = place[order] // NEAR, owner[order], source[order], source_place[order]
            source_at, gap = source_place // NEAR, source_place % NEAR
            apart = (source[1:] != source[:-1]) | (gap[:-1] == 0) | (source_at[1:] != source_at[:-1] + gap[:-1])
            n_apart = np.concatenate([[0], np.cumsum(apart)])
            name = mix(mix(source.astype(np.uint64)) + source_at.astype(np.uint64))
            for size in SEED_RUNS:
                h, begin = shingle_hashes(name, owner, size)
                keys, which = keys_of(h, owner[begin])
                begin = begin[which]
                new = (n_apart[begin + size - 1] > n_apart[begin]) | (keys & 1 == 1)
                keys, begin = keys[new], begin[new]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(ids[owner[begin]]), pa.array(at[begin]), pa.array(at[begin + size - 1])],
                    ["seed", "doc_id", "at", "last_at"],
                )

    return (
        found.where(F.col("seed").bitwiseAND(1) == 0).groupBy("doc_id")
        .agg(F.collect_set(F.struct("place", "source_id", "source_place")).alias("seeds"))
        .mapInArrow(run, "seed long, doc_id long, at long, last_at long")
    )


def with_first(found: DataFrame) -> DataFrame:
    """``found`` (seed, doc_id and places) where other documents have the seed too, with the
    document ``source_id`` and the places where it comes first."""
    places = found.columns[2:]
    first = (
        found.groupBy("seed").agg(F.min(F.struct("doc_id", *places)).alias("first"), F.max("doc_id").alias("last"))
        .where("first.doc_id < last")
        .select("seed", F.col("first.doc_id").alias("source_id"), *(F.col(f"first.{c}").alias(f"source_{c}") for c in places))
    )
    return found.join(first, "seed")


def chains(at: np.ndarray, source_at: np.ndarray) -> list[np.ndarray]:
    """Disjoint collinear chains of matches, best first, as rising indices into the matches."""
    steps, source_steps = np.diff(at), np.diff(source_at)
    if ((steps > 0) & (source_steps > 0) & (GAP_COST * (steps + source_steps) < 1)).all():
        # Every match gains by the one before it: they are one chain.
        return [np.arange(len(at))] if len(at) > 1 else []
    order = np.lexsort((-source_at, at))
    x, y = at[order].tolist(), source_at[order].tolist()
    rank = (np.unique(source_at[order], return_inverse=True)[1] + 1).tolist()
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (max(rank) + 1)
    score, before = [0.0] * len(x), [-1] * len(x)
    for i in range(len(x)):
        # Best score + cost * position among matches that end before this one in the source.
        best, r = (-1e18, -1), rank[i] - 1
        while r > 0:
            best = max(best, tree[r])
            r &= r - 1
        joined = best[0] - GAP_COST * (x[i] + y[i])
        if joined > 0:
            before[i] = best[1]
        score[i] = 1 + max(joined, 0.0)
        entry, r = (score[i] + GAP_COST * (x[i] + y[i]), i), rank[i]
        while r < len(tree):
            tree[r] = max(tree[r], entry)
            r += r & -r
    used, out = [False] * len(x), []
    for i in sorted(range(len(x)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if len(chain) > 1:
            out.append(order[chain[::-1]])
    return out


def matched_chains(docs: DataFrame) -> DataFrame:
    """(doc_id, source_id, chains): chained seed matches with an earlier document, each with the
    bytes where its seeds start in both."""

    def chain(batches):
        for batch in batches:
            out = []
            pairs = batch.column("pairs")
            for i, (doc, source) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("source_id").to_pylist())):
                both = np.sort(pairs[i].values.to_numpy(zero_copy_only=False))
                at, source_at = both >> 32, both & 0xFFFFFFFF
                found = [{"at": at[c], "source_at": source_at[c]} for c in chains(at, source_at)]
                if found:
                    out.append({"doc_id": doc, "source_id": source, "chains": found})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    places = pa.list_(pa.int32())
    schema = pa.schema([("doc_id", pa.int64()), ("source_id", pa.int64()), ("chains", pa.list_(pa.struct([("at", places), ("source_at", places)])))])
    # Most seeds are in one document only. The others are kept, as they are read twice; all are exchanged once.
    single = with_first(seeds(docs).repartition("seed")).checkpoint()
    runs = with_first(seed_runs(single).repartition("seed"))

    def both(at: Column, source_at: Column) -> Column:
        return F.shiftleft(at, 32).bitwiseOR(source_at)

    start, last = both(F.col("at"), F.col("source_at")), both(F.col("last_at"), F.col("source_last_at"))
    matches = single.select("doc_id", "source_id", both(F.expr(f"place div {NEAR}"), F.expr(f"source_place div {NEAR}")).alias("pair")).union(
        runs.select("doc_id", "source_id", F.explode(F.array(start, last)))
    )
    return (
        matches.where("doc_id > source_id").groupBy("doc_id", "source_id").agg(F.collect_set("pair").alias("pairs"))
        .where(F.size("pairs") > 1)
        .mapInArrow(chain, "doc_id long, source_id long, chains array<struct<at array<int>, source_at array<int>>>")
    )


class Stretches(NamedTuple):
    """Pairs of word sequences to align: ``size`` words of one text from ``start`` on with
    ``source_size`` words of another from ``source_start`` on; backwards where ``step`` is -1."""

    start: np.ndarray
    size: np.ndarray
    source_start: np.ndarray
    source_size: np.ndarray
    step: np.ndarray

    def take(self, which: np.ndarray) -> Stretches:
        return Stretches(*(x[which] for x in self))


def alike(a: np.ndarray, b: np.ndarray, s: Stretches) -> np.ndarray:
    """Which words of ``a`` are matched when the starts of both sides of each stretch are aligned as
    far as they are alike. All stretches advance together, one edit at a time.

    After each number of edits, every diagonal (words of ``b`` less words of ``a``) keeps the
    furthest place it can reach. A matched word scores 2, an edit costs 2 for a changed word and 3 for an
    added or missing one. The alignment ends at its best score, and the search where all
    diagonals are ``MAX_GAP_WORDS`` changed words below it.
    """
    none = -(1 << 40)

    def extend(of: np.ndarray, i: np.ndarray, k: np.ndarray) -> np.ndarray:
        """Ends of the runs of equal words from word ``i`` of stretch ``of`` on diagonal ``k``."""
        i, left = i.copy(), np.arange(len(i))
        x, y, step = s.start[of] + s.step[of] * i, s.source_start[of] + s.step[of] * (i + k), s.step[of]
        room = np.minimum(s.size[of] - i, s.source_size[of] - i - k)
        n = 0
        while len(left):
            go = room > n
            go[go] = a[x[go] + n * step[go]] == b[y[go] + n * step[go]]
            i[left[~go]] += n
            left, x, y, step, room = left[go], x[go], y[go], step[go], room[go]
            n += 1
        return i

    active = np.arange(len(s.start))
    same = extend(active, np.zeros(len(active), np.int64), np.zeros(len(active), np.int64))
    best, best_edits, best_k = 2 * same, np.zeros(len(active), np.int64), np.zeros(len(active), np.int64)
    active = active[same < np.minimum(s.size, s.source_size)]
    reach, low = same[active][:, None], 0
    # Per number of edits: stretches, lowest diagonal, then per diagonal the end of the matched run, its start, the diagonal before.
    fronts = [(active, low, reach, reach, reach)]
    while len(active):
        edits, low = len(fronts), low - 1
        edge = np.full((len(active), 2), none)
        before = np.hstack([edge, reach, edge])
        k = np.arange(low, low + before.shape[1] - 2)
        start, origin = before[:, 1:-1] + 1, np.broadcast_to(k, (len(active), len(k))).copy()
        for other, d in ((before[:, 2:] + 1, 1), (before[:, :-2], -1)):
            further = other > start
            start, origin = np.where(further, other, start), np.where(further, k + d, origin)
        end = start + k
        inside = (start >= 0) & (start <= s.size[active][:, None]) & (end >= 0) & (end <= s.source_size[active][:, None])
        row, column = np.nonzero(inside)
        reach = np.full(start.shape, none)
        reach[row, column] = extend(active[row], start[row, column], k[column])
        score = np.where(inside, 2 * reach + k - 4 * edits, none)
        moved = np.where(reach > start, score, none)
        top = moved.argmax(axis=1)
        value = moved[np.arange(len(active)), top]
        better = value >= best[active]
        best[active[better]], best_edits[active[better]], best_k[active[better]] = value[better], edits, k[top[better]]
        reach = np.where(score >= best[active][:, None] - 2 * MAX_GAP_WORDS, reach, none)
        going, wide = (reach >= 0).any(axis=1), np.flatnonzero((reach >= 0).any(axis=0))
        if not len(wide):
            break
        part = slice(wide[0], wide[-1] + 1)
        active, low = active[going], low + int(wide[0])
        reach, start, origin = (x[going, part] for x in (reach, start, origin))
        fronts.append((active, low, reach, start, origin))
    # Back from the best ends, marking the matched runs.
    change = np.zeros(len(a) + 1, np.int64)

    def mark(of: np.ndarray, first: np.ndarray, end: np.ndarray) -> None:
        forward = s.step[of] > 0
        np.add.at(change, np.where(forward, s.start[of] + first, s.start[of] - end + 1), 1)
        np.add.at(change, np.where(forward, s.start[of] + end, s.start[of] - first + 1), -1)

    for edits in range(len(fronts) - 1, 0, -1):
        of = np.flatnonzero(best_edits == edits)
        if len(of):
            rows, low, reach, start, origin = fronts[edits]
            at = np.searchsorted(rows, of), best_k[of] - low
            mark(of, start[at], reach[at])
            best_k[of], best_edits[of] = origin[at], edits - 1
    mark(np.arange(len(same)), np.zeros(len(same), np.int64), same)
    return np.cumsum(change[:-1]) > 0


def long_stretches(matched: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches (first, end) with ``MIN_WORDS`` words or more, at least
    ``MIN_SIMILARITY`` of them matched and no gap over ``MAX_GAP_WORDS``; the longest first."""
    hit = np.flatnonzero(matched)
    if not len(hit):
        return []
    cuts = np.flatnonzero(np.diff(hit) > MAX_GAP_WORDS) + 1
    parts = [(int(p[0]), int(p[-1]) + 1) for p in np.split(hit, cuts)]
    out = []
    while parts:
        first, end = parts.pop()
        if end - first < MIN_WORDS:
            continue
        # A stretch has enough matches if this sum does not fall from its start to its end.
        total = np.concatenate([[0], np.cumsum(np.where(matched[first:end], 100 - round(100 * MIN_SIMILARITY), -round(100 * MIN_SIMILARITY)))])
        begin = np.searchsorted(-np.minimum.accumulate(total), -total)
        stop = int(np.argmax(np.arange(len(total)) - begin))
        inside = np.flatnonzero(matched[first + begin[stop] : first + stop]) + first + begin[stop]
        if stop - begin[stop] < MIN_WORDS or inside[-1] + 1 - inside[0] < MIN_WORDS:
            continue
        out.append((int(inside[0]), int(inside[-1]) + 1))
        parts += [(first, out[-1][0]), (out[-1][1], end)]
    return out


def joined_ranges(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges, one range after the other, and where each range begins there."""
    offsets = np.concatenate([[0], np.cumsum(end - first)])
    return np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], end - first), offsets


def aligned(text: Texts, pair: np.ndarray, size: np.ndarray, at: np.ndarray, source_at: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Repeated passages of the texts 0, 2, 4, ... in the texts after them: (pair of texts, first byte, end byte, words matched).

    Chain ``c`` is in the texts ``2 * pair[c]`` and ``2 * pair[c] + 1`` and has ``size[c]`` seeds; ``at`` and
    ``source_at`` are the bytes where those of all chains start in both. Each chain sees the words between
    its seeds and in the margins.
    """
    starts, ends, _ = text.words()
    running = text.running(fold_case=True)
    words = text.span_hash(running, starts, ends)
    begin = np.concatenate([[0], np.cumsum(size)])

    def around(side: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last byte that each chain sees."""
        first, last = text.bounds[side], text.bounds[side + 1]
        return np.clip(at[begin[:-1]] - MARGIN, first, last), np.clip(at[begin[1:] - 1] + 2 * MARGIN, first, last)

    def parts(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(ends, low, "right"), np.searchsorted(starts, high, "left")

    def seen(low: np.ndarray, high: np.ndarray, at: np.ndarray, of: np.ndarray):
        """Starts, ends and hashes of the words around the chains, where those of each begin, and the
        word of each seed. Words at the borders are cut there."""
        first, end = parts(low, high)
        which, offsets = joined_ranges(first, end)
        s, e, h = starts[which], ends[which], words[which]
        s[offsets[:-1]] = np.maximum(s[offsets[:-1]], low)
        e[offsets[1:] - 1] = np.minimum(e[offsets[1:] - 1], high)
        border = np.concatenate([offsets[:-1], offsets[1:] - 1])
        h[border] = text.span_hash(running, s[border], e[border])
        return s, e, h, offsets, np.clip(np.searchsorted(starts, at), first[of], end[of]) - first[of] + offsets[of]

    (low, high), (source_low, source_high) = around(2 * pair, at), around(2 * pair + 1, source_at)
    n_words, n_source = (np.subtract(*parts(*x)[::-1]) for x in ((low, high), (source_low, source_high)))
    # Repeated ids may name a text that ends before the chain.
    chained = np.flatnonzero((n_words > 0) & (n_source > 0))
    out = []
    for some in np.split(chained, np.flatnonzero(np.diff(np.cumsum((n_words + n_source)[chained]) // WORDS_AT_A_TIME)) + 1):
        if not len(some):
            continue
        seed, offset = joined_ranges(begin[some], begin[some + 1])
        of = np.repeat(np.arange(len(some)), size[some])
        first, end, a, a_from, i = seen(low[some], high[some], at[seed], of)
        _, _, b, b_from, j = seen(source_low[some], source_high[some], source_at[seed], of)
        head, tail = offset[:-1], offset[1:] - 1
        until, source_until = np.append(i[1:], 0), np.append(j[1:], 0)
        until[tail], source_until[tail] = a_from[1:], b_from[1:]
        one = np.ones(len(i), np.int64)
        after = Stretches(i, until - i, j, source_until - j, one)
        before = Stretches(i[head] - 1, i[head] - a_from[:-1], j[head] - 1, j[head] - b_from[:-1], -one[head])
        matched = alike(a, b, Stretches(*(np.concatenate(x) for x in zip(after, before))))
        # What lies between two seeds is aligned from its end too, if the first alignment did not come so far.
        between = until > i
        between[tail] = False
        between[between] = ~matched[until[between] - 1]
        matched |= alike(a, b, Stretches(until - 1, until - i, source_until - 1, source_until - j, -one).take(between))
        total = np.concatenate([[0], np.cumsum(matched)])
        for c in np.flatnonzero(100 * (total[a_from[1:]] - total[a_from[:-1]]) >= round(100 * MIN_SIMILARITY) * MIN_WORDS):
            for p, q in long_stretches(matched[a_from[c] : a_from[c + 1]]):
                p, q = p + a_from[c], q + a_from[c]
                out.append((int(pair[some[c]]), int(first[p]), int(end[q - 1]), int(total[q] - total[p])))
    return out


def repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, version, source_id, start, end, n_matched): byte spans of ``docs`` (doc_id,
    text) that repeat a passage of an earlier document. ``version`` is the hash of the text."""

    def align(batches):
        for batch in batches:
            doc, version, source, begin, source_begin = (
                batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "version", "source_id", "from", "source_from")
            )
            sizes = pc.add(pc.binary_length(batch.column("passage")), pc.binary_length(batch.column("source"))).to_numpy(zero_copy_only=False)
            for rows in np.split(np.arange(len(doc)), np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1):
                if not len(rows):
                    continue
                part = batch.slice(rows[0], len(rows))
                both = [x for two in zip(part.column("passage").to_pylist(), part.column("source").to_pylist()) for x in two]
                text = Texts(0, np.frombuffer(b"".join(both), np.uint8), np.concatenate([[0], np.cumsum([len(x) for x in both])]))
                chained = part.column("chains")
                pair = np.repeat(np.arange(len(rows)), chained.value_lengths().to_numpy(zero_copy_only=False))
                at, source_at = (chained.flatten().field(c) for c in ("at", "source_at"))
                size = at.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
                of = np.repeat(pair, size)
                at, source_at = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in (at, source_at))
                found = np.array(
                    aligned(text, pair, size, at - begin[rows][of] + text.bounds[2 * of], source_at - source_begin[rows][of] + text.bounds[2 * of + 1]),
                    np.int64,
                ).reshape(-1, 4)
                row = rows[found[:, 0]]
                shift = begin[row] - text.bounds[2 * found[:, 0]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (doc[row], version[row], source[row], found[:, 1] + shift, found[:, 2] + shift, found[:, 3])],
                    ["doc_id", "version", "source_id", "start", "end", "n_matched"],
                )

    # Both joins read the same rows by the same key, so texts are exchanged once.
    raw = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").alias("_key"), F.col("text").cast("binary").alias("raw"))

    def with_passage(rows: DataFrame, key: str, at: str, name: str, begin: str) -> DataFrame:
        """Cut the part with chains, and a margin, out of the text that ``key`` names."""
        start = F.greatest(F.array_min(F.transform("chains", lambda c: F.element_at(c[at], 1))) - MARGIN, F.lit(0))
        length = F.array_max(F.transform("chains", lambda c: F.element_at(c[at], -1))) + 2 * MARGIN - start
        return rows.join(raw, F.col(key) == F.col("_key")).select(
            *rows.columns, start.alias(begin), F.expr("xxhash64(raw)").alias(f"{name}_version"),
            F.substring("raw", start + 1, length).alias(name),
        )

    rows = with_passage(matched_chains(docs), "doc_id", "at", "passage", "from")
    rows = with_passage(rows, "source_id", "source_at", "source", "source_from")
    return rows.select(
        "doc_id", F.col("passage_version").alias("version"), "source_id", "from", "passage", "source_from", "source", "chains"
    ).mapInArrow(align, "doc_id long, version long, source_id long, start long, end long, n_matched long")


def spans_per_document(docs: DataFrame) -> DataFrame:
    """(doc_id, version, spans): all repeated spans of each text, sorted by their start."""
    return repeated_passages(docs).groupBy("doc_id", "version").agg(
        F.array_sort(F.collect_set(F.struct("start", "end", "source_id", "n_matched"))).alias("spans")
    )


def without_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; other columns are unchanged."""
    names = docs.columns

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("_spans").to_pylist()):
                if spans:
                    raw, kept, done = texts[i].encode(), [], 0
                    for s in spans:
                        kept.append(raw[done : max(done, s["start"])])
                        done = max(done, s["end"])
                    texts[i] = b"".join([*kept, raw[done:]]).decode("utf-8", "ignore")
            columns = [pa.array(texts, pa.string()) if c == "text" else batch.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names)

    found = spans_per_document(docs).select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("spans").alias("_spans"))
    same = (F.col("doc_id") == F.col("_id")) & (F.expr("xxhash64(cast(text as binary))") == F.col("_version"))
    return docs.join(found, same, "left").select(*names, "_spans").mapInArrow(cut, docs.schema)


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of every document: how many, their bytes, where they were first."""
    docs = read_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = spans_per_document(docs)
    sized = docs.select("doc_id", F.expr("xxhash64(cast(text as binary))").alias("version"), F.octet_length("text").alias("n_bytes"))
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    return sized.join(found, ["doc_id", "version"], "left").select(
        "doc_id", F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"), F.size(spans).cast("long").alias("n_spans"),
        F.array_distinct(F.transform(spans, lambda s: s["source_id"])).alias("source_ids"), spans.alias("spans"),
    )
