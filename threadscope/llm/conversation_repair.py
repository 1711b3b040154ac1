"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn and then pairs of user and assistant turns, or
nothing at all. Edits lead there: keep a turn (K, free), change its role to user or assistant
(R), delete it (D) or insert an empty turn (I). The cheapest edits are found by parsing. The
grammar is in Chomsky normal form: a symbol (p, q) stands for turns that lead from state p of a
sound conversation to state q, and is made of (p, r) and (r, q), or of one turn edited, with
all insertions after it. Each cell of the chart keeps the smallest (cost, audit) per symbol, the
audit being the letters of the edits. Spans are combined bottom-up by their length. As a symbol
names the states at both ends, every way to cut a span in two gives the same smallest value, so
one cut per span is enough and the chart has as many cells as turns. Audits of the same span and
cost are never prefixes of each other (a longer one would hold more insertions, and cost more),
so the smallest audit of a span stays part of the smallest whole.

Defined results: a null role or text is one space; turns are taken by turn number, nulls first,
equal numbers by role and text; a null conversation id is a conversation; repeated rows are
duplicates; other columns are ignored; an empty table gives an empty result. A conversation is
one value, as in the result, and must fit in a task's memory.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadscope.llm.workers import kept

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
COLUMNS = ["conv_id", *COUNTS, "audit", "repaired"]
RESULT = f"conv_id long, {' long, '.join(COUNTS)} long, audit string, repaired array<struct<role string, text string>>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
RE_ROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

# States of a sound conversation: nothing yet, after the system turn, after a user's, after an
# assistant's; and where the initial of the next role leads.
START, SYSTEM, USER, ASSISTANT = range(4)
STEPS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)
# Cells of spans up to this length are kept, as they recur in most conversations.
CACHED_SPAN = 8
CACHED_SPANS = 1 << 16


def _joined(left: dict, right: dict) -> dict:
    """Cells (p, q) of two neighbouring spans together."""
    best = {}
    for (p, r), (cost, audit) in left.items():
        for (s, q), (more, rest) in right.items():
            if r == s and ((p, q) not in best or (cost + more, audit + rest) < best[p, q]):
                best[p, q] = cost + more, audit + rest
    return best


def _closure() -> dict:
    """Cheapest insertions, none included, from each state to each other."""
    one = {(p, q): (INSERT, "I") for role in "ua" for p, q in STEPS[role].items()}
    cells = {(p, p): (0, "") for p in range(4)}
    while (longer := cells | {k: min(v, cells.get(k, v)) for k, v in _joined(cells, one).items()}) != cells:
        cells = longer
    return cells


INSERTIONS = _closure()


def _turn(symbol: str) -> dict:
    """Cells of one turn. ``symbol`` is the initial of its role, upper-case if the turn is cut
    off, or '-' if it must go."""
    cells = {(p, p): (DELETE, "D") for p in range(4)}
    if symbol != "-":
        cut = CUT_OFF if symbol.isupper() else 0
        edits = [(RE_ROLE + cut, "R", role) for role in "ua"] + [(cut, "K", symbol.lower())]
        for cost, letter, role in edits:
            for p, q in STEPS.get(role, {}).items():
                cells[p, q] = min((cost, letter), cells.get((p, q), (cost, letter)))
    return _joined(cells, INSERTIONS)


def _short_span(symbols: str) -> dict:
    cells = kept("cells of short spans of turns", dict)
    if symbols not in cells:
        if len(cells) >= CACHED_SPANS:
            cells.clear()
        half = len(symbols) // 2
        cells[symbols] = _joined(_short_span(symbols[:half]), _short_span(symbols[half:])) if half else _turn(symbols)
    return cells[symbols]


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits of a conversation; see :func:`_turn`."""
    cells = [_short_span(symbols[i : i + CACHED_SPAN]) for i in range(0, len(symbols), CACHED_SPAN)]
    while len(cells) > 1:
        cells = [_joined(*cells[i : i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    whole = _joined(INSERTIONS, cells[0]) if cells else INSERTIONS
    return min(whole[START, q] for q in COMPLETE if (START, q) in whole)


def edited(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """The turns (role, text) after the edits. How many are left tells which role each has."""
    left, rows = len(audit) - audit.count("D"), iter(turns)
    out: list[tuple[str, str]] = []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(rows)
        if edit != "D":
            out.append((role if edit == "K" else ("user", "assistant")[(len(out) - left) % 2], text))
    return out


def examine(numbers: list[int | None], turns: list[tuple[str, str]]) -> tuple:
    """Everything in ``RESULT`` after the id, for turns in order."""
    seen, symbols, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        said = text.rstrip(WHITE_SPACE)
        fault = "blank" if not said else "duplicate" if (role, text) in seen else "" if said.endswith(SENTENCE_ENDS) else "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        known = role[0] if role[:1] in STEPS else "x"
        symbols.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)
    given = [n for n in numbers if n is not None]
    gaps = max(given) - min(given) + 1 - len(set(given)) if given else 0
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits("".join(symbols))
    return gaps, *faults.values(), illegal, cost, audit, edited(turns, audit)


def repair(conversations: DataFrame) -> DataFrame:
    """One row (``RESULT``) per conversation of ``conversations`` (conv_id, turn, role, text).

    ``gaps`` counts turn numbers missing between the first and the last. Each turn has at most one
    fault: ``blank``, ``duplicate`` (role and text came before) or ``truncated`` (doesn't end like
    a sentence); blank and duplicate turns are always deleted. ``illegal`` counts neighbouring
    turns whose roles can't follow each other. ``cost`` and ``audit`` describe the edits, and
    ``repaired`` is the sound conversation.
    """
    text = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    whole = (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)
        .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )

    def run(batches):
        entry = pa.struct([("role", pa.string()), ("text", pa.string())])
        kinds = [pa.int64()] * 7 + [pa.string(), pa.list_(entry)]
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for conv_id, turns in zip(*(c.slice(at, 256).to_pylist() for c in batch.columns)):
                    rows.append((conv_id, *examine([t["turn"] for t in turns], [(t["role"], t["text"]) for t in turns])))
                *plain, repaired = zip(*rows)
                repaired = [[{"role": role, "text": text} for role, text in c] for c in repaired]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip([*plain, repaired], kinds)], COLUMNS)

    return whole.mapInArrow(run, RESULT)
