"""Repairing the structure of conversations by the cheapest edits.

A conversation should be an optional system turn and then user and assistant in turn, ending with the
assistant. Rows may be kept, given another role or deleted, and turns without text inserted; blank
and repeated rows must go.

To such edits a row is one of few symbols, its role and fault. Four states tell what may follow
what has been written, and a symbol's transfer matrix holds the cheapest edits from each state to
each other. Matrices multiply (least sum for every middle state), so runs of rows that occur over and
over are worked out once: Re-Pair replaces the most frequent pairs of symbols of all conversations
by new symbols, each with its own matrix. Edits are kept as ropes, pairs of the parts' edits.

Rows lie in pieces, cut from the order of the whole table, so that a huge conversation is spread over tasks. Only its symbols
and edits, a byte or two for each row, pass through one task in order.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.staging import saved

#: What surrounds a text without being part of it.
WHITE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = ".!?"
DELETE, REROLE, INSERT, TRUNCATED = 2, 1, 5, 5

#: A row's symbol by fault, one letter for each kind of role: system, user, assistant, other.
SOUND, BLANK, REPEATED, CUT = "suao", "0123", "4567", "SUAO"
#: All rows that must go are one symbol of the grammar.
GONE = "-"
TERMINALS = SOUND + CUT + GONE
GRAMMAR = str.maketrans(BLANK + REPEATED, GONE * 8)
FIRST_RULE = 0x1000
#: Passes over the sequences that add rules, and pairs considered in each. More only save time later.
ROUNDS, PAIRS = 6, 200

#: Rows of a piece.
PIECE_ROWS = 512

#: States: nothing written, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: The state after a turn of a role, by the state before it.
AFTER = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: Cheapest insertions from each state to each other one.
INSERTED = {
    START: {START: "", USER: "I", ASSISTANT: "II"},
    SYSTEM: {SYSTEM: "", USER: "I", ASSISTANT: "II"},
    USER: {USER: "", ASSISTANT: "I"},
    ASSISTANT: {ASSISTANT: "", USER: "I"},
}
#: Insertions that end a conversation, by state.
ENDING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}

#: Edits as a string or a pair of ropes, and a matrix of their cost and themselves by state before and after.
Rope = str | tuple
Matrix = dict[int, dict[int, tuple[int, Rope]]]


def edits_of(rope: Rope) -> str:
    parts, open_parts = [], [rope]
    while open_parts:
        part = open_parts.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            open_parts += part[::-1]
    return "".join(parts)


def _cheapest(options: list[tuple[int, Rope]]) -> tuple[int, Rope]:
    """The option of least cost; of several, the one whose edits come first in the alphabet."""
    least = min(cost for cost, _ in options)
    tied = [option for option in options if option[0] == least]
    return tied[0] if len(tied) == 1 else min(tied, key=lambda option: edits_of(option[1]))


def symbol_matrix(symbol: str) -> Matrix:
    """Insertions and then the edit of one row."""
    extra = TRUNCATED if symbol in CUT else 0
    matrix: Matrix = {}
    for before in STATES:
        options: dict[int, list] = {}
        for state, inserted in INSERTED[before].items():
            done = INSERT * len(inserted)
            options.setdefault(state, []).append((done + DELETE, inserted + "D"))
            if symbol == GONE:
                continue
            for role, after in AFTER.items():
                if state in after and role == symbol.lower():
                    options.setdefault(after[state], []).append((done + extra, inserted + "K"))
                elif state in after and role != "s":
                    options.setdefault(after[state], []).append((done + REROLE + extra, inserted + "R"))
        matrix[before] = {after: _cheapest(found) for after, found in options.items()}
    return matrix


def product(one: Matrix, two: Matrix) -> Matrix:
    """The cheapest edits of two parts in a row."""
    matrix: Matrix = {}
    for before, reached in one.items():
        options: dict[int, list] = {}
        for middle, (cost, rope) in reached.items():
            for after, (more, rest) in two[middle].items():
                options.setdefault(after, []).append((cost + more, (rope, rest)))
        matrix[before] = {after: _cheapest(found) for after, found in options.items()}
    return matrix


def matrices(rules: Sequence[str]) -> dict[str, Matrix]:
    """The matrix of every symbol; rules are pairs of earlier symbols."""
    known = {symbol: symbol_matrix(symbol) for symbol in TERMINALS}
    for i, (one, two) in enumerate(rules):
        known[chr(FIRST_RULE + i)] = product(known[one], known[two])
    return known


def compressed(symbols: str, rules: Sequence[str]) -> str:
    for i, pair in enumerate(rules):
        symbols = symbols.replace(pair, chr(FIRST_RULE + i))
    return symbols


def _pairs(rules: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: Counter = Counter()
        for batch in batches:
            for symbols, n in zip(batch.column("symbols").to_pylist(), batch.column("n").to_pylist(), strict=True):
                short = compressed(symbols, rules)
                for pair, times in Counter(map("".join, zip(short, short[1:]))).items():
                    met[pair] += n * times
        yield pa.RecordBatch.from_arrays([pa.array(list(met), pa.string()), pa.array(list(met.values()), pa.int64())], names=["pair", "n"])

    return run


def grammar(sequences: DataFrame) -> list[str]:
    """Pairs of symbols worth one of their own, from all of ``sequences (symbols)``.

    Each round adds the most frequent pairs that share no symbol with one another, so that their counts hold together."""
    distinct = saved(sequences.groupBy("symbols").agg(F.count("*").alias("n")), "sequences")
    rules: list[str] = []
    for _ in range(ROUNDS):
        counts = distinct.mapInArrow(_pairs(rules), "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).filter("n > 1")
        used: set[str] = set()
        for row in counts.orderBy(F.desc("n"), "pair").limit(PAIRS).collect():
            if not used & set(row["pair"]):
                used |= set(row["pair"])
                rules.append(row["pair"])
        if not used:
            break
    return rules


class Repair:
    """The cheapest edits of one conversation, whose symbols come bit by bit."""

    def __init__(self, known: dict[str, Matrix], rules: Sequence[str]) -> None:
        self.known, self.short = known, lru_cache(100_000)(lambda symbols: compressed(symbols, rules))
        self.begin()

    def begin(self) -> None:
        # By state: cost, edits so far and their place in the alphabet among those of all states.
        self.reached: dict[int, tuple[int, Rope, int]] = {START: (0, "", 0)}

    def add(self, symbols: str) -> None:
        for symbol in self.short(symbols):
            matrix, found = self.known[symbol], {}
            for before, (cost, rope, place) in self.reached.items():
                for after, (more, rest) in matrix[before].items():
                    # All edits so far end with those of the same row, so none is the start of another:
                    # their order decides, whatever follows.
                    option = (cost + more, place, before, rest)
                    if after not in found or option[:2] < found[after][:2]:
                        found[after] = option
            order = sorted(found, key=lambda after: (found[after][1], edits_of(found[after][3])))
            self.reached = {
                after: (found[after][0], (self.reached[found[after][2]][1], found[after][3]), place) for place, after in enumerate(order)
            }

    def end(self) -> tuple[int, str]:
        """Cost and edits of the whole conversation."""
        cost, _, rope, rest = min((cost + INSERT * len(ENDING[state]), place, rope, ENDING[state]) for state, (cost, rope, place) in self.reached.items())
        return cost, edits_of((rope, rest))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order as pieces of one conversation each, numbered in the order of the table."""
    number = TaskContext.get().partitionId() << 33
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids = batch.column("conv_id")
        new = np.flatnonzero(pc.not_equal(ids.slice(1), ids.slice(0, n - 1)).to_numpy(zero_copy_only=False)) + 1
        cuts = [0, *new.tolist(), n]
        starts = np.array([at for a, b in zip(cuts, cuts[1:]) for at in range(a, b, PIECE_ROWS)], np.int64)
        offsets = np.append(starts, n)
        symbols = "".join(batch.column("symbol").to_pylist())
        turns = [[t for t in batch.column("turn").slice(a, b - a).to_pylist() if t is not None] for a, b in zip(offsets, offsets[1:])]
        lists = lambda name: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), batch.column(name))
        yield pa.RecordBatch.from_arrays(
            [
                ids.take(pa.array(starts)),
                pa.array(number + np.arange(len(starts))),
                pa.array([min(t, default=None) for t in turns], pa.int64()),
                pa.array([max(t, default=None) for t in turns], pa.int64()),
                pa.array([len(set(t)) for t in turns], pa.int64()),
                pa.array([symbols[a:b] for a, b in zip(offsets, offsets[1:])]),
                *map(lists, ("content", "role", "text")),
            ],
            names=["conv_id", "part", "first_turn", "last_turn", "turns", "symbols", "content", "role", "text"],
        )
        number += len(starts)


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _planned(rules: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The edits of every piece, and with a conversation's last piece its report."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repair = Repair(matrices(rules), rules)
        held: list[dict] = []
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if held and held[0]["conv_id"] != row["conv_id"]:
                    rows += _reported(held, *repair.end())
                    held = []
                    repair.begin()
                repair.add(row["symbols"].translate(GRAMMAR))
                held.append(row)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema(batch))
        if held:
            yield pa.RecordBatch.from_pylist(_reported(held, *repair.end()), schema(batch))

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        text, number = pa.string(), pa.int64()
        report = pa.struct([(name, text if kind == "string" else number) for name, kind in (c.split() for c in REPORT.split(", "))])
        return pa.schema([batch.schema.field("conv_id"), ("part", number), ("edits", text), ("written", number), ("system", pa.bool_()), ("report", report)])

    return run


def _reported(pieces: list[dict], cost: int, audit: str) -> list[dict]:
    symbols = "".join(p["symbols"] for p in pieces)
    count = lambda kinds: sum(map(symbols.count, kinds))
    roles = symbols.translate(str.maketrans(BLANK + REPEATED + CUT, SOUND * 3))
    timed = [p for p in pieces if p["turns"]]
    # A turn number on both sides of a cut counts once.
    distinct = sum(p["turns"] for p in timed) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(timed, timed[1:]))
    gaps = timed[-1]["last_turn"] - timed[0]["first_turn"] + 1 - distinct if timed else 0
    report = {
        "gaps": min(gaps, 2**63 - 1), "blank": count(BLANK), "duplicate": count(REPEATED), "truncated": count(CUT),
        "illegal": len(roles) - 1 - sum(map(roles.count, ("su", "ua", "au"))), "cost": cost, "audit": audit,
    }
    edited = np.flatnonzero(np.frombuffer(audit.encode(), np.uint8) != ord("I"))
    first = next((i for i, edit in enumerate(audit) if edit != "D"), None)
    system = first is not None and audit[first] == "K" and roles[first] == "s"
    rows, row, at, written = [], 0, 0, 0
    for piece in pieces:
        row += len(piece["symbols"])
        end = len(audit) if piece is pieces[-1] else int(edited[row - 1]) + 1
        edits = audit[at:end]
        rows.append({"conv_id": piece["conv_id"], "part": piece["part"], "edits": edits, "written": written, "system": system, "report": None})
        at, written = end, written + len(edits) - edits.count("D")
    rows[-1]["report"] = report
    return rows


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns that each piece's edits leave."""
    for batch in batches:
        which, places, roles, texts = [], [], [], []
        for i, row in enumerate(batch.to_pylist()):
            at, place = 0, row["written"]
            for edit in row["edits"]:
                if edit != "D":
                    # Behind a system turn the user has the odd places.
                    other = "assistant" if (place - row["system"]) % 2 else "user"
                    which.append(i)
                    places.append(place)
                    roles.append(row["role"][at] if edit == "K" else other)
                    texts.append("" if edit == "I" else row["text"][at])
                    place += 1
                at += edit != "I"
        columns = [batch.column("conv_id").take(pa.array(which, pa.int64())), pa.array(places, pa.int64()), pa.array(roles, pa.string()), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "place", "role", "text"])


def repaired(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation of ``rows (conv_id, turn, role, text)``, and its turns after the repair.

    The report has ``conv_id``; ``gaps``, the turn numbers missing between the first and the last;
    the rows that are ``blank``, else ``duplicate`` (role and text as in an earlier row), else
    ``truncated`` (without a mark that ends a sentence); ``illegal``, neighbouring roles that may not follow one another;
    and the ``cost`` and ``audit`` of the repair, a letter for each edit: D deletes a row, I inserts a turn without text, K keeps a row and
    R gives it another role. Of equally cheap repairs the first in the alphabet counts. The turns are ``conv_id``,
    ``place`` (from 0), ``role`` and ``text``.

    Rows go by ``turn``, nulls first, then by role and text. A null role or text is a space, roles
    count by their first letter, and rows without ``conv_id`` are left out. Other columns are ignored.
    """
    blank_if_null = lambda name: F.coalesce(name, F.lit(" ")).alias(name)
    rows = rows.filter("conv_id is not null").select("conv_id", F.col("turn").cast("long").alias("turn"), blank_if_null("role"), blank_if_null("text"))
    said = F.rtrim("text", F.lit(WHITE))
    letters = F.when(said == "", BLANK).when(F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), SOUND).otherwise(CUT)
    first = F.left("role", F.lit(1))
    letter = F.when(first == "s", 1).when(first == "u", 2).when(first == "a", 3).otherwise(4)
    rows = rows.withColumn("content", F.xxhash64("role", "text")).withColumn("symbol", F.substring(letters, letter, F.lit(1)))
    held = f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, part long"
    pieces = saved(
        rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(16)))
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(_pieces, f"{held}, first_turn long, last_turn long, turns long, symbols string, content array<long>, role array<string>, text array<string>"),
        "pieces",
    )
    said_before = Window.partitionBy("conv_id", "content").orderBy("part", "at")
    each = pieces.select("conv_id", "part", F.posexplode("content").alias("at", "content"))
    again = each.withColumn("nth", F.row_number().over(said_before)).filter("nth > 1").groupBy("conv_id", "part").agg(F.collect_list("at").alias("again"))
    marked = F.transform(
        F.split("symbols", ""), lambda s, i: F.when(F.array_contains("again", i), F.translate(s, SOUND + CUT, REPEATED * 2)).otherwise(s)
    )
    sequences = pieces.drop("content", "role", "text").join(again, ["conv_id", "part"], "left")
    sequences = saved(sequences.withColumn("symbols", F.when(F.col("again").isNull(), F.col("symbols")).otherwise(F.array_join(marked, ""))).drop("again"), "symbols")

    rules = grammar(sequences.select(F.translate("symbols", BLANK + REPEATED, GONE * 8).alias("symbols")))
    planned = sequences.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    planned = saved(planned.mapInArrow(_planned(rules), f"{held}, edits string, written long, system boolean, report struct<{REPORT.replace(' ', ':').replace(',:', ',')}>"), "edits")
    report = planned.filter("report is not null").select("conv_id", "report.*")
    turns = pieces.select("conv_id", "part", "role", "text").join(planned.drop("report").hint("merge"), ["conv_id", "part"])
    return report, turns.mapInArrow(_edited, f"{held.split(',')[0]}, place long, role string, text string")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, done = None, None, []
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, role, text in zip(*(batch.column(k).to_pylist() for k in ("conv_id", "role", "text")), strict=True):
            if digest is None or conv_id != current:
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], kind), pa.array([d for _, d in done], pa.string())], names=["conv_id", "sha256"])
        done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])


def digests(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's turns, written as ``role:text`` and joined by newlines."""
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(_digested, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
