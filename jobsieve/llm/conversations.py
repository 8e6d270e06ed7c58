"""Conversation repair: the cheapest edits that give a chat its proper turn order.

A proper conversation is empty, or an optional system turn and then user and
assistant in turn, ending with the assistant.  Turns can be kept, given
another role, deleted or inserted.  The cheapest edits are a shortest path
over four states (what the last kept turn was), found backwards by Viterbi's
algorithm.

A conversation can be of any length, so it is cut into chunks that separate
tasks work on.  Each chunk starts from a guess of the costs behind it.  If the
next chunk's costs turn out to differ from the guess by more than a constant,
a further pass runs the conversation's chunks from these costs; after a few
turns, nearly all guesses lead to the same costs but for a constant, so few
passes are needed.  The stitched costs then tell every chunk which edits lie
on the cheapest path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsieve.llm.common import shuffle_partitions, stored

CHUNK_TURNS = 10_000
CHUNK_CHARACTERS = 8_000_000
SPACE = " \t\n\r\x0b\x0c"
RELABEL, DELETE, INSERT, TRUNCATED_COST = 1, 2, 5, 5
# Faults of a turn; a turn's code is four times its role's place in ROLES, plus its fault.
FINE, TRUNCATED, BLANK, DUPLICATE = range(4)
ROLES = "sua"
OTHER_ROLE = 3
# States: nothing kept yet, or the last kept turn was of the system, the user, the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]  # state after the turn that must come next
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Costs behind the last turn: only an assistant's turn, or nothing at all, ends a conversation.
END_COSTS = [0, 2 * INSERT, INSERT, 0]
CHUNKS = (
    "chunk long, open boolean, codes binary, firsts array<struct<place: int, text_key: binary>>, "
    "roles array<string>, texts array<string>, first_turn long, last_turn long, turns long"
)


def _kept_state(state: int, role: int) -> int | None:
    """State after a kept turn, if its role may follow."""
    if role == 0:
        return SYSTEM if state == NOTHING else None
    return role + 1 if role != OTHER_ROLE and NEXT[state] == role + 1 else None


def _steps(code: int) -> list[list[tuple[str, int, int]]]:
    """For each state the edits of a turn as (initial, cost, next state), deletion first."""
    role, fault = divmod(code, 4)
    out = []
    for state in range(4):
        edits = [("D", DELETE, state)]
        if fault in (FINE, TRUNCATED):
            more = TRUNCATED_COST if fault == TRUNCATED else 0
            if (kept := _kept_state(state, role)) is not None:
                edits.append(("K", more, kept))
            edits.append(("R", RELABEL + more, NEXT[state]))
        out.append(edits)
    return out


STEPS = [_steps(code) for code in range(16)]


def costs_before(codes: bytes, end: list[int]) -> list[list[int]]:
    """Lowest cost from each turn on by state, given those behind the last turn; the latter come last."""
    out = [end]
    for code in reversed(codes):
        behind = out[-1]
        a, b, c, d = (min(cost + behind[to] for _, cost, to in edits) for edits in STEPS[code])
        c, d = min(c, d + INSERT), min(d, c + INSERT)
        out.append([min(a, c + INSERT), min(b, c + INSERT), c, d])
    return out[::-1]


def trace(codes: bytes, costs: list[list[int]], state: int, last: bool) -> tuple[str, int]:
    """Initials of the cheapest edits from ``state`` on, the first in ASCII order among equals, and the state they lead to."""
    edits = []
    for i, code in enumerate(codes):
        while True:
            left = costs[i][state]
            options = {edit: to for edit, cost, to in STEPS[code][state] if cost + costs[i + 1][to] == left}
            if "D" in options or left != INSERT + costs[i][NEXT[state]]:
                break
            edits.append("I")
            state = NEXT[state]
        edit = min(options)
        edits.append(edit)
        state = options[edit]
    while last and state in (SYSTEM, USER):
        edits.append("I")
        state = NEXT[state]
    return "".join(edits), state


def _level(costs: list[int]) -> tuple[int, ...]:
    """Costs without their common constant."""
    return tuple(c - min(costs) for c in costs)


def _chunks(turns: DataFrame) -> DataFrame:
    """Turns in order, packed into chunks: one for most conversations, several for long ones or where a task's range ends."""
    conv_type = turns.schema["conv_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        held: list[tuple] = []
        size, is_open, conv = 0, True, None  # the first conversation may have begun in the range before

        def row(still_open: bool) -> tuple:
            seen, firsts, codes = set(), [], bytearray()
            for place, (_, role, text) in enumerate(held):
                end = text.rstrip(SPACE)[-1:]
                key = xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}".encode())
                fault = BLANK if not end else DUPLICATE if key in seen else FINE if end in ".!?" else TRUNCATED
                if fault in (FINE, TRUNCATED):
                    seen.add(key)
                    firsts.append({"place": place, "text_key": key})
                initial = ROLES.find(role[:1]) if role else OTHER_ROLE
                codes.append(4 * (initial if initial >= 0 else OTHER_ROLE) + fault)
            known = [t for t, _, _ in held if t is not None]
            span = (known[0], known[-1]) if known else (None, None)
            return conv, chunk, still_open, bytes(codes), firsts if still_open else None, [r for _, r, _ in held], [t for _, _, t in held], *span, len(set(known))

        def batch_of(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            first = pa.list_(pa.struct([("place", pa.int32()), ("text_key", pa.binary())]))
            kinds = [kind, pa.int64(), pa.bool_(), pa.binary(), first, pa.list_(pa.string()), pa.list_(pa.string()), pa.int64(), pa.int64(), pa.int64()]
            names = ["conv_id", "chunk", "open", "codes", "firsts", "roles", "texts", "first_turn", "last_turn", "turns"]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        kind = None
        for batch in batches:
            done, kind = [], batch["conv_id"].type
            for conv_id, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
                full = len(held) >= CHUNK_TURNS or size >= CHUNK_CHARACTERS
                if held and (conv_id != conv or full):
                    goes_on = conv_id == conv
                    done.append(row(is_open or goes_on))
                    chunk, held, size, is_open = chunk + 1, [], 0, goes_on
                conv = conv_id
                held.append((turn, role, text))
                size += len(text)
            if done:
                yield batch_of(done, kind)
        if held:
            yield batch_of([row(True)], kind)

    order = ["conv_id", F.asc_nulls_first("turn"), "role", F.xxhash64("text")]
    rows = turns.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")))
    ranges = rows.repartitionByRange(shuffle_partitions(turns.sparkSession), *order).sortWithinPartitions(*order)
    return ranges.mapInArrow(pack, f"conv_id {conv_type}, {CHUNKS}")


def _mark_duplicates(parts: DataFrame) -> DataFrame:
    """Codes of the chunks of cut conversations, with the turns marked that an earlier chunk has too."""
    firsts = parts.select("head", "chunk", F.explode("firsts").alias("first")).select("head", "chunk", "first.*")
    again = firsts.groupBy("head", "text_key").agg(F.array_sort(F.collect_list(F.struct("chunk", "place"))).alias("all")).where(F.size("all") > 1)
    again = again.select(F.explode(F.slice("all", 2, F.size("all"))).alias("x")).groupBy("x.chunk").agg(F.collect_list("x.place").alias("places"))

    @F.pandas_udf("binary")
    def marked(codes: pd.Series, places: pd.Series) -> pd.Series:
        def mark(code: bytes, some) -> bytes:
            out = bytearray(code)
            for place in some if some is not None else ():
                out[place] = out[place] // 4 * 4 + DUPLICATE
            return bytes(out)

        return pd.Series([mark(*x) for x in zip(codes, places)], dtype=object)

    return parts.join(again, "chunk", "left").select("head", "chunk", marked("codes", "places").alias("codes"))


def _stitched_costs(parts: DataFrame) -> DataFrame:
    """For each chunk of a cut conversation the costs behind it, but for a constant: chunk, end."""

    @F.pandas_udf("array<long>")
    def start(codes: pd.Series, ends: pd.Series) -> pd.Series:
        return pd.Series([costs_before(c, [int(x) for x in e])[0] for c, e in zip(codes, ends)])

    def stitch(runs: pd.DataFrame) -> pd.DataFrame:
        """Follow the costs from the last chunk to the first, as far as they were run."""
        known: dict[int, dict] = {}
        for chunk, end, begin in zip(runs["chunk"], runs["end"], runs["start"]):
            known.setdefault(chunk, {})[_level(list(end))] = _level(list(begin))
        costs, found = _level(END_COSTS), []
        for chunk in sorted(known, reverse=True):
            if costs not in known[chunk]:
                return pd.DataFrame({"head": [runs["head"].iloc[0]], "chunk": [None], "end": [list(costs)]}).astype({"chunk": "Int64"})
            found.append((runs["head"].iloc[0], chunk, list(costs)))
            costs = known[chunk][costs]
        return pd.DataFrame(found, columns=["head", "chunk", "end"]).astype({"chunk": "Int64"})

    guess = F.array(*(F.lit(c).cast("long") for c in END_COSTS))
    wanted = parts.select("head").distinct().withColumn("end", guess)
    runs = None
    while True:
        new = stored(parts.join(wanted, "head").select("head", "chunk", "end", start("codes", "end").alias("start")), "chunk-costs")
        runs = new if runs is None else runs.unionByName(new)
        found = stored(runs.groupBy("head").applyInPandas(stitch, "head long, chunk long, end array<long>"), "stitched-costs")
        wanted = found.where("chunk is null").select("head", "end")
        if wanted.isEmpty():
            return found.select("chunk", "end")


def _plan_of_cut_conversations(chunks: DataFrame) -> DataFrame:
    """For the chunks of conversations with several: chunk, codes, the costs behind it, the state before it, and whether it is the last."""
    opened = chunks.where("open").select("conv_id", "chunk", "codes", "firsts")
    heads = opened.groupBy("conv_id").agg(F.min("chunk").alias("head"), F.max("chunk").alias("tail")).where("head < tail")
    parts = opened.join(heads.withColumnRenamed("conv_id", "cut_id"), F.col("conv_id").eqNullSafe(F.col("cut_id")))
    parts = stored(_mark_duplicates(parts.select("head", "chunk", "codes", "firsts")), "chunk-codes")
    ends = _stitched_costs(parts)

    @F.pandas_udf("array<int>")
    def exits(codes: pd.Series, ends: pd.Series) -> pd.Series:
        every = ((c, costs_before(c, [int(x) for x in e])) for c, e in zip(codes, ends))
        return pd.Series([[trace(c, costs, state, False)[1] for state in range(4)] for c, costs in every])

    def enter(some: pd.DataFrame) -> pd.DataFrame:
        some = some.sort_values("chunk")
        states = [NOTHING]
        for leads_to in some["exits"]:
            states.append(int(leads_to[states[-1]]))
        return pd.DataFrame({"chunk": some["chunk"], "state": states[:-1], "last": [False] * (len(some) - 1) + [True]})

    ended = stored(parts.join(ends, "chunk").withColumn("exits", exits("codes", "end")), "chunk-ends")
    entered = ended.select("head", "chunk", "exits").groupBy("head").applyInPandas(enter, "chunk long, state int, last boolean")
    return ended.select("chunk", F.col("codes").alias("cut_codes"), "end").join(entered, "chunk")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of all conversations and repair them with the cheapest edits.

    ``turns`` has conv_id, turn, role and text; each conversation is taken by
    turn, null turns first.  A turn is blank (only white space), a duplicate
    (an earlier one has its role and text) or truncated (does not end with one
    of ``.!?``); the first of these counts.  Blank and duplicate turns are
    deleted.  To keep a turn costs 0, to make it the user's or assistant's 1,
    to delete it 2, to insert an empty one 5, and a truncated turn that stays
    5 more.  Of equally cheap edits, those whose initials (D, I, K, R) come
    first in ASCII order are taken.

    Returns one row for each chunk of a conversation, in the order of
    ``chunk``: conv_id, chunk, edits (initials), codes (role and fault of each
    turn), roles and texts of the repaired turns, original initials, and
    first_turn, last_turn and turns (different ones).  A null role or text
    counts as one space, all rows with a null conv_id are one conversation,
    repeated rows are duplicates, other columns are not read, and an empty
    table gives no rows.
    """
    chunks = stored(_chunks(turns), "chunks")
    rows = chunks.join(_plan_of_cut_conversations(chunks), "chunk", "left")
    conv_type = turns.schema["conv_id"].dataType.simpleString()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits, roles, texts, all_codes, initials = [], [], [], [], []
            columns = (batch[c].to_pylist() for c in ("codes", "cut_codes", "end", "state", "last", "roles", "texts"))
            for codes, cut_codes, end, state, last, old_roles, old_texts in zip(*columns):
                codes = codes if cut_codes is None else cut_codes
                found, _ = trace(codes, costs_before(codes, end or END_COSTS), state or NOTHING, last is not False)
                new_roles, new_texts, at, now = [], [], 0, state or NOTHING
                for edit in found:
                    if edit != "D":
                        now = SYSTEM if edit == "K" and codes[at] // 4 == 0 else NEXT[now]
                        new_roles.append(old_roles[at] if edit == "K" else NAMES[now])
                        new_texts.append("" if edit == "I" else old_texts[at])
                    at += edit != "I"
                edits.append(found)
                roles.append(new_roles)
                texts.append(new_texts)
                all_codes.append(codes)
                initials.append([r[:1] for r in old_roles])
            kinds = (pa.string(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.string()))
            made = [pa.array(c, k) for c, k in zip((edits, all_codes, roles, texts, initials), kinds)]
            names = ["conv_id", "chunk", "first_turn", "last_turn", "turns"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *made], [*names, "edits", "codes", "roles", "texts", "initials"])

    schema = f"conv_id {conv_type}, chunk long, first_turn long, last_turn long, turns long, edits string, codes binary, roles array<string>, texts array<string>, initials array<string>"
    return rows.mapInArrow(finish, schema)


def repair_report(repaired: DataFrame) -> DataFrame:
    """Faults, edits and a checksum of each conversation that ``repair_conversations`` returned.

    Returns conv_id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated, illegal (neighbours whose roles may
    not follow each other), cost, audit (initials of the edits) and
    repaired_sha256 (of the lines ``role:text``).  The chunks of a conversation
    are streamed in order, so a long one is never held as a whole.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    costs = {"K": 0, "R": RELABEL, "D": DELETE, "I": INSERT}

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, now, kind = None, None, None

        def result() -> tuple:
            gaps = now["last"] - now["first"] + 1 - now["turns"] if now["turns"] else 0
            return conv, gaps, *now["faults"][BLANK:], now["faults"][TRUNCATED], now["illegal"], now["cost"], "".join(now["audit"]), now["hash"].hexdigest()

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            done, kind = [], batch["conv_id"].type
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != conv:
                    if now is not None:
                        done.append(result())
                    conv, now = row["conv_id"], {"faults": [0] * 4, "illegal": 0, "cost": 0, "audit": [], "hash": hashlib.sha256(), "role": None, "first": None, "last": None, "turns": 0, "text": False}
                codes, edits = row["codes"], row["edits"]
                for fault in range(4):
                    now["faults"][fault] += sum(c % 4 == fault for c in codes)
                before = [] if now["role"] is None else [now["role"]]
                initials = before + row["initials"]
                now["illegal"] += sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                now["role"] = initials[-1]
                stays = (e for e in edits if e != "I")
                now["cost"] += sum(costs[e] for e in edits) + TRUNCATED_COST * sum(c % 4 == TRUNCATED and e != "D" for c, e in zip(codes, stays))
                now["audit"].append(edits)
                if row["turns"]:
                    now["turns"] += row["turns"] - (row["first_turn"] == now["last"])
                    now["first"] = row["first_turn"] if now["first"] is None else now["first"]
                    now["last"] = row["last_turn"]
                for role, text in zip(row["roles"], row["texts"]):
                    now["hash"].update(f"{'\n' * now['text']}{role}:{text}".encode())
                    now["text"] = True
            if done:
                yield batch_of(done)
        if now is not None:
            yield batch_of([result()])

    conv_type = repaired.schema["conv_id"].dataType.simpleString()
    in_order = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    return in_order.mapInArrow(combine, f"conv_id {conv_type}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
