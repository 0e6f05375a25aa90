"""Replay games into position occurrences with one Arrow-batched Python pass.

Each input game row fans out to one row per position it passes through. The
move logic needs the board before each move, so it runs inside `mapInArrow`,
where the games of a batch are played side by side; Spark spreads the games
over tasks. Pass-through columns are repeated with one Arrow `take` per output
batch, and batches are cut by the length of their games.

The replay output carries one extra row per rejected or cut-short game
(`ply` null, `reason` set), so a single pass feeds both the positions and the
reject counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boardstats.functions.boards import can_join, move_codes, pack_texts, play, unpack
from boardstats.functions.fen import position_key
from boardstats.functions.movetext import STANDARD, mainline_moves, read_start, replay_moves

POSITIONS_AT_ONCE, PACKED_AT_ONCE = 1 << 17, 1 << 19  # texts take more memory
# A position as numbers, which Spark groups and shuffles with less work than its text.
NUMBERS = ("a", "b", "c", "d", "state")
PACKED = T.StructType([T.StructField(n, T.LongType()) for n in NUMBERS])


def _read(pgn: str | None) -> tuple:
    """Start board, moves, whether there are tags, and reason; `play` takes codes as moves, a Board texts."""
    board, movetext, tagged, reason = read_start(pgn)
    if board is None:
        return None, [], tagged, reason
    together = board is STANDARD or can_join(board)
    return board, (move_codes if together else mainline_moves)(movetext), tagged, together


def _replayed(
    games: Sequence[tuple], packed: bool
) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array, list[tuple[int, int | None, str]]]:
    """Game number, ply, key and clocks of every position, and (game, last ply, reason) of games rejected or cut short."""
    together: dict[bool, list] = {True: [], False: []}  # by whether White begins
    parts, rejected = [], []
    for i, (board, moves, tagged, how) in enumerate(games):
        if board is None:
            rejected.append((i, None, how))
        elif how is True:
            together[board.white_to_move].append((i, board, moves, tagged))
        else:
            fens, reason = replay_moves(board, moves)
            fields = [fen.rsplit(" ", 2) for fen in fens]
            keys, clocks = [f[0] for f in fields], [f"{f[1]} {f[2]}" for f in fields]
            keys = pack_texts(keys) if packed else pa.array(keys, pa.string())
            parts.append((np.full(len(fens), i), np.arange(len(fens)), keys, pa.array(clocks, pa.string())))
            if reason:
                rejected.append((i, len(fens) - 1, reason))
    for group in filter(None, together.values()):
        numbers, boards, moves, tagged = zip(*group, strict=True)
        played, plies, keys, clocks = play(boards, moves, packed)
        unread = (played == 0) & ~np.array(tagged)  # neither tags nor moves
        at = np.repeat(np.arange(len(group)), played + 1)
        if unread.any():
            kept = ~unread[at]
            at, plies, keys, clocks = at[kept], plies[kept], keys.filter(pa.array(kept)), clocks.filter(pa.array(kept))
        parts.append((np.array(numbers)[at], plies, keys, clocks))
        for k in np.flatnonzero(unread | (played < [len(m) for m in moves])).tolist():
            rejected.append((numbers[k], None, "no_game") if unread[k] else (numbers[k], int(played[k]), "truncated"))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), pack_texts([]) if packed else pa.array([], pa.string()), pa.array([], pa.string()), rejected
    number, plies, keys, clocks = zip(*parts, strict=True)
    return np.concatenate(number), np.concatenate(plies), pa.concat_arrays(keys), pa.concat_arrays(clocks), rejected


def _columns(keys: pa.Array) -> pa.Array:
    """Packed keys as a struct of numbers."""
    numbers = np.frombuffer(keys.buffers()[1], np.int64, 5 * len(keys), keys.offset * keys.type.byte_width).reshape(-1, 5)
    return pa.StructArray.from_arrays([pa.array(numbers[:, i]) for i in range(5)], list(NUMBERS))


def _first_times(*columns: np.ndarray) -> np.ndarray:
    """Marks the first row of each combination of small numbers."""
    key = columns[0].astype(np.int64)
    for c in columns[1:]:
        key = np.unique(key, return_inverse=True)[1] * (int(c.max(initial=0)) + 1) + c
    first = np.zeros(len(key), bool)
    first[np.unique(key, return_index=True)[1]] = True
    return first


def _replay_batches(
    batches: Iterator[pa.RecordBatch], keep: Sequence[str], with_next: bool, once: bool, clocks: bool = True, packed: bool = False
) -> Iterator[pa.RecordBatch]:
    enough = PACKED_AT_ONCE if packed else POSITIONS_AT_ONCE
    for batch in batches:
        low, positions, read = 0, 0, []
        for pgn in batch.column("pgn"):
            read.append(_read(pgn.as_py()))
            positions += len(read[-1][1]) + 1
            if positions >= enough:
                yield _replay_games(batch.slice(low, len(read)), read, keep, with_next, once, clocks, packed)
                low, positions, read = low + len(read), 0, []
        if read:
            yield _replay_games(batch.slice(low), read, keep, with_next, once, clocks, packed)


def _replay_games(
    games: pa.RecordBatch, read: Sequence[tuple], keep: Sequence[str], with_next: bool, once: bool, clocks: bool, packed: bool
) -> pa.RecordBatch:
    number, plies, keys, counted, rejected = _replayed(read, packed)
    lasts = np.zeros(games.num_rows, np.int64)
    np.maximum.at(lasts, number, plies)
    text, texts = ("fen", pc.binary_join_element_wise(keys, counted, " ")) if clocks else ("position", _columns(keys) if packed else keys)
    columns = {"ply": pa.array(plies, pa.int32()), "plies": pa.array(lasts[number], pa.int32()), text: texts}
    if with_next or once:
        ids = keys.dictionary_encode().indices.to_numpy()
    if with_next:
        ends = plies == lasts[number]
        following = np.arange(1, len(plies) + 1)
        columns[f"next_{text}"] = texts.take(pa.array(following, pa.int64(), mask=ends))
        reached = np.where(ends, 0, np.append(ids[1:], 0) + 1)
        columns["first_time"] = pa.array(_first_times(number, ids, reached))
    rows = pa.RecordBatch.from_pydict({"game": pa.array(number), **columns})
    if once:
        rows = rows.filter(pa.array(_first_times(number, ids)))
    out = pa.Table.from_batches([rows])
    if rejected:
        which, last, reasons = zip(*rejected, strict=True)
        extra = {"game": which, "plies": pa.array(last, pa.int32()), "reason": reasons}
        extra |= {"first_time": [False] * len(which)} if with_next else {}
        out = pa.concat_tables([out, pa.table(extra)], promote_options="default")
    else:
        out = out.append_column("reason", pa.nulls(len(out), pa.string()))
    kept = games.select(list(keep)).take(out.column("game").combine_chunks())
    names = [*columns, "reason"]
    return pa.RecordBatch.from_arrays([*kept.columns, *(out.column(c).combine_chunks() for c in names)], names=[*keep, *names])


def replay(
    games: DataFrame, keep: Sequence[str], with_next: bool = False, once: bool = False, clocks: bool = False, packed: bool = False
) -> DataFrame:
    """Replay the `pgn` column; output `keep` columns plus ply, plies, position, [next_position, first_time,] reason.

    Positions are keys of four FEN fields; with `clocks`, whole FENs take their
    place as fen and next_fen. `plies` is the game's last ply (its length);
    `next_position` is that of the following ply, so consecutive pairs need no
    shuffle. `first_time` marks the
    first occurrence of a pair of positions in its game, so games having a pair
    are counted without gathering their ids. With `once`, a game gives each
    position only at the first ply that reached it (not to be combined with
    `with_next`). With `packed`, positions are structs of numbers that are equal
    where the keys are; `spelled` turns them into keys.

    Rows with `ply` set are positions; rows with `ply` null record a game that
    was rejected (empty, no_game, variant, bad_fen) or cut short (truncated).
    """
    from boardstats.session import ship_helpers

    ship_helpers()
    keep, text, kind = list(keep), "fen" if clocks else "position", PACKED if packed else T.StringType()
    source = games.select(*keep, "pgn")
    fields = [source.schema[c] for c in keep] + [
        T.StructField("ply", T.IntegerType()),
        T.StructField("plies", T.IntegerType()),
        T.StructField(text, kind),
    ]
    if with_next:
        fields += [T.StructField(f"next_{text}", kind), T.StructField("first_time", T.BooleanType())]
    fields.append(T.StructField("reason", T.StringType()))
    schema = T.StructType(fields)
    return source.mapInArrow(lambda it: _replay_batches(it, keep, with_next, once, clocks, packed), schema)


def _spell_batches(batches: Iterator[pa.RecordBatch], packed: Sequence[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name in packed:
            numbers = np.stack([n.to_numpy() for n in batch.column(name).flatten()], axis=1)
            batch = batch.set_column(batch.schema.get_field_index(name), name, unpack(numbers))
        yield batch


def spelled(df: DataFrame) -> DataFrame:
    """Packed positions, none of them null, as the keys they stand for."""
    packed = [f.name for f in df.schema if f.dataType == PACKED]
    fields = [T.StructField(f.name, T.StringType()) if f.name in packed else f for f in df.schema]
    return df.mapInArrow(lambda it: _spell_batches(it, packed), T.StructType(fields))


def positions_of(replayed: DataFrame) -> DataFrame:
    """Position rows of a replay, with the four-field `position` key."""
    rows = replayed.where(F.col("ply").isNotNull())
    return rows.withColumn("position", position_key(F.col("fen"))) if "fen" in rows.columns else rows


def transitions_of(replayed: DataFrame) -> DataFrame:
    """One row per move: the positions before and after it (`position`, `next_position`)."""
    return positions_of(replayed).where(F.col("next_position").isNotNull())


def rejects_of(replayed: DataFrame) -> DataFrame:
    return replayed.where(F.col("ply").isNull())
