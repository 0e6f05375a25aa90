"""Many standard chess games replayed side by side.

Each step plays one ply of all games with NumPy, on 64-bit sets of squares, and
the FENs are put together by Arrow. Rules and results are those of
`boardstats.functions.board.Board`, which reads the start positions and plays
the Chess960 games.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from boardstats.functions.board import DIAGONAL, EMPTY, PATHS, SQUARES, STRAIGHT, Board, sq_name
from boardstats.functions.movetext import TOKEN_RE, mainline_moves

CELLS = EMPTY + "PNBRQKpnbrqk"  # a cell's number is its place here
BIT = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64))
# Kinds of moves: a pawn's step, the pieces N B R Q K, and a pawn's capture.
STEP, KING, CAPTURE = 0, 5, 6
PIECE = np.array([1, 2, 3, 4, 5, 6, 1])


def _squares(found) -> np.uint64:
    return np.uint64(sum(1 << s for s in found))


def _pawn_starts(white: bool, to: int, takes: bool) -> list[int]:
    """Squares from which a pawn may step or capture to `to`."""
    back = -8 if white else 8
    if takes:
        return [to + back + d for d in (-1, 1) if 0 <= to + back < 64 and 0 <= (to & 7) + d < 8]
    twice = [to + 2 * back] if to >> 3 == (3 if white else 4) else []
    return [s for s in (to + back, *twice) if 0 <= s < 64]


BETWEEN = np.zeros((64, 64), np.uint64)
for _pair, _passed in (STRAIGHT | DIAGONAL).items():
    BETWEEN[_pair] = _squares(_passed)
_FROM = {p: [_squares(a for a in range(64) if (a, b) in PATHS[p]) for b in range(64)] for p in "NBRQK"}
# By colour (Black first), kind of move and target square: where the move may start on an empty board.
REACH = np.array([
    [[_squares(_pawn_starts(w, s, False)) for s in range(64)], *_FROM.values(), [_squares(_pawn_starts(w, s, True)) for s in range(64)]]
    for w in (False, True)
])
# Start squares that a move text leaves open, by file and rank (8: not given).
NAMED = np.array([[_squares(s for s in range(64) if f in (8, s & 7) and r in (8, s >> 3)) for r in range(9)] for f in range(9)])
# Castling rights (K 1, Q 2, k 4, q 8) that stay when a piece leaves or enters a square.
KEPT = np.full(64, 15)
for _name, _lost in {"h1": 1, "a1": 2, "e1": 3, "h8": 4, "a8": 8, "e8": 12}.items():
    KEPT[SQUARES[_name]] = 15 - _lost
RIGHTS = ((1, True, True), (2, True, False), (4, False, True), (8, False, False))

SAN = re.compile(r"(?:([NBRQK])([a-h]?)([1-8]?)(x?)|(?:([a-h])(x))?)([a-h][1-8])(?:=([NBRQ]))?")
UNREADABLE = 1 << 24
NO_MOVE, END, SEVERAL = -1, -2, -3
BRACES, COMMENT = re.compile(r"\{[^}]*\}?"), re.compile(r"\{[^}]*\}?|;[^\n]*")


def move_code(san: str) -> int:
    """A move text as one number: kind, target, file and rank of the start, capture, promotion and castling."""
    text = san[:-1] if san.endswith(("+", "#")) else san
    if text in ("O-O", "O-O-O"):
        return (1 if text == "O-O" else 2) << 21
    m = SAN.fullmatch(text)
    if not m or bool(m[8]) != (not m[1] and m[7][1] in "18"):
        return UNREADABLE
    kind = "NBRQK".index(m[1]) + 1 if m[1] else CAPTURE if m[6] else STEP
    file, rank = m[2] or m[5], m[3]
    named = ("abcdefgh".index(file) if file else 8) << 9 | (int(rank) - 1 if rank else 8) << 13
    return kind | SQUARES[m[7]] << 3 | named | bool(m[4] or m[6]) << 17 | ("NBRQ".index(m[8]) + 2 if m[8] else 0) << 18


class _Words(dict):
    """What a piece of movetext without spaces holds: one move's code, nothing, the game's end, or more."""

    def __missing__(self, word: str) -> int:
        moves = mainline_moves(word)
        ends = any(m.lastgroup == "result" for m in TOKEN_RE.finditer(word))
        found = SEVERAL if len(moves) + ends > 1 else END if ends else move_code(moves[0]) if moves else NO_MOVE
        if len(self) > 200_000:
            self.clear()
        self[word] = found
        return found


_WORDS = _Words()


def move_codes(movetext: str) -> list[int]:
    """The codes of `mainline_moves(movetext)`; words are looked up where no side variation has to be left out."""
    text = (COMMENT if ";" in movetext else BRACES).sub("{ ", movetext)
    if "(" not in text:
        codes = list(map(_WORDS.__getitem__, text.split()))
        if END in codes:
            del codes[codes.index(END) :]
        if SEVERAL not in codes:
            return [c for c in codes if c >= 0]
    return [move_code(m) for m in mainline_moves(movetext)]


def can_join(board: Board) -> bool:
    """Whether `play` can take a game from this start; a Board has to play the others."""
    plain_ep = board.ep is None or board.legal_ep_square() is not None
    return not board.chess960 and plain_ep and max(board.halfmove, board.fullmove) < 1 << 31


class _Games:
    """The boards of games in which the same side is to move."""

    def __init__(self, boards: Sequence[Board]) -> None:
        known: dict[int, tuple] = {}
        for b in boards:
            if id(b) not in known:
                rights = sum(bit for bit, white, short in RIGHTS if b.castling_rook(white, short) is not None)
                known[id(b)] = [CELLS.index(c) for c in b.sq], (b.king(False), b.king(True), rights, -1 if b.ep is None else b.ep, b.halfmove, b.fullmove)
        places = {key: i for i, key in enumerate(known)}
        starts = np.array([places[id(b)] for b in boards])
        self.cells = np.array([c for c, _ in known.values()], np.uint8)[starts]
        black_king, white_king, self.rights, self.ep, self.half, self.full = np.array([x for _, x in known.values()], np.int64)[starts].T.copy()
        self.kings = [black_king, white_king]
        self.pieces = np.array([np.where(self.cells == c, BIT, np.uint64(0)).sum(axis=1, dtype=np.uint64) for c in range(13)])
        self.side = [np.bitwise_or.reduce(self.pieces[7:]), np.bitwise_or.reduce(self.pieces[1:7])]

    def attacked(self, games: np.ndarray, square: np.ndarray, by: int, occupied: np.ndarray, gone: np.ndarray) -> np.ndarray:
        """Whether side `by`, without its pieces on `gone`, attacks a square of each game."""
        pawns, knights, bishops, rooks, queens, kings = (p[games] & ~gone for p in self.pieces[1 if by else 7 :][:6])
        # A pawn of one side attacks a square from where the other side's pawn on it would capture.
        near = REACH[by, CAPTURE][square] & pawns | REACH[by, 1][square] & knights | REACH[by, KING][square] & kings
        hit = near != 0
        far = REACH[by, 2][square] & (bishops | queens) | REACH[by, 3][square] & (rooks | queens)
        at = np.flatnonzero(far)
        far = far[at]
        while at.size:
            low = far & (~far + np.uint64(1))
            hit[at] |= BETWEEN[square[at], np.bitwise_count(low - np.uint64(1))] & occupied[at] == 0
            far ^= low
            more = far != 0
            at, far = at[more], far[more]
        return hit

    def safe(self, games: np.ndarray, start: np.ndarray, to: np.ndarray, king: np.ndarray, white: int, en_passant: np.ndarray) -> np.ndarray:
        """Whether the mover's king (on `king` after the move) is not attacked then."""
        victim = np.where(en_passant, BIT[to ^ 8], np.uint64(0))  # the pawn beside the start
        occupied = (self.side[0][games] | self.side[1][games]) & ~(BIT[start] | victim) | BIT[to]
        return ~self.attacked(games, king, 1 - white, occupied, BIT[to] | victim)

    def castle(self, games: np.ndarray, short: np.ndarray, white: int) -> np.ndarray:
        """Castle where that is legal; returns those games."""
        right = np.where(short, 1, 2) << (0 if white else 2)
        home = 0 if white else 56
        rook = home + np.where(short, 7, 0)
        free = BETWEEN[home + 4, rook] & (self.side[0][games] | self.side[1][games]) == 0
        may = free & (self.rights[games] & right != 0)
        games, short, rook = games[may], short[may], rook[may]
        way = np.where(short, 1, -1)
        king, beside = np.full(len(games), home + 4), home + 4 + way
        to, none = beside + way, np.zeros(len(games), np.uint64)
        occupied = (self.side[0][games] | self.side[1][games]) & ~BIT[king]
        after = occupied & ~BIT[rook] | BIT[to] | BIT[beside]
        checked = [self.attacked(games, s, 1 - white, o, none) for s, o in ((king, occupied), (beside, occupied), (to, after))]
        legal = ~np.logical_or.reduce(checked)
        games, rook, king, beside, to = (x[legal] for x in (games, rook, king, beside, to))
        first = 0 if white else 6
        for piece, a, b in ((6, king, to), (4, rook, beside)):
            self.cells[games, a] = 0
            self.cells[games, b] = first + piece
            self.pieces[first + piece][games] ^= BIT[a] | BIT[b]
            self.side[white][games] ^= BIT[a] | BIT[b]
        self.kings[white][games] = to
        self.rights[games] &= KEPT[king]
        self.half[games] += 1
        return games

    def move(self, codes: np.ndarray, white: int) -> np.ndarray:
        """Play one move in each of the first games (-1: none) where it names one legal move; returns the games moved."""
        n, first = len(codes), 0 if white else 6
        plain = (codes >= 0) & (codes < 1 << 21)
        steps = np.where(plain, codes, 0)
        kind, to, named, takes = steps & 7, steps >> 3 & 63, steps >> 9 & 255, steps >> 17 & 1
        mine, theirs = self.side[white][:n], self.side[1 - white][:n]
        occupied, target = mine | theirs, BIT[to]
        en_passant = (kind == CAPTURE) & (to == self.ep[:n]) & (occupied & target == 0)
        fits = plain & (mine & target == 0) & ((takes == 1) == ((theirs & target != 0) | en_passant))
        starts = self.pieces[first + PIECE[kind], np.arange(n)] & REACH[white][kind, to] & NAMED[named & 15, named >> 4]
        starts[~fits] = 0
        found, start = np.zeros(n, np.int64), np.zeros(n, np.int64)
        at = np.flatnonzero(starts)
        rest = starts[at]
        while at.size:
            low = rest & (~rest + np.uint64(1))
            square = np.bitwise_count(low - np.uint64(1)).astype(np.int64)
            free = BETWEEN[square, to[at]] & occupied[at] == 0
            g, s = at[free], square[free]
            legal = self.safe(g, s, to[g], np.where(kind[g] == KING, to[g], self.kings[white][g]), white, en_passant[g])
            found[g[legal]] += 1
            start[g[legal]] = s[legal]
            rest ^= low
            more = rest != 0
            at, rest = at[more], rest[more]
        castling = np.flatnonzero((codes >= 1 << 21) & (codes < UNREADABLE))
        castled = self.castle(castling, codes[castling] >> 21 == 1, white) if castling.size else castling
        g = np.flatnonzero(found == 1)
        kind, to, start, promotion = kind[g], to[g], start[g], codes[g] >> 18 & 7
        moved = first + PIECE[kind]
        placed, taken = np.where(promotion > 0, first + promotion, moved), self.cells[g, to]
        self.pieces[taken, g] &= ~BIT[to]
        self.pieces[moved, g] ^= BIT[start]
        self.pieces[placed, g] |= BIT[to]
        self.side[white][g] ^= BIT[start] | BIT[to]
        self.side[1 - white][g] &= ~BIT[to]
        self.cells[g, start] = 0
        self.cells[g, to] = placed
        if (passed := en_passant[g]).any():
            e, victim = g[passed], to[passed] ^ 8
            self.cells[e, victim] = 0
            self.pieces[7 - first][e] &= ~BIT[victim]
            self.side[1 - white][e] &= ~BIT[victim]
        king = kind == KING
        self.kings[white][g[king]] = to[king]
        self.rights[g] &= KEPT[start] & KEPT[to]
        pawn = PIECE[kind] == 1
        self.half[g] = np.where(pawn | (taken > 0), 0, self.half[g] + 1)
        self.ep[:n] = -1
        twice = pawn & (abs(to - start) == 16)
        self._offer(g[twice], (to[twice] + start[twice]) >> 1, 1 - white)
        g = np.concatenate([g, castled])
        if not white:
            self.full[g] += 1
        return g

    def _offer(self, games: np.ndarray, square: np.ndarray, white: int) -> None:
        """Note the squares on which side `white` can legally capture en passant."""
        pawns = self.pieces[1 if white else 7][games] & REACH[white, CAPTURE][square]
        while games.size:
            some = pawns != 0
            games, square, pawns = games[some], square[some], pawns[some]
            low = pawns & (~pawns + np.uint64(1))
            start = np.bitwise_count(low - np.uint64(1)).astype(np.int64)
            legal = self.safe(games, start, square, self.kings[white][games], white, np.ones(len(games), bool))
            self.ep[games[legal]] = square[legal]
            pawns ^= low


def play(
    boards: Sequence[Board], moves: Sequence[Sequence[int]], packed: bool = False
) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Replay games from `boards` in which the same side begins, by their `move_codes`.

    Returns the number of moves played in each game before an illegal one, and
    for every position, game by game, its ply, its key (four FEN fields) and clocks.
    With `packed`, keys are those of `pack` and there are no clocks.
    """
    white, lengths = int(boards[0].white_to_move), np.array([len(m) for m in moves])
    order = np.argsort(-lengths, kind="stable")  # games that go on are always the first ones
    length = lengths[order]
    codes = np.fromiter(chain.from_iterable(moves[i] for i in order), np.int64, length.sum())
    first_code, first_row = np.cumsum(length) - length, np.cumsum(lengths + 1) - lengths - 1
    rows = first_row[order]
    total = int(length.sum()) + len(order)
    ranks, fields, clocks = np.zeros((total, 8), np.uint64), np.full(total, -1), np.zeros((total, 2), np.int64)
    games = _Games([boards[i] for i in order])
    played, live = np.zeros(len(order), np.int64), np.ones(len(order), bool)

    def note(g: np.ndarray, ply: int, white: int) -> None:
        at = rows[g] + ply
        ranks[at] = games.cells[g].view(np.uint64)
        fields[at] = (games.ep[g] + 1) << 5 | games.rights[g] << 1 | white
        clocks[at, 0], clocks[at, 1] = games.half[g], games.full[g]

    note(np.arange(len(order)), 0, white)
    for ply in range(int(length.max(initial=0))):
        n = int(np.searchsorted(-length, -ply))
        moved = games.move(np.where(live[:n], codes[first_code[:n] + ply], -1), white)
        live[:n] = False
        live[moved] = True
        if not moved.size:
            break
        played[moved] += 1
        white = 1 - white
        note(moved, ply + 1, white)
    there = fields >= 0
    plies = (np.arange(total) - np.repeat(first_row, lengths + 1))[there]
    done = np.empty(len(order), np.int64)
    done[order] = played
    if packed:
        return done, plies, pack(ranks[there], fields[there]), pa.nulls(len(plies), pa.string())
    clocks = clocks[there, 0] << 32 | clocks[there, 1]
    return done, plies, _keys(ranks[there], fields[there]), _spelled(clocks, lambda cs: [f"{c >> 32} {c & 0xFFFFFFFF}" for c in cs])


# A packed position: four bits a cell in four numbers, then the side to move, castling rights and en-passant square.
PACKED_BYTES = 40
_HALVES = ((4, 0x00FF00FF00FF00FF), (8, 0x0000FFFF0000FFFF), (16, 0x00000000FFFFFFFF))
_CODES = str.maketrans({c: chr(i) for i, c in enumerate(CELLS)} | {str(n): chr(0) * n for n in range(1, 9)})


def pack(ranks: np.ndarray, fields: np.ndarray) -> pa.Array:
    """Position keys of a fixed size; they are equal where the texts are."""
    for shift, mask in _HALVES:
        ranks = (ranks | ranks >> np.uint64(shift)) & np.uint64(mask)
    out = np.empty((len(ranks), 5), np.uint64)
    out[:, :4] = ranks[:, ::2] | ranks[:, 1::2] << np.uint64(32)
    out[:, 4] = fields
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(PACKED_BYTES), len(out), [None, pa.py_buffer(out)])


def pack_texts(keys: Sequence[str]) -> pa.Array:
    cells, fields = [], []
    for key in keys:
        placement, side, rights, ep = key.split(" ")
        cells += reversed(placement.translate(_CODES).split("/"))
        castling = sum(bit for c, (bit, _, _) in zip("KQkq", RIGHTS) if c in rights)
        fields.append((SQUARES.get(ep, -1) + 1) << 5 | castling << 1 | (side == "w"))
    return pack(np.frombuffer("".join(cells).encode(), np.uint64).reshape(-1, 8), np.array(fields, np.int64))


def unpack(numbers: np.ndarray) -> pa.Array:
    """The texts of packed positions, given as rows of five numbers."""
    pairs = numbers[:, :4].astype(np.uint64)
    ranks = np.stack([pairs & np.uint64(0xFFFFFFFF), pairs >> np.uint64(32)], axis=2).reshape(-1, 8)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F)):
        ranks = (ranks | ranks << np.uint64(shift)) & np.uint64(mask)
    return _keys(ranks, numbers[:, 4])


def _rank_texts(ranks: list[int]) -> list[str]:
    """Ranks of eight cells in FEN form."""
    cells = np.frombuffer(CELLS.encode(), np.uint8)[np.array(ranks, np.uint64).view(np.uint8).reshape(-1, 8)]
    text = np.insert(cells, 8, ord("/"), axis=1).tobytes().decode()
    for n in range(8, 0, -1):
        text = text.replace(EMPTY * n, str(n))
    return text.split("/")[:-1]


def _field_text(field: int) -> str:
    rights = "".join(c for c, (bit, _, _) in zip("KQkq", RIGHTS) if field >> 1 & bit)
    return f" {'w' if field & 1 else 'b'} {rights or '-'} {sq_name((field >> 5) - 1) if field >> 5 else '-'}"


def _spelled(values: np.ndarray, spell: Callable[[list[int]], list[str]]) -> pa.Array:
    """The texts of values, spelled once for each distinct one."""
    found = pa.array(values).dictionary_encode()
    return pa.array(spell(found.dictionary.to_pylist()), pa.string()).take(found.indices)


def _keys(ranks: np.ndarray, fields: np.ndarray) -> pa.Array:
    """Position keys as in a FEN."""
    rows = _spelled(np.ascontiguousarray(ranks[:, ::-1].T).ravel(), _rank_texts)
    placement = pc.binary_join_element_wise(*[rows.slice(i * len(ranks), len(ranks)) for i in range(8)], "/")
    return pc.binary_join_element_wise(placement, _spelled(fields, lambda fs: [_field_text(f) for f in fs]), "")
